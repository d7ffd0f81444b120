"""Column expressions for licence names and links, and the words of a text."""

from __future__ import annotations

import unicodedata

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# the obligations a work with no stated licence carries under the Berne convention, in this order
BERNE_OBLIGATIONS = ["ask", "by", "nc", "nd", "sa"]
BERNE = "berne"


def licence_from_url(url: Column) -> Column:
    """``<label>/<version>`` from a licence link: the two path segments after the first ``/licenses/`` or
    ``/publicdomain/`` of the lower-cased link.  NULL for NULL or '' links, links with neither marker, or a
    missing segment; scheme, host, case and trailing pages such as ``deed.pt`` do not matter."""
    u = F.lower(url)
    rest = F.regexp_extract(u, r"^.*?(?:/licenses/|/publicdomain/)(.*)$", 1)
    has_marker = u.contains("/licenses/") | u.contains("/publicdomain/")
    parts = F.split(rest, "/")
    label = F.try_element_at(parts, F.lit(1))
    version = F.try_element_at(parts, F.lit(2))
    ok = has_marker & (F.coalesce(label, F.lit("")) != "") & (F.coalesce(version, F.lit("")) != "")
    return F.when(ok, F.concat(label, F.lit("/"), version))


def implied_licence(name: Column) -> Column:
    """A repository's default licence name: trimmed, lower-cased, ``impliedlicense-`` read as ``implied-``,
    blank read as NULL."""
    t = F.lower(F.trim(name))
    t = F.when(t.startswith("impliedlicense-"), F.concat(F.lit("implied-"), F.substring(t, 16, 1 << 30))).otherwise(t)
    return F.when(t != "", t)


def blank_is_null(col: Column) -> Column:
    return F.when(F.trim(col) != "", col)


_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def word_runs(text: str) -> list[str]:
    """The runs of letters, marks and digits of a text in order, in lower case and composed."""
    return [unicodedata.normalize("NFC", w.lower()) for w in _WORD.findall(text)]
