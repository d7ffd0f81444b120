"""Official identifiers of laws (``lex:<place>:<type>:<date>;<code>``), as found in links to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# place up to the first colon, code after the last semicolon, date after the last colon between them
URN = r"(?s)^([^:]*):(.*):([^:]*);([^;]*)$"


def _plain(col: Column) -> Column:
    return F.lower(F.trim(F.coalesce(col, F.lit(""))))


def urn_conflicts(lines: DataFrame, country: Column) -> DataFrame:
    """A row for each part in which a line (``doc_type``, ``doc_year``, ``doc_code`` and ``country``) differs from the identifier in
    its ``url_html``: ``line_no``, ``part``, ``line_value`` and ``urn_value``.  Lines without an identifier have none."""
    urn = F.regexp_extract("url_html", r"(?is)lex:(.*)", 1)
    found = lines.withColumns({"_urn": urn, "_country": country}).where(F.col("_urn").rlike(URN))
    part = lambda n: F.regexp_extract("_urn", URN, n)
    parts = {
        "country": ("_country", F.substring_index(part(1), ";", 1)),
        "type": ("doc_type", part(2)),
        "year": ("doc_year", F.substring_index(part(3), "-", 1)),
        "code": ("doc_code", part(4)),
    }
    compared = F.array(*[
        F.struct(F.lit(name).alias("part"), _plain(F.col(own)).alias("line_value"), _plain(value).alias("urn_value"))
        for name, (own, value) in parts.items()
    ])
    return found.select("line_no", F.inline(compared)).where("line_value <> urn_value")
