"""Main text of web pages by comparing each page with the page of its host whose URL is nearest.

Menus, footers and notices repeat from page to page while articles don't.  The text lines of both pages are aligned by
their longest common subsequence: shared lines go and new ones stay.  Markup settles only what a comparison leaves in doubt:
an article with new lines keeps the paragraphs that it shares with another, a marked sidebar goes although it is new, and
pages that are copies of each other, or have no neighbour, are read by their markup.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Elements whose content is never shown as text.
HIDDEN = frozenset("head script style noscript template iframe object svg canvas audio video title textarea select option".split())
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav footer aside form menu dialog button fieldset".split())
#: Elements that hold the article.
CONTENT = frozenset(("article", "main"))
#: Elements made for text, which an article may share with another: a quotation, a heading, a table's cell.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption".split())
#: Elements that run within a line of text; all others end the line.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q ruby rb rp
    rt s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that may stand in a page's head; any other ends it.
HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
#: Elements whose start ends an open paragraph.
BLOCK = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul li dt dd""".split())
_CELLS, _ROWS, _PARTS = {"td", "th"}, {"tr", "td", "th"}, {"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}
#: Which open elements an element ends where the page leaves out their end tags, and how far out such ones are sought.
ENDS = {**dict.fromkeys(BLOCK, ({"p"}, {"table", "td", "th", "caption", "button", "template", "object"})),
        "li": ({"li", "p"}, {"ul", "ol", "menu"}), **dict.fromkeys(("dt", "dd"), ({"dt", "dd", "p"}, {"dl"})),
        **dict.fromkeys(_CELLS, (_CELLS, {"table", "tr"})), "tr": (_ROWS, {"table"}),
        **dict.fromkeys(("thead", "tbody", "tfoot"), (_PARTS, {"table"}))}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark surroundings.
AROUND_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent
    notice notices popup modal overlay newsletter subscribe signup login sidebar complementary nav navbar navigation menu menubar
    breadcrumb breadcrumbs header masthead topbar footer contentinfo comment comments respond disqus share sharing social
    related recommended widget search toolbar pagination pager""".split())
_WORD = regex.compile(r"[a-z]+|[A-Z][a-z]*").findall

#: Where a line stands.  A teaser is an article element inside surroundings.
ARTICLE, UNSURE, TEASER, SURROUNDINGS = "article", "unsure", "teaser", "surroundings"
#: Pages are taken for copies if the text that only one has is this many times shorter than the rest.
COPY = 10


class Line(NamedTuple):
    """A line of text, its place, the number of its article element (0: none), and whether its own element is made for text."""

    text: str
    place: str
    article: int
    is_text: bool


class _Lines(HTMLParser):
    """Collects a page's text lines, each with what the markup says about its place."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.plain = False  # whether the line has text outside marked inline elements
        # open elements: name, place of their lines, number of the article element, whether an inline element marks the text
        self.open: list[tuple[str, str | None, int, bool]] = [("", UNSURE, 0, False)]
        self.articles = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            tag, place, article, _ = next(x for x in reversed(self.open) if x[0] not in INLINE and x[1])
            self.lines.append(Line(text, place if self.plain else SURROUNDINGS, article, tag in TEXT))
        self.plain = False

    def close(self, at: int | None = None) -> None:
        """End the page, or the open elements from a place on."""
        if at is None:
            super().close()
        elif any(x[0] not in INLINE and x[1] for x in self.open[at:]):
            self.end_line()
        if at:
            del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD or tag == "body":
            self.close(next((i for i, x in enumerate(self.open) if x[0] == "head"), len(self.open)))
        ended, limits = ENDS.get(tag, ((), ()))
        at = len(self.open)
        for i in range(at - 1, 0, -1) if ended else ():
            if self.open[i][0] in limits:
                break
            at = i if self.open[i][0] in ended else at
        if at < len(self.open):
            self.close(at)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID and tag in INLINE or tag in INLINE and not attrs:
            return
        _, place, article, marked = self.open[-1]
        if place and tag not in INLINE and tag not in HIDDEN:
            self.end_line()
        if tag in VOID:
            return
        if tag == "article":
            self.articles += 1
            article = self.articles
        if tag in HIDDEN:
            place = None
        elif tag in CONTENT and place is not None:
            # a main element is never part of a sidebar, so what seems to be one is a wrapper named after its layout
            place = TEASER if tag == "article" and place in (TEASER, SURROUNDINGS) else ARTICLE
        elif place in (ARTICLE, UNSURE, TEASER):
            names = {k: {w.lower() for w in _WORD(v)} for k, v in attrs if k in ("class", "id", "role") and v}
            if place == ARTICLE and not names.get("id", set()) <= AROUND_WORDS:
                del names["id"]  # the anchor of a section, such as one on search results
            telling = set().union(*names.values()) & AROUND_WORDS - ({"header"} if place != UNSURE else set())
            if tag in INLINE:
                marked = marked or bool(telling)
            elif tag not in ("html", "body") and (tag in AROUND or telling or (tag == "header" and place == UNSURE)):
                place = SURROUNDINGS
        self.open.append((tag, place, article, marked))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
        if at:
            self.close(at)
        elif tag not in INLINE and tag not in HIDDEN and self.open[-1][1]:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.close(len(self.open) - 1)
        if self.open[-1][1]:
            self.parts.append(data)
            self.plain = self.plain or not self.open[-1][3] and bool(data.strip())


def text_lines(html: str) -> list[Line]:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Equal starts and ends are matched first.  Between them, a row of the usual table is one long integer, in which a 0 stands for
    each place of ``b`` where the subsequence grows.  Only every so many rows are kept; those between are made again on the way
    back."""
    start = len(commonprefix([a, b]))
    end = len(commonprefix([a[start:][::-1], b[start:][::-1]]))
    found = {*range(start), *range(len(a) - end, len(a))}
    there = b[start : len(b) - end]
    places: dict[str, int] = defaultdict(int)
    for j, line in enumerate(there):
        places[line] |= 1 << j
    own = [i for i in range(start, len(a) - end) if a[i] in places]
    every, full = int(len(own) ** 0.5) + 1, (1 << len(there)) - 1

    def rows(row: int, lines: list[int]) -> Iterator[int]:
        for i in lines:
            yield row
            same = row & places[a[i]]
            row = (row + same | row - same) & full
        yield row

    kept = [row for n, row in enumerate(rows(full, own)) if n % every == 0]
    j = len(there) - 1
    for n in range(len(kept) - 1, -1, -1):
        part = own[n * every : (n + 1) * every]
        table = list(rows(kept[n], part))
        for i, before, row in zip(reversed(part), table[-2::-1], table[:0:-1]):
            # the last place up to j where the subsequence grows
            j = (~row & (1 << j + 1) - 1).bit_length() - 1
            if j < 0:
                return found
            if before >> j & 1:
                found.add(i)
                j -= 1
    return found


def main_text(lines: list[Line], *others: list[Line]) -> str:
    """The article among ``lines``, given the lines of other pages of the same host, the nearest first.

    Lines that the nearest page repeats go, and new ones stay unless the markup places them around the article.  An article
    element with new lines keeps its shared text as well.  If next to nothing is new, the nearest page may be a copy, and only
    what the second one repeats too goes; if that doesn't help, the article and main elements stay whole.  Without another page
    they are the article if they hold most of the text.
    """

    def at(*places: str) -> set[int]:
        return {i for i, x in enumerate(lines) if x.place in places}

    def size(found: set[int]) -> int:
        return sum(len(lines[i].text) for i in found)

    marked, candidates = at(ARTICLE), at(ARTICLE, UNSURE)
    if others:
        kept: set[int] = set()
        texts = [x.text for x in lines]
        for other in others:
            if COPY * size(kept) <= size(candidates):
                kept |= candidates - shared_lines(texts, [x.text for x in other])
        own = {lines[i].article for i in kept} - {0}
        kept |= {i for i in candidates if lines[i].is_text and lines[i].article in own}
    else:
        kept = marked if 2 * size(marked) > size(candidates) else candidates
    if COPY * size(kept) < size(marked):
        kept = kept | marked
    kept = kept or candidates
    # a page whose wrapper is named like a sidebar has its article there
    teasers = at(TEASER)
    if COPY * size(kept) < size(teasers):
        kept = kept | teasers
    return "\n\n".join(lines[i].text for i in sorted(kept))


def _with_edges(pages: DataFrame) -> DataFrame:
    """Pages dealt over tasks in the order of their column ``key``, each task with the nearest page beyond either of its edges.

    ``own`` is false for those.  The keys alone are sorted first, which tells where each task starts and ends."""
    wanted = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = (pages.select("key").repartitionByRange(wanted, "key").select("key", F.spark_partition_id().alias("task"))
            .groupBy("task").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("task").collect())
    if not ends:
        return pages.withColumn("own", F.lit(True))
    firsts, lasts = (F.array(*[F.lit(r[name]) for r in ends]) for name in ("first", "last"))
    # binary search for the last task that starts at or before the key
    strides = F.array(*[F.lit(1 << i) for i in reversed(range(len(ends).bit_length()))])
    task = F.aggregate(strides, F.lit(0), lambda at, by: F.when(F.get(firsts, at + by) <= F.col("key"), at + by).otherwise(at))
    at = F.col("task")
    tasks = F.array(at, F.when((F.get(firsts, at) == F.col("key")) & (at > 0), at - 1),
                    F.when((F.get(lasts, at) == F.col("key")) & (at < len(ends) - 1), at + 1))
    return (pages.withColumn("task", task).withColumn("to", F.explode(F.array_compact(tasks))).withColumn("own", F.col("to") == at)
            .repartitionById(len(ends), "to").drop("task", "to"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (blocks joined by an empty line) and ``n_chars`` of every page.

    Pages are range-sorted by host and URL path, so a host of any size spreads over many tasks, and each is compared
    with its neighbours of the same host, first the one that shares the longer start of the path, in whichever task that one
    is.  A page without URL is compared with none.  A null page counts as empty and has the text ''.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple]:
            for batch in batches:
                for i in range(batch.num_rows):
                    page, url, host, path, html, own = (batch.column(c)[i].as_py() for c in range(6))
                    yield page, url, host, path, text_lines(html or ""), own

        def near(page: tuple, other: tuple | None) -> int:
            return -1 if other is None or not page[2] or other[2] != page[2] else len(commonprefix([page[3], other[3]]))

        before, page, out = None, None, []
        for after in chain(parsed(), [None]):
            if page is not None and page[5]:
                others = sorted((x for x in (before, after) if near(page, x) >= 0), key=lambda x: -near(page, x))
                text = main_text(page[4], *(x[4] for x in others))
                out.append((page[0], page[1], text, len(text)))
                if len(out) == 500:
                    yield rows(out)
                    out = []
            before, page = page, after
        if out:
            yield rows(out)

    def rows(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (page_type, pa.string(), pa.string(), pa.int64()))],
                                          ["page_id", "url", "text", "n_chars"])

    page_type = to_arrow_type(pages.schema["page_id"].dataType)
    kind = pages.schema["page_id"].dataType.simpleString()
    ordered = pages.select(
        "page_id", "url", F.lower(F.regexp_extract("url", "^[^/?#]*//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("url", "^[^/?#]*//[^/?#]*([^?#]*)", 1).alias("path"), "html")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("host", "path", "page_id")]
    ordered = _with_edges(ordered.withColumn("key", F.concat_ws("\0", *parts))).sortWithinPartitions("key", "html")
    return ordered.select("page_id", "url", "host", "path", "html", "own").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
