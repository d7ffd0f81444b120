"""Quality rules for single documents, built on a word-level suffix array of each text.

The suffixes of all texts of a step are sorted together by prefix doubling, texts apart.  Where neighbours in that
order share a prefix lies an interval of repeats; the longest prefix that a suffix shares with either neighbour is the
longest substring starting there that occurs again.  The union of those spans is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apertura.llm.text import steps, words

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: A document needs this many words.
MIN_WORDS = 10
#: Words of the shortest repeat that counts.
REPEAT_WORDS = 5
#: Largest share of a document's words that repeats may cover, in percent.
MAX_REPEATED_PERCENT = 20
#: Longest repeat allowed, as a share of the document's words in percent ...
MAX_LONGEST_PERCENT = 5
#: ... where shorter repeats than this many words are always allowed.
FREE_REPEAT_WORDS = 20


def longest_repeats(ids: np.ndarray, owner: np.ndarray, shortest: int = REPEAT_WORDS) -> np.ndarray:
    """For each position, the length of the longest run of at least ``shortest`` words starting there that starts
    elsewhere in the same text too; 0 if there is none.  ``ids`` are word numbers, ``owner`` the (ascending) text
    number of each."""
    n = ids.size
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    end = np.searchsorted(owner, owner, side="right")
    # ranks[k][i] counts the suffixes that sort before the one at i by their first 2**k words
    key = owner.astype(np.int64) * (int(ids.max()) + 1) + ids
    tied, ranks, reach = np.arange(n), [], 1
    repeats = tied
    while True:
        order = np.argsort(key)
        fresh = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
        size = np.diff(np.r_[fresh, order.size])
        at = tied[order]
        if ranks:  # names keep their order: the first of a group keeps its rank, the others follow with gaps
            old = ranks[-1][at]
            group = np.flatnonzero(np.r_[True, np.diff(old) != 0])
            place = old[fresh] + fresh - group[np.searchsorted(group, fresh, side="right") - 1]
            rank = ranks[-1].copy()
        else:
            place, rank = fresh, np.empty(n, np.int64)
        rank[at] = np.repeat(place, size)
        ranks.append(rank)
        tied = at[np.repeat(size > 1, size)]
        if reach <= shortest:
            repeats = tied
        if not tied.size:
            break
        after = tied + reach
        key = rank[tied] * (n + 1) + np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        reach *= 2
    # neighbours in suffix order: the levels on which their names agree add up to the prefix they share
    order = repeats[np.argsort(ranks[-1][repeats])]
    pairs = [np.arange(max(0, order.size - 1))]
    for rank in ranks:
        left = pairs[-1]
        pairs.append(left[rank[order[left]] == rank[order[left + 1]]])
    shared = np.zeros(pairs[0].size, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        left = pairs[level + 1]
        a, b = order[left] + shared[left], order[left + 1] + shared[left]
        inside = np.maximum(a - end[order[left]], b - end[order[left + 1]]) + (1 << level) <= 0
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        shared[left[same]] += 1 << level
    shared[shared < shortest] = 0
    longest[order[:-1]] = shared
    longest[order[1:]] = np.maximum(longest[order[1:]], shared)
    return longest


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of :func:`document_quality` for an Arrow array of texts."""
    found, owner = words(column)
    longest = longest_repeats(found.indices.to_numpy(), owner)
    batch = [t or "" for t in column.to_pylist()]
    place = np.arange(longest.size)
    covered = np.maximum.accumulate(place + longest) > place
    most = np.zeros(len(batch), np.int64)
    np.maximum.at(most, owner, longest)
    lines = [[x for x in t.split("\n") if x.strip(SPACES)] for t in batch]
    count = lambda f: np.fromiter(map(f, batch), np.int64, len(batch))
    return {
        "n_words": np.bincount(owner, minlength=len(batch)),
        "word_chars": count(lambda t: len(t) - sum(map(t.count, SPACES))),
        "n_symbols": count(lambda t: sum(map(t.count, SYMBOLS))),
        "n_dup_lines": np.fromiter((len(x) - len(set(x)) for x in lines), np.int64, len(lines)),
        "n_repeat_words": np.bincount(owner[covered], minlength=len(batch)),
        "longest_repeat": most,
    }


def judged(m: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The measures with the verdicts that follow from them."""
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    allowed = np.maximum(FREE_REPEAT_WORDS, m["n_words"] * MAX_LONGEST_PERCENT // 100)
    return {**m, "base_failed": failed, "kept": ~failed & (m["longest_repeat"] <= allowed)}


def document_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures of every whole text and the verdict ``kept``.

    ``n_words`` (separated by ASCII white space), ``word_chars`` (code points in them), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words inside repeats of at least five words),
    ``longest_repeat`` (words), ``base_failed`` (under ten words, or over a fifth of them repeated) and ``kept``, which
    also asks that no single repeat is long for its document.  A null text counts as empty and isn't kept; repeated
    rows are judged each.  Nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches, "text", 2 << 20):
            m = judged(measures(step.column("text")))
            yield pa.RecordBatch.from_arrays([step.column(0), *map(pa.array, m.values())], [key, *m])

    rows = docs.select(docs[key].alias(key), docs[text].alias("text"))
    longs = ", ".join(f"{c} long" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, {longs}, base_failed boolean, kept boolean")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows whose ``text`` passes the rules, as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches, "text", 2 << 20):
            yield step.filter(pa.array(judged(measures(step.column("text")))["kept"]))

    return docs.mapInArrow(run, docs.schema)
