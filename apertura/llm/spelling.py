"""Spelling variants: words one letter apart, and the commoner form that each goes back to.

Words hang in a trie by how often they have each of a few groups of letters.  One inserted letter adds one to a single count, one
deleted letter takes one away, and a replaced letter does both.  A search through the trie therefore may spend a surplus of one and a
deficit of one on its way down, and only words in the leaves that it reaches are compared letter by letter.

The uppermost levels of the trie are dealt over the cluster: each task holds the words of some branches, and words from the other
branches that a search would come from visit it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.llm.text import steps
from apertura.session import checkpointed

#: Letters counted together, one level of the trie each; all other letters are the last level.
LETTERS = ("e", "a", "i", "n", "t", "r", "s", "o", "l", "d", "u", "cm", "hg", "pbv")
#: A branch of the trie with no more words than this is a leaf.
LEAF = 24
#: Words that a branch on one task should have; more words mean that more levels are dealt out.
BRANCH = 50_000
#: Visiting words that are searched for together, and candidates that are compared together.
VISITORS, PAIRS = 50_000, 1 << 18
#: Letters that are compared side by side; longer words are compared one by one.
WIDTH = 32


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of all runs of A-Z, a-z and U+00C0 to U+00FF in whole texts, A-Z in lower case, that have at least
    ``min_length`` letters and occur at least ``min_count`` times.  A null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches, "text"):
            found = pc.split_pattern_regex(pc.ascii_lower(step.column(0)), "[^a-zÀ-ÿ]+").flatten()
            counts = found.filter(pc.greater_equal(pc.utf8_length(found), min_length)).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])

    found = docs.select(docs[text].alias("text")).where("text is not null").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: pa.Array) -> np.ndarray:
    """For each word the letters in each group, up to 255: a cap that keeps counts that differ by one at most one apart."""
    groups = [pc.count_substring_regex(words, f"[{g}]").to_numpy(zero_copy_only=False) for g in LETTERS]
    other = pc.utf8_length(words).to_numpy(zero_copy_only=False) - np.sum(groups, axis=0)
    return np.minimum(np.stack([*groups, other], axis=1), 255).astype(np.uint8)


def _dealt(levels: int):
    """Every word in its own branch, and as a visitor in those a search from there leads to.  Of two branches one visits the other."""
    ways = [d for d in product((0, 1, -1), repeat=levels) if d.count(1) <= 1 and d.count(-1) <= 1 and next((x for x in d if x), 0) == 1]
    place = 256 ** np.arange(levels, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word"))
            top = counts[:, :levels].astype(np.int64)
            packed = pa.array([row.tobytes() for row in counts], pa.binary())
            for way in [(0,) * levels, *ways]:
                to = top + np.array(way, np.int64)
                there = np.flatnonzero(((to >= 0) & (to < 256)).all(axis=1))
                rows = pa.array(there)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to[there] @ place), pa.array(np.full(there.size, any(way))), batch.column("word").take(rows),
                     batch.column("n").take(rows), packed.take(rows)], ["branch", "visits", "word", "n", "counts"])

    return run


class _Words:
    """Words with their counts, as arrays."""

    def __init__(self, rows: list[pa.RecordBatch], sort: bool = False):
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        self.counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8).reshape(table.num_rows, -1).astype(np.int16)
        if sort:
            order = np.lexsort(self.counts.T[::-1])
            table, self.counts = table.take(pa.array(order)), self.counts[order]
        self.table = table.select(["word", "n"])
        # every letter has a code below 256
        self.words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
        self.length = np.fromiter(map(len, self.words), np.int64, len(self.words))
        side = lambda words: np.array(words, f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
        self.left, self.right = side([w[:WIDTH] for w in self.words]), side([w[: -WIDTH - 1 : -1] for w in self.words])
        order = pc.sort_indices(table.select(["word", "n"]), [("n", "descending"), ("word", "ascending")]).to_numpy()
        self.order, self.rank = order, np.empty_like(order)
        self.rank[order] = np.arange(order.size)


def _one_apart(a: _Words, i: np.ndarray, b: _Words, j: np.ndarray) -> np.ndarray:
    """Whether words differ by one inserted, deleted or replaced letter: what they share at their beginnings and ends then is all
    but one letter of the longer."""

    def shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        differ = x[i] != y[j]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)

    longer = np.maximum(a.length[i], b.length[j])
    start, end = shared(a.left, b.left), shared(a.right, b.right)
    near = (start + end >= longer - 1) & (abs(a.length[i] - b.length[j]) <= 1) & (start < longer)
    for k in np.flatnonzero(longer > WIDTH).tolist():
        x, y = sorted((a.words[i[k]], b.words[j[k]]), key=len)
        at = next((n for n, (c, d) in enumerate(zip(x, y)) if c != d), len(x))
        near[k] = x != y and len(y) - len(x) <= 1 and x[at + (len(x) == len(y)) :] == y[at + 1 :]
    return near


def _candidates(own: _Words, visitors: _Words, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a visitor and an own word that the search through the trie leads to.  All visitors go down together."""
    apart = visitors.counts[:, :level] - own.counts[0, :level]
    stack = [(0, len(own.words), level, np.arange(len(visitors.words)), np.maximum(apart, 0).sum(axis=1), np.maximum(-apart, 0).sum(axis=1))]
    while stack:
        start, end, level, who, surplus, deficit = stack.pop()
        if end - start <= LEAF or level == own.counts.shape[1]:
            for at in range(start, end, LEAF):
                leaf = np.arange(at, min(end, at + LEAF))
                for part in range(0, who.size, PAIRS // LEAF):
                    some = who[part : part + PAIRS // LEAF]
                    yield np.repeat(some, leaf.size), np.tile(leaf, some.size)
            continue
        column = own.counts[start:end, level]
        edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), end - start]
        there = visitors.counts[who, level]
        for a, b in zip(edges, edges[1:]):
            more = there - column[a]
            over, under = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
            on = np.flatnonzero((over <= 1) & (under <= 1))
            if on.size:
                stack.append((start + a, start + b, level + 1, who[on], over[on], under[on]))


def _found(of: _Words, who: np.ndarray, near: _Words, which: np.ndarray) -> pa.RecordBatch:
    """For every word with near ones their number and the most frequent of them."""
    words, times = np.unique(who, return_counts=True)
    best = np.full(len(of.words), len(near.words), np.int64)
    np.minimum.at(best, who, near.rank[which])
    form = near.table.take(pa.array(near.order[best[words]]))
    return pa.RecordBatch.from_arrays([of.table.column("word").take(pa.array(words)), pa.array(times, pa.int64()), form.column("n"),
                                       form.column("word")], ["word", "n_near", "form_n", "form"])


def _matches(own: _Words, visitors: _Words, level: int) -> Iterator[pa.RecordBatch]:
    """What own words and visitors find in each other, or own words among themselves."""
    who, which, pairs, held = [], [], [], 0

    def compare() -> None:
        i, j = map(np.concatenate, zip(*pairs))
        near = _one_apart(visitors, i, own, j)
        who.append(i[near])
        which.append(j[near])
        pairs.clear()

    for pair in _candidates(own, visitors, level):
        pairs.append(pair)
        held += pair[0].size
        if held >= PAIRS:
            compare()
            held = 0
    if pairs:
        compare()
    if who:
        i, j = np.concatenate(who), np.concatenate(which)
        yield _found(visitors, i, own, j)
        if own is not visitors:
            yield _found(own, j, visitors, i)


def _searched(level: int):
    """The words of a branch, then its visitors, as they come in: only the former are all held at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own, rows, held = (None, False), None, [], 0

        def search() -> Iterator[pa.RecordBatch]:
            nonlocal own
            if not at[1]:
                own = at[0], _Words(rows, sort=True)
                yield from _matches(own[1], own[1], level)
            elif own and own[0] == at[0]:
                yield from _matches(own[1], _Words(rows), level)

        for batch in batches:
            branch, visits = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("branch", "visits"))
            edges = np.flatnonzero((np.diff(branch) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                key = int(branch[a]), bool(visits[a])
                if rows and (key != at or at[1] and held >= VISITORS):
                    yield from search()
                    rows, held = [], 0
                at = key
                rows.append(batch.slice(a, b - a))
                held += b - a
        if rows:
            yield from search()

    return run


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each row of ``words`` (distinct ``word``, how often it
    occurs: ``n``), which have letters up to U+00FF.

    Near words differ by exactly one inserted, deleted or replaced letter; ``n_near`` counts them.  The form is the most frequent
    near word, the first in code-point order among equals, if it is at least twice as frequent as the word; ``root`` is where the
    forms lead in the end, the word itself if it has none.
    """
    words = checkpointed(words.where("word is not null and n is not null").select("word", F.col("n").cast("long").alias("n")))
    levels = 2
    while BRANCH * 3**levels < words.count() and levels < 7:
        levels += 1
    dealt = words.mapInArrow(_dealt(levels), "branch long, visits boolean, word string, n long, counts binary")
    found = dealt.repartition("branch").sortWithinPartitions("branch", "visits").mapInArrow(
        _searched(levels), "word string, n_near long, form_n long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rarity"), "form")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("form_n", -F.col("best.rarity"))
    is_form = F.col("form_n") >= 2 * F.col("n")
    judged = checkpointed(judged.select("word", F.when(is_form, F.col("best.form")).alias("form"), "n",
                                        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")))
    # every step doubles the length of the way that a root stands for; forms at least double in frequency, so ways are short
    roots, moved = judged.where("form is not null").select("word", F.col("form").alias("root")), 1
    while moved:
        further = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        moved = roots.where("next is not null").count()
        roots = roots.drop("next")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
