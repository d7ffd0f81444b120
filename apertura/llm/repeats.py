"""Removal of passages that occur earlier in the corpus, to the byte.

A byte goes if it lies in a string of ``width`` bytes that also starts earlier: in a document with a smaller id, or before
in the same one.  That is, the longest previous factor of some position reaches ``width`` bytes.  In suffix order, where
suffixes with the same first ``width`` bytes are neighbours, such a position has a smaller one next to it in its interval.

Sorting every suffix of a corpus would move each byte many times, so suffixes are sorted only where a repeat can lie:

1. Each run of ``width`` bytes picks an anchor, the place whose next 32 bytes hash lowest.  Equal runs pick equal anchors.
   Anchors whose surroundings (all runs that can hold them) occurred earlier as a whole are repeats without further work.
2. Where anchors agree but their surroundings differ, as at the ends of a shared passage, the suffixes there are sorted,
   and previous smaller positions in that order give the earlier matches.  The surroundings of equal anchors meet in one
   task for that; if an anchor has very many of them, its suffixes are dealt out one by one instead.

Tasks resolve their own repeats before anything is shuffled, so no key sends more than a few rows per task, however common
it is.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apertura.llm.text import steps
from apertura.sources.tables import publish

WIDTH = 100
#: Bytes of an anchor.
GRAM = 32
#: Text per shuffled group, in bytes.
SHARD_BYTES = 8 << 20
#: Bytes of anchors or suffixes that a task resolves among themselves before it hands on the rest.
RUN_BYTES = 6 << 20
#: Kinds of surroundings of one anchor that a task sends to one place.
MANY = 64
#: Surroundings whose suffixes are sorted at a time.
TOGETHER = 2048

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.RandomState(7).randint(0, 1 << 64, 256, np.uint64)

_COLUMNS = ("key", "kind", "doc", "at", "open")
_TYPES = (np.uint64, np.uint64, np.int64, np.int64, np.bool_)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of polynomial hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a byte array, from running sums of letters times powers."""

    def __init__(self, data: np.ndarray):
        powers = np.full(data.size + 1, _BASE)
        inverse = np.full(data.size + 1, _INVERSE)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(_LETTERS[data] * np.cumprod(powers, dtype=np.uint64)[:-1], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i : i + width] for each i; the last places see what is left."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = pick(out[:-step], out[step:]) if out.size > step else out[:-step]
        done += step
    return out


def anchors(hashes: Hashes, starts: np.ndarray, ends: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Places whose hash is the lowest in some run of ``width`` bytes within one text."""
    n = hashes.sums.size - 1
    if n < width:
        return np.zeros(0, np.int64)
    span = width - GRAM + 1
    value = (hashes.of(slice(0, n - GRAM + 1), slice(GRAM, n + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = _slide(value, span, np.minimum)
    inside = np.zeros(n + 1, np.int8)
    long = ends - starts >= width
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - width + 1, -1)
    lowest[np.cumsum(inside[: lowest.size]) == 0] = 0
    # the highest of the lows of all runs that hold a place is its own hash only if it is the lowest of one
    return np.flatnonzero(_slide(lowest[::-1], span, np.maximum)[::-1] == value)


def earlier(rows: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Sort rows of key, kind, document and place in suffix order and look for previous smaller positions.

    Returns the sorted rows, which of them have an equal string at a smaller position, the number of kinds of surroundings
    in the key of each, and whether a row of its key is ``open``."""
    order = np.lexsort((rows[3], rows[2], rows[1], rows[0]))
    key, kind, doc, at, open_ = rows = [c[order] for c in rows]
    new_key = np.r_[True, key[1:] != key[:-1]][: key.size]
    new_kind = new_key | np.r_[True, kind[1:] != kind[:-1]][: key.size]
    # within an interval positions ascend, so the previous smaller one is its first
    first = np.maximum.accumulate(np.where(new_kind, np.arange(key.size), 0))
    repeated = (doc != doc[first]) | (at != at[first])
    group = np.cumsum(new_key) - 1
    return rows, repeated, np.bincount(group, new_kind)[group], (np.bincount(group, open_) > 0)[group]


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray, task: str) -> pa.RecordBatch:
    """Union of stretches per document, as a row for each document: ``doc_id``, ``task``, ``starts`` and ``ends``."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    docs, first = np.unique(doc, return_index=True)
    shift = np.repeat(np.arange(docs.size), np.diff(np.r_[first, doc.size])) * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + shift)
    opens = np.flatnonzero(np.r_[True, (start + shift)[1:] > reach[:-1]][: doc.size] | np.isin(np.arange(doc.size), first))
    closes = np.r_[opens[1:], doc.size] - 1
    lists = pa.array(np.r_[np.searchsorted(opens, first), opens.size].astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(docs), pa.array([task] * docs.size), pa.ListArray.from_arrays(lists, pa.array(start[opens])),
         pa.ListArray.from_arrays(lists, pa.array((reach - shift)[closes]))] if docs.size else
        [pa.array([], pa.int64()), pa.array([], pa.string()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.list_(pa.int64()))],
        ["doc_id", "task", "starts", "ends"])


SPANS = "doc_id long, task string, starts array<long>, ends array<long>"
#: What the surroundings of anchors are sent as, beside the columns above.
_AROUND = ("anchor", "of", "begin", "size", "bytes")
_AROUND_TYPES = (np.uint64, np.int64, np.int64, np.uint8, np.uint8)


def _packed_schema(names: tuple[str, ...]) -> str:
    return ("shard long, " + ", ".join(f"{c} binary" for c in names)
            + ", done array<struct<doc_id:bigint,task:string,starts:array<bigint>,ends:array<bigint>>>")


def _blobs(columns: list[np.ndarray], bits: int, sizes: np.ndarray | None = None) -> dict[int, list[bytes]]:
    """Columns cut by the first bits of the key in the first one.  Within a shard rows keep their order, by document, which
    compresses well.  ``sizes``: how many entries of the last column belong to each row."""
    shard = (columns[0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(columns[0].size, np.int64)
    order = np.argsort(shard, kind="stable")
    shards, first = np.unique(shard[order], return_index=True)
    cuts = list(zip(first, np.r_[first[1:], shard.size]))
    rows = [c[order] for c in (columns if sizes is None else columns[:-1])]
    out = {n: [c[a:b].tobytes() for c in rows] for n, (a, b) in zip(shards.tolist(), cuts)}
    if sizes is not None:
        start = (np.cumsum(sizes) - sizes)[order]
        for n, (a, b) in zip(shards.tolist(), cuts):
            out[n].append(columns[-1][_ranges(start[a:b], sizes[order[a:b]])].tobytes())
    return out


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` numbers each."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _packed(parts: list[tuple[tuple[str, ...], dict[int, list[bytes]]]], done: pa.RecordBatch) -> pa.RecordBatch:
    """A row for the shuffle per shard.  What is settled travels along."""
    shards = sorted(set().union(*(blobs for _, blobs in parts))) or [0]
    names = [n for own, _ in parts for n in own]
    rows = [[x for own, blobs in parts for x in blobs.get(shard, [b""] * len(own))] for shard in shards]
    settled = pa.StructArray.from_arrays(done.columns, names=done.schema.names)
    share = np.linspace(0, done.num_rows, len(shards) + 1).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(shards, pa.int64()), *(pa.array(c, pa.binary()) for c in zip(*rows)), pa.ListArray.from_arrays(pa.array(share), settled)],
        ["shard", *names, "done"])


def _unpacked(table: pa.Table, names: tuple[str, ...] = _COLUMNS, types: tuple = _TYPES) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in zip(names, types)]


def _joined_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a step, and where each text starts and ends."""
    data = [(t or "").encode("utf-8") for t in batch.column("text").to_pylist()]
    ends = np.cumsum([len(d) for d in data])
    return np.frombuffer(b"".join(data), np.uint8), np.r_[0, ends[:-1]], ends


def _surroundings(at: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes to the left and right of anchors that runs of ``width`` bytes around them can reach."""
    return np.minimum(at - start, width - GRAM), np.minimum(end - at - GRAM, width - GRAM)


def _anchor_rows(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    data, starts, ends = _joined_texts(batch)
    hashes = Hashes(data)
    at = anchors(hashes, starts, ends, width)
    text = np.searchsorted(ends, at, side="right")
    left, right = _surroundings(at, starts[text], ends[text], width)
    around = hashes.of(at - left, at + GRAM + right) + (left * width + right).astype(np.uint64)
    # a place is kept with its surroundings, so that spans need no text: offset, bytes to the left, bytes to the right
    place = ((at - starts[text]) * width + left) * width + right
    return [hashes.of(at, at + GRAM), around, batch.column("doc_id").to_numpy()[text], place, np.zeros(at.size, bool)]


def _anchor_span(rows: list[np.ndarray], which: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    place, right = np.divmod(rows[3][which], width)
    at, left = np.divmod(place, width)
    return rows[2][which], at - left, at + GRAM + right


def _suffix_rows(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Suffixes with ``width`` bytes left that start in the stretches ``starts`` to ``ends`` of each text, in the five usual
    columns, and the surroundings of its ``anchors`` in five more."""
    data, starts, ends = _joined_texts(batch)
    hashes = Hashes(data)
    marks = np.zeros(data.size + 2, np.int64)
    text = np.repeat(np.arange(batch.num_rows), batch.column("starts").value_lengths().to_numpy())
    a, b = (starts[text] + batch.column(c).flatten().to_numpy() for c in ("starts", "ends"))
    np.add.at(marks, a, 1)
    np.add.at(marks, np.maximum(a, np.minimum(b, ends[text]) - width + 1), -1)
    at = np.flatnonzero(np.cumsum(marks) > 0)
    text = np.searchsorted(ends, at, side="right")
    docs = batch.column("doc_id").to_numpy()
    suffixes = [hashes.of(at, at + width), np.zeros(at.size, np.uint64), docs[text], at - starts[text], np.zeros(at.size, bool)]
    text = np.repeat(np.arange(batch.num_rows), batch.column("anchors").value_lengths().to_numpy())
    at = starts[text] + batch.column("anchors").flatten().to_numpy()
    left, right = _surroundings(at, starts[text], ends[text], width)
    size = left + GRAM + right
    return [*suffixes, hashes.of(at, at + GRAM), docs[text], at - left - starts[text], size.astype(np.uint8), data[_ranges(at - left, size)]]


def _sort_around(around: list[np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes in the surroundings of equal anchors, some anchors at a time, and return what occurred earlier."""
    key, doc, begin, size, data = around
    size = size.astype(np.int64)
    offset = np.cumsum(size) - size
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0][: key.size])
    start = 0
    while start < order.size:
        after = new[np.searchsorted(new, start + TOGETHER) :]
        end = int(after[0]) if after.size else order.size
        some = order[start:end]
        text = data[_ranges(offset[some], size[some])]
        hashes, runs = Hashes(text), size[some] - width + 1
        at = _ranges(np.cumsum(size[some]) - size[some], runs)
        place = _ranges(begin[some], runs)
        rows, repeated, _, _ = earlier([hashes.of(at, at + width), np.zeros(at.size, np.uint64), np.repeat(doc[some], runs), place, np.zeros(at.size, bool)])
        yield _spans(rows[2][repeated], rows[3][repeated], rows[3][repeated] + width, "remove")
        start = end


def _runs(batches: Iterator[pa.RecordBatch], make, width: int) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for step in steps(batches, "text", 1 << 19):
        held.append(make(step, width))
        size += sum(c.nbytes for c in held[-1])
        if size >= RUN_BYTES:
            yield [np.concatenate(c) for c in zip(*held)]
            held, size = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def repeated_spans(texts: DataFrame, bits: int, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``starts`` and ``ends`` (byte offsets, several rows a document) of all that occurred earlier."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, _anchor_rows, width):
            rows, repeated, kinds, _ = earlier(rows)
            done = _spans(*_anchor_span(rows, repeated, width), "remove")
            key, kind, doc, at, _ = (c[~repeated] for c in rows)
            many = kinds[~repeated] > MANY
            # the rows of a key with many kinds spread by kind, and one stands for the key, so that other tasks' rows learn of it
            stand = np.unique(key[many])
            none = np.full(stand.size, -1)
            rows = [np.r_[np.where(many, mixed(key ^ kind), key), stand], np.r_[kind, stand], np.r_[doc, none], np.r_[at, none],
                    np.r_[many, none < 0]]
            order = np.lexsort((rows[3], rows[2]))
            yield _packed([(_COLUMNS, _blobs([c[order] for c in rows], bits))], done)

    def settle_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from settled(table := pa.Table.from_batches(batches))
        rows, repeated, kinds, many = earlier(_unpacked(table))
        real = rows[3] >= 0
        yield _spans(*_anchor_span(rows, repeated & real, width), "remove")
        yield _spans(*_anchor_span(rows, ~repeated & real & many, width), "deal")
        few = np.flatnonzero(~repeated & ~many & (kinds > 1))
        few = few[np.argsort(rows[2][few], kind="stable")]
        docs, first = np.unique(rows[2][few], return_index=True)
        at = pa.ListArray.from_arrays(pa.array(np.r_[first, few.size].astype(np.int32)), pa.array(rows[3][few] // width // width))
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(["sort"] * docs.size, pa.string()), at, at], ["doc_id", "task", "starts", "ends"])

    def find_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _runs(batches, _suffix_rows, width):
            rows, repeated, _, _ = earlier(found[:5])
            done = _spans(rows[2][repeated], rows[3][repeated], rows[3][repeated] + width, "remove")
            rows = [c[~repeated] for c in rows]
            order = np.lexsort((rows[3], rows[2]))
            yield _packed([(_COLUMNS, _blobs([c[order] for c in rows], bits)),
                           (_AROUND, _blobs(found[5:], bits, found[8].astype(np.int64)))], done)

    def settle_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from settled(table := pa.Table.from_batches(batches))
        rows, repeated, _, _ = earlier(_unpacked(table))
        yield _spans(rows[2][repeated], rows[3][repeated], rows[3][repeated] + width, "remove")
        yield from _sort_around(_unpacked(table, _AROUND, _AROUND_TYPES), width)

    def settled(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for chunk in table["done"].chunks:
            if len(rows := chunk.flatten()):
                yield pa.RecordBatch.from_arrays(rows.flatten(), ["doc_id", "task", "starts", "ends"])

    spark = texts.sparkSession
    anchored = texts.select("doc_id", "text").mapInArrow(find_anchors, _packed_schema(_COLUMNS))
    found = spark.read.parquet(publish(anchored.groupBy("shard").applyInArrow(settle_anchors, SPANS), "_work/repeats"))
    listed = lambda task, column: F.flatten(F.collect_list(F.when(F.col("task") == task, F.col(column))))
    unsure = found.where("task <> 'remove'").groupBy("doc_id").agg(
        listed("deal", "starts").alias("starts"), listed("deal", "ends").alias("ends"), listed("sort", "starts").alias("anchors"))
    # with all its columns, so that Spark shuffles the texts once for this join and the caller's
    there = texts.join(unsure, "doc_id").select(*texts.columns, "starts", "ends", "anchors")
    suffixes = there.mapInArrow(find_suffixes, _packed_schema(_COLUMNS + _AROUND)).groupBy("shard").applyInArrow(settle_suffixes, SPANS)
    return found.where("task = 'remove'").union(suffixes).select("doc_id", "starts", "ends")


def _whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The stretch without characters that it cuts."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def cut_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What is left of every document: ``doc_id``, ``text``, ``n_bytes`` (before), ``n_removed``, ``n_spans`` (removed stretches),
    ``kept_sha256`` (of the bytes left) and ``others``, a struct of the other columns of ``docs``.

    The first occurrence stays; whether a string occurred before is judged on the texts as given.  Characters that a
    removed stretch cuts stay whole in ``text``.  ``doc_id`` is a number that tells documents apart: equal rows with the
    same id are one document and aren't repeats of each other, and rows without id stay whole.  A null text counts as empty.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(0).alias("none")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*others).alias("others"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // SHARD_BYTES).bit_length())
    known = texts.where("doc_id is not null")
    spans = repeated_spans(known, bits, width).groupBy("doc_id").agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches, "text", 2 << 20):
            rows = []
            for text, starts, ends in zip(*(step.column(c) for c in ("text", "starts", "ends"))):
                data = (text.as_py() or "").encode("utf-8")
                runs = []
                if starts.is_valid:
                    marks = np.zeros(len(data) + 1, np.int64)
                    np.add.at(marks, np.minimum(starts.values.to_numpy(), len(data)), 1)
                    np.add.at(marks, np.minimum(ends.values.to_numpy(), len(data)), -1)
                    runs = np.flatnonzero(np.diff(np.r_[0, np.cumsum(marks) > 0, 0])).reshape(-1, 2).tolist()
                kept, left = (b"".join(data[a:b] for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(data)]))
                              for cuts in (runs, [_whole_characters(data, a, b) for a, b in runs]))
                rows.append((left.decode("utf-8"), len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [step.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds)), step.column("others")],
                ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "others"])

    made = StructType.fromDDL("doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    none = F.lit(None).cast("array<long>")
    unknown = texts.where("doc_id is null").select("doc_id", "text", none.alias("starts"), none.alias("ends"), "others")
    return known.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "ends", "others").union(unknown).mapInArrow(
        cut, StructType([*made.fields, texts.schema["others"]]))


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents with their own text only; those of which nothing is left go.  ``n_chars``, if there is such a column,
    follows the text."""
    cut = cut_repeats(docs, width).where("n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    new = {"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(new.get(c, F.col("others")[c]).alias(c) for c in docs.columns))
