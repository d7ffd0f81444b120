"""An n-gram language model with interpolated modified Kneser-Ney smoothing, counted by Spark and read from mapped files.

One pass over the training texts' tokens for each length of n-grams, the longest first:

1. the longest n-grams are counted and stored as sorted hash arrays, one file per range of hashes;
2. with those counts at hand each occurrence of an n-gram weighs 1 / count, so that sums over occurrences give each shorter
   one's number of distinct neighbours and discounted mass; they are stored in the same way, down to single words;
3. any text is scored by looking all lengths up.  Workers map the files into memory, so a task holds only what it touches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.llm.text import steps, words
from apertura.session import ensure_checkpoint_dir, new_run_id

#: Hashes that stand for the start and the end of a text.
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Training text per file of hashes, in bytes.
SHARD_BYTES = 32 << 20
#: A stored shard is searched in parts of about 2 ** (RUN_BITS - 1) to 2 ** RUN_BITS keys.
RUN_BITS = 3
#: Tokens whose counts a task adds up before it hands them on.
RUN_TOKENS = 4_000_000


class Tokens(NamedTuple):
    """Tokens of some texts, the token before each, its place in its text, and the row each belongs to."""

    before: np.ndarray
    token: np.ndarray
    place: np.ndarray
    owner: np.ndarray

    def has(self, n: int) -> np.ndarray:
        """Whether ``n`` tokens end here, counting the start of the text as one."""
        return self.place >= n - 2

    def context(self, n: int) -> np.ndarray:
        """Hash of the n - 1 tokens before each, where there are as many."""
        return self.before if n == 2 else np.r_[START, self.gram(n - 1)[:-1]]

    def gram(self, n: int) -> np.ndarray:
        """One well-mixed hash for each token and the n - 1 before it, where there are as many."""
        if n == 1:
            return self.token
        x = self.context(n) ^ (self.token * np.uint64(0xFF51AFD7ED558CCD))
        for shift, factor in ((32, 0xC4CEB9FE1A85EC53), (29, 0x9FB21C651E98DF25)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(32))


def tokens(column: pa.Array) -> Tokens:
    """Words of each text (A-Z in lower case), then its end."""
    found, owner = words(pc.ascii_lower(pc.fill_null(column, "")))
    distinct = found.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if distinct.size else np.zeros(0, np.uint64)
    ends = np.cumsum(np.bincount(owner, minlength=len(column)) + 1) - 1
    token = np.full(owner.size + len(column), END)
    is_word = np.ones(token.size, bool)
    is_word[ends] = False
    token[is_word] = hashes[found.indices.to_numpy()]
    before = np.r_[START, token[:-1]]
    before[ends[:-1] + 1] = START
    lengths = np.diff(np.r_[-1, ends])
    place = np.arange(token.size) - np.repeat(ends + 1 - lengths, lengths)
    return Tokens(before, token, place, np.repeat(np.arange(len(column)), lengths))


def summed(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, and each value summed by key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: keys.size])
    return keys[first], [np.add.reduceat(v[order], first, dtype=v.dtype) if first.size else v for v in values]


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their differences, the highest of all first: the shuffle's compression then shrinks them."""
    return np.diff(keys, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_keys(packed: bytes) -> np.ndarray:
    apart = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T)
    return np.cumsum(apart.view(">u8").ravel(), dtype=np.uint64)


class Shards:
    """Sorted hash arrays in one folder: a file of keys and some files per value for each range of keys.

    Few values are common, so each takes a byte that numbers the 255 commonest; others are listed by their places."""

    def __init__(self, folder: str, bits: int, values: dict[str, type]):
        self.folder, self.bits, self.values = folder, bits, values
        self.written = 0  # bit s is set if shard s has keys

    def of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(keys.size, np.int64)

    def split(self, keys: np.ndarray, values: list[np.ndarray]) -> pa.RecordBatch:
        """Rows for the shuffle: the sums of one task, packed by shard."""
        keys, values = summed(keys, values)
        shards, first = np.unique(self.of(keys), return_index=True)
        cuts = list(zip(first, np.r_[first[1:], keys.size]))
        packed = [[packed_keys(keys[a:b]) for a, b in cuts]]
        packed += [[part[a:b].tobytes() for a, b in cuts] for part in map(np.ndarray.astype, values, self.values.values())]
        return pa.RecordBatch.from_arrays([pa.array(shards), *(pa.array(p, pa.binary()) for p in packed)], ["shard", "key", *self.values])

    def schema(self) -> str:
        return "shard long, key binary, " + ", ".join(f"{v} binary" for v in self.values)

    def write(self, shard: int, table: pa.Table) -> list[np.ndarray]:
        """Sum the packed rows of one shard and store them.  A repeated task writes the same files again."""
        # sums of floats depend on the order, and a repeated task's files must match those of the first
        order = pc.sort_indices(table["key"]).to_pylist()
        parts = {name: [packed[i] for i in order] for name in ("key", *self.values) for packed in [table[name].to_pylist()]}
        exact = lambda kind: kind if kind == np.uint32 else np.float64
        keys = np.concatenate([unpacked_keys(k) for k in parts["key"]])
        keys, values = summed(keys, [np.frombuffer(b"".join(parts[v]), k).astype(exact(k)) for v, k in self.values.items()])
        os.makedirs(self.folder, exist_ok=True)
        self._save(shard, "key", keys)
        runs = max(1, keys.size.bit_length() - RUN_BITS)
        in_run = np.bincount(self._run(keys, runs), minlength=1 << runs)
        self._save(shard, "run", np.r_[0, np.cumsum(in_run)].astype(np.uint32))
        for (name, kind), column in zip(self.values.items(), values):
            distinct, codes, n = np.unique(column.astype(kind), return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(order.size)
            codes = rank[codes]
            rare = np.flatnonzero(codes >= 255)
            self._save(shard, name, np.minimum(codes, 255).astype(np.uint8))
            self._save(shard, f"{name}-common", distinct[order[:255]])
            self._save(shard, f"{name}-places", rare)
            self._save(shard, f"{name}-rare", distinct[order[codes[rare]]])
        return values

    def _save(self, shard: int, name: str, column: np.ndarray) -> None:
        own = f"{self.folder}/{shard}.{name}.{new_run_id()}"
        with open(own, "wb") as f:
            column.tofile(f)
        os.replace(own, f"{self.folder}/{shard}.{name}")

    def _open(self, shard: int, name: str, kind: type) -> np.ndarray:
        """Fails if the file isn't there: a worker that doesn't see the shared folder must not take all n-grams for new."""
        with pa.memory_map(f"{self.folder}/{shard}.{name}") as mapped:
            return np.frombuffer(mapped.read_buffer(), kind)

    def _run(self, keys: np.ndarray, runs: int) -> np.ndarray:
        """The part of its shard that each key belongs to, of 2 ** ``runs`` parts of equal range."""
        return ((keys << np.uint64(self.bits)) >> np.uint64(64 - runs)).astype(np.int64)

    def _places(self, shard: int, stored: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Where each key stands among the stored ones, if it does.

        Hashes spread evenly, so a part has few keys and a search that starts there takes few steps, each for all keys at once."""
        starts = self._open(shard, "run", np.uint32)
        run = self._run(keys, (starts.size - 1).bit_length() - 1)
        at = starts[run].astype(np.int64)
        last = stored.size - 1
        for power in reversed(range(int((starts[run + 1] - at).max()).bit_length())):
            at += (stored[np.minimum(at + ((1 << power) - 1), last)] < keys).astype(np.int64) << power
        return np.minimum(at, last)

    def look_up(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        """The named values of each key, 0 where there is none."""
        order = np.argsort(keys)
        keys = keys[order]
        out = [np.zeros(keys.size) for _ in names]
        shards = self.of(keys)
        first = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]][: keys.size])
        for shard, a, b in zip(shards[first].tolist(), first, np.r_[first[1:], keys.size]):
            if not self.written >> shard & 1:
                continue
            stored = self._open(shard, "key", np.uint64)
            at = self._places(shard, stored, keys[a:b])
            hit = np.flatnonzero(stored[at] == keys[a:b])
            at, places = at[hit], order[a:b][hit]
            for column, name in zip(out, names):
                kind = self.values[name]
                codes = self._open(shard, name, np.uint8)[at]
                common = self._open(shard, f"{name}-common", kind).astype(np.float64)
                found = common[np.minimum(codes, common.size - 1)]
                if (rare := codes == 255).any():
                    listed = np.searchsorted(self._open(shard, f"{name}-places", np.int64), at[rare])
                    found[rare] = self._open(shard, f"{name}-rare", kind)[listed]
                column[places] = found
        return out


def discounts(counts: list[float]) -> tuple[float, float, float]:
    """Discounts for counts of one, two, and three or more, from the number of entries with counts one to four."""
    n1, n2, n3, n4 = (max(float(n or 0), 0.0) for n in counts)
    if not (n1 and n2 and n3):  # too little text to estimate them
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(i - (i + 1) * y * b / a, 0.05), i - 0.05) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def discount_of(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3).astype(np.int64)]


class Model(NamedTuple):
    """Where the files of a trained model lie (single words first), the discounts of each length, and its totals."""

    grams: tuple[Shards, ...]
    discounts: tuple[tuple[float, float, float], ...]
    tokens: int
    types: int
    continuations: float
    spare: float

    def log10_scores(self, text: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token in training, and log10 of its probability after the tokens before it.

        The tokens before one are the n-gram that ends a token earlier, so each n-gram is looked up once for both uses."""
        longest = len(self.grams)
        as_context = lambda n: ("count" if n + 1 == longest else "total", "mass") if n < longest else ()
        start = [value[0] for value in self.grams[0].look_up(np.array([START]), *as_context(1))]
        count, neighbours, *ended = self.grams[0].look_up(text.token, "count", "neighbours", *as_context(1))
        neighbours = np.round(neighbours)
        total = max(self.continuations, 1.0)
        chance = (neighbours - discount_of(neighbours, self.discounts[0])) / total + self.spare / total / (self.types + 1)
        for n in range(2, longest + 1):
            here = text.has(n)
            before, mass = (np.where(text.place == 0, s, np.r_[s, e[:-1]])[here] for s, e in zip(start, ended))
            both, *found = self.grams[n - 1].look_up(text.gram(n)[here], "count" if n == longest else "neighbours", *as_context(n))
            ended = [np.zeros(here.size) for _ in found]
            for whole, value in zip(ended, found):
                whole[here] = value
            both, seen = np.round(both), np.maximum(np.round(before), 1)
            higher = (both - discount_of(both, self.discounts[n - 1])) / seen + mass / seen * chance[here]
            chance[here] = np.where(before > 0, higher, chance[here])
        return count, np.log10(chance)


def model_folder(spark: SparkSession) -> str:
    """A new folder under the cluster's shared one, which all workers must have mounted."""
    ensure_checkpoint_dir(spark)
    shared = urlparse(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())
    if shared.scheme not in ("", "file"):
        raise ValueError(f"the model's files are mapped into memory, so spark.checkpoint.dir must be a mounted folder, not {shared.scheme}:")
    return f"{shared.path}/ngram-{new_run_id()}"


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside give the disk of their shuffles back when they end, not at some later garbage collection."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _gather(docs: DataFrame, shards: Shards, parts, sums: str) -> DataFrame:
    """Sum ``parts(tokens)`` by key over all texts, store them, and return a row of ``sums`` for each shard."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for step in steps(batches, "text"):
            text = tokens(step.column("text"))
            held.append(summed(*parts(text)))
            size += held[-1][0].size
            if size >= RUN_TOKENS:
                yield shards.split(np.concatenate([k for k, _ in held]), [np.concatenate(v) for v in zip(*(v for _, v in held))])
                held, size = [], 0
        if held:
            yield shards.split(np.concatenate([k for k, _ in held]), [np.concatenate(v) for v in zip(*(v for _, v in held))])

    def store(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, *rest = shards.write(key[0].as_py(), pa.Table.from_batches(batches))
        n = np.round(rest[0]) if rest else first
        totals = [float(key[0].as_py()), float(first.sum()), float(first.size), float(n.sum()), *(float((n == i).sum()) for i in range(1, 5))]
        yield pa.RecordBatch.from_arrays([pa.array([t]) for t in totals], sums.replace(" double", "").split(", "))

    return docs.select("text").mapInArrow(scatter, shards.schema()).groupBy("shard").applyInArrow(store, sums)


def train(docs: DataFrame, order: int = 2) -> Model:
    """Learn n-grams of up to ``order`` tokens, two at least, from every row's whole ``text``; a null text is an empty one,
    which still has an end."""
    if order < 2:
        raise ValueError("a model needs n-grams of two tokens at least")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // SHARD_BYTES).bit_length())
    folder = model_folder(docs.sparkSession)
    sums = "shard double, total double, size double, of double, n1 double, n2 double, n3 double, n4 double"

    def add_up(found: DataFrame, shards: Shards) -> list[float]:
        with _short_lived_shuffles(docs.sparkSession):
            written, *totals = found.agg(F.collect_list("shard"), *[F.sum(c) for c in found.columns[1:]]).first()
        shards.written = sum(1 << int(s) for s in written)
        return [x or 0 for x in totals]

    def longest(text: Tokens) -> tuple[np.ndarray, list[np.ndarray]]:
        keys = text.gram(order)[text.has(order)]
        return keys, [np.ones(keys.size, np.uint32)]

    def shorter(n: int, longer: Shards, by: tuple[float, float, float], values: dict[str, type]):
        """Sums for n-grams, given those that are one token longer."""

        def parts(text: Tokens) -> tuple[np.ndarray, list[np.ndarray]]:
            here, more = text.has(n), text.has(n + 1)
            count, *neighbours = longer.look_up(text.gram(n + 1)[more], "count", *(["neighbours"] if n + 1 < order else []))
            both = np.round(neighbours[0]) if neighbours else count
            # nothing comes before the start of a text, so what begins there counts by occurrence
            distinct = np.ones(text.token.size)
            distinct[more] = 1 / count
            context = text.context(n + 1)[more]
            nothing, none = np.zeros(here.sum()), np.zeros(context.size)
            # each n-gram counts by itself, and as what stands before the next token; the start of a text is only the latter
            sums = {"count": (nothing + 1, np.where(context == START, 1.0, 0.0)), "neighbours": (distinct[here], none),
                    "mass": (nothing, discount_of(both, by) / count), "total": (nothing, both / count)}
            return np.r_[text.gram(n)[here], context], [np.r_[sums[v]].astype(np.uint32 if k == np.uint32 else np.float64) for v, k in values.items()]

        return parts

    grams = [Shards(f"{folder}/{order}", bits, {"count": np.uint32})]
    found = add_up(_gather(docs, grams[0], longest, sums), grams[0])
    by = [discounts(found[3:])]
    for n in range(order - 1, 0, -1):
        real = np.float64 if n == 1 else np.float32
        values = {"count": np.float64 if n == 1 else np.uint32, "neighbours": real, "mass": real} | ({"total": real} if n + 1 < order else {})
        grams.insert(0, Shards(f"{folder}/{n}", bits, values))
        found = add_up(_gather(docs, grams[0], shorter(n, grams[1], by[0], values), sums), grams[0])
        by.insert(0, discounts(found[3:]))
    total, types, continuations, *counts = found
    # the start of texts is stored like a word, but is no token: every text has one start and one end
    starts = grams[0].look_up(np.array([START]), "count")[0][0]
    spare = by[0][0] * counts[0] + by[0][1] * counts[1] + by[0][2] * (types - (starts > 0) - counts[0] - counts[1])
    return Model(tuple(grams), tuple(by), int(total - starts), int(types - (starts > 0)), continuations, spare)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (seen in training), ``base_score`` (add-a-half unigrams) and
    ``score``, both the log10 probability of the whole text.  A null text counts as empty; repeated rows are scored each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches, "text"):
            text = tokens(step.column("text"))
            count, logs = model.log10_scores(text)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
            add = lambda values: np.bincount(text.owner, values, step.num_rows)
            yield pa.RecordBatch.from_arrays(
                [step.column(0), *(pa.array(add(v).astype(np.int64)) for v in (np.ones(count.size), count > 0)), pa.array(add(base)), pa.array(add(logs))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
