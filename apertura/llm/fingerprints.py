"""SimHash fingerprints of whole texts: 64 bits, one vote per word shingle and bit."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from apertura.llm.text import steps, texts

SEED = 42


def shingle_hashes(data: bytes, width: int) -> list[int]:
    """XXH64 of every run of ``width`` words (repeats included), words joined by one space; a shorter text is one
    shingle, an empty one has none."""
    words = data.split()
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a : b - 1], SEED) for a, b in zip(ends, ends[width:])]


def simhashes(batch: list[str], width: int) -> np.ndarray:
    """Fingerprints as unsigned 64-bit integers: a bit is 1 if more than half of the text's shingle hashes set it."""
    hashes = [shingle_hashes(t.encode("utf-8").lower(), width) for t in batch]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    out = np.zeros(len(batch), np.uint64)
    full = np.flatnonzero(sizes)
    if full.size:
        flat = np.fromiter((h for own in hashes for h in own), ">u8", int(sizes.sum()))
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
        starts = np.cumsum(np.r_[0, sizes[full]])[:-1]
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * votes > sizes[full, None], axis=1).view(">u8")[:, 0]
    return out


def fingerprint(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``code`` (the fingerprint's 64 bits as a signed long) of every row.

    Texts are compared without regard to the case of A-Z.  A null or blank text has the fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches, "text", 2 << 20):
            codes = simhashes(texts(step), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([step.column(0), pa.array(codes)], [key, "code"])

    rows = docs.select(docs[key].alias(key), docs[text].alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, code long")
