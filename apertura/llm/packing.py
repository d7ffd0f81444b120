"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apertura.llm.text import word_count
from apertura.session import checkpointed

#: Permitted sequence lengths.
CAPACITIES = (512, 1024, 2048, 4096)
#: A sequence costs its length, attention that grows with the square of the length, and a fixed share for handling it.
ATTENTION, OVERHEAD = 1 / 16_384, 64
#: Neighbouring pieces that are packed together: enough that bins fill up, few enough that bins keep the order of the documents.
GROUP = 1024


def cost(capacity: int) -> float:
    """Cost of a sequence, in units of length."""
    return capacity + ATTENTION * capacity * capacity + OVERHEAD


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES, owners: Sequence | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and capacity of the bin for each length (1 to the largest capacity).

    Longest first, each piece goes to the open bin that it leaves with the least room.  If none has room, a bin opens
    in the size that costs least: its cost, less what its spare room is worth if the pieces still to come can fill it.
    In the end every bin shrinks to the smallest capacity that holds its contents.  Pieces of the same owner never share a bin.
    """
    sizes = sorted(capacities)
    worth = min(cost(c) / c for c in sizes)
    bins = np.zeros(lengths.size, np.int64)
    with_room: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    rooms = 0  # bit r is set if an open bin has room r
    used: list[int] = []
    owners = range(lengths.size) if owners is None else owners
    held: dict = {owner: set() for owner, n in Counter(owners).items() if n > 1}
    to_come = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, taken = int(lengths[i]), held.get(owners[i], ())
        to_come -= length
        number, fitting = None, rooms >> length << length
        while fitting and number is None:
            room = (fitting & -fitting).bit_length() - 1
            fitting &= fitting - 1
            number = next((b for b in reversed(with_room[room]) if b not in taken), None)
        if number is not None:
            with_room[room].remove(number)
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in sizes if c >= length), key=lambda c: cost(c) - worth * min(c - length, to_come))
            number = len(used)
            used.append(0)
        if owners[i] in held:
            held[owners[i]].add(number)
        bins[i] = number
        used[number] += length
        room -= length
        if room:
            with_room[room].append(number)
            rooms |= 1 << room
    return bins, np.array(sizes)[np.searchsorted(sizes, np.array(used, np.int64))][bins]


def pack(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, length: Column | None = None, order: Sequence[Column] = ()) -> DataFrame:
    """Where every document goes: ``doc_id``, ``start`` and ``length`` of the piece, ``bin``, ``position`` in the bin and
    ``capacity`` of the bin.

    ``length`` measures a document (default: words of ``text``; give a token count for a tokenizer).  A document longer
    than the largest capacity is cut into full pieces and a rest.  An empty document, which one with a null text or length is too,
    has one piece of length 0 without a bin.

    Documents follow each other by the columns ``order`` (default: a draw from their ids), and so do bins by number and the
    pieces in a bin: 1,024 neighbouring pieces are packed together, so no task grows with the corpus.  Rows with the same doc_id
    are documents of their own, but never share a bin with each other, and nor do pieces of one document.
    """
    most = max(capacities)
    total = F.coalesce((word_count("text") if length is None else length).cast("long"), F.lit(0).cast("long"))
    place = F.struct(*(order or [F.xxhash64("doc_id", F.lit("packing"))]))
    measured = docs.select("doc_id", total.alias("total"), place.alias("place"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(most).cast("long"))
    pieces = checkpointed(measured.select("doc_id", "total", "place", F.explode(starts).alias("start")).select(
        "doc_id", "start", F.least(F.lit(most), F.col("total") - F.col("start")).cast("long").alias("length"), "place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def packed(group: pa.Table) -> pa.RecordBatch:
            nonlocal first
            lengths = group["length"].to_numpy()
            bins, sizes = best_fit(lengths, capacities, group["doc_id"].to_pylist())
            # bins are numbered by the mean place of their pieces, which follow each other inside as they came
            mean = np.bincount(bins, np.arange(bins.size)) / np.bincount(bins)
            bins = np.argsort(np.argsort(mean, kind="stable"))[bins]
            inside = np.argsort(bins, kind="stable")
            ends = np.cumsum(lengths[inside])
            starts, offsets = np.searchsorted(bins[inside], bins[inside]), np.empty_like(lengths)
            offsets[inside] = (ends - lengths[inside]) - (ends - lengths[inside])[starts]
            columns = [*(group[c].combine_chunks() for c in ("doc_id", "start", "length")), pa.array(first + bins), pa.array(offsets), pa.array(sizes)]
            first += int(bins.max()) + 1
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "bin", "position", "capacity"])

        waiting = []
        for batch in batches:
            waiting.append(batch)
            table = pa.Table.from_batches(waiting)
            while len(table) >= GROUP:
                yield packed(table.slice(0, GROUP))
                table = table.slice(GROUP)
            waiting = table.to_batches()
        if sum(b.num_rows for b in waiting):
            yield packed(pa.Table.from_batches(waiting))

    kind = docs.schema["doc_id"].dataType.simpleString()
    by = ["place", "doc_id", "start", "length"]
    packed = pieces.where("length > 0").repartitionByRange(*by).sortWithinPartitions(*by).drop("place").mapInArrow(
        run, f"doc_id {kind}, start long, length long, bin long, position long, capacity long")
    none = F.lit(None).cast("long")
    return packed.union(pieces.where("length = 0").select(
        "doc_id", "start", "length", none.alias("bin"), none.alias("position"), none.alias("capacity")))
