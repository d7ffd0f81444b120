"""Small helpers shared by the text operators: bounded Arrow slices and ASCII white-space words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that one vectorised step holds; a longer text is a step of its own.
STEP_BYTES = 4 << 20


def steps(batches: Iterator[pa.RecordBatch], column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about ``limit`` bytes in ``column``, so that the arrays
    made for a run stay small whatever the batch holds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
        del batch
        pa.default_memory_pool().release_unused()  # workers live on, and would keep it


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's strings; a null counts as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a column of texts in order, as a dictionary array, and the row number of each.  Space, tab, line
    feed, vertical tab, form feed and carriage return separate words, nothing else."""
    split = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    found, owner = split.flatten(), pc.list_parent_indices(split)
    full = pc.greater(pc.binary_length(found), 0)
    return found.filter(full).dictionary_encode(), owner.filter(full).to_numpy()


def joined(column: pa.Array, separator: str) -> pa.Scalar:
    """All strings of a column as one, with a separator between them."""
    rows = pa.LargeListArray.from_arrays(pa.array([0, len(column)], pa.int64()), column.cast(pa.large_string()))
    return pc.binary_join(rows, pa.scalar(separator, pa.large_string()))[0]


def word_count(column: str | Column) -> Column:
    """Number of words, where only space, tab, line feed, vertical tab, form feed and carriage return separate
    words; a null has none."""
    return F.coalesce(F.regexp_count(column, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
