"""Dimension tables: broadcast only behind a size check.

Repositories, schemas, rules, licences, families and journals are small catalogues, but their size is data, not a
promise.  ``small`` reads Catalyst's size estimate of the side (file sizes for scans, exact sizes for local data,
propagated through filters and projections as upper bounds) and adds a broadcast hint only under the bound.  A
larger side is left to the planner, which then picks a shuffle join (and AQE may still broadcast it from runtime
statistics).  The check runs no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's estimate of the size of ``df``'s result, in bytes."""
    import sys

    # estimates of repeated joins can grow to thousands of digits, past Python's default int-conversion limit
    limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    finally:
        sys.set_int_max_str_digits(limit)


def small(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is at most ``limit`` bytes, else unchanged."""
    if estimated_bytes(df) <= limit:
        return F.broadcast(df)
    return df
