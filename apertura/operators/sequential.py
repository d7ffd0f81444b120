"""Ordered first-wins acceptance: a line is accepted unless an earlier *accepted* line shares one of its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apertura.session import checkpointed


def first_accepted(df: DataFrame, order: str, keys: list[str]) -> DataFrame:
    """``(order, eligible, accepted)``: eligible lines in ``order`` (unique) are accepted unless an earlier accepted line
    has an equal non-NULL value in any of ``keys``.

    Each pass refuses the open lines that share a key with an accepted one, and accepts those that come first among the open
    lines of all their keys.  The smallest open line is decided in every pass, so the passes end; there are about as many as
    the longest chain of lines that hang on each other."""
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("string").alias("value")) for k in keys])
    lines = df.select(order, F.coalesce("eligible", F.lit(False)).alias("eligible"),
                      F.filter(pairs, lambda p: p["value"].isNotNull()).alias("_keys"))
    free = F.when(~F.col("eligible"), False).when(F.size("_keys") == 0, True)
    state = checkpointed(lines.withColumn("accepted", free))
    while not state.where("accepted is null").isEmpty():
        held = state.where("accepted is null or accepted").select(order, "accepted", F.explode("_keys").alias("_key"))
        groups = held.groupBy("_key").agg(
            F.count("accepted").alias("_taken"), F.min(F.when(F.col("accepted").isNull(), F.col(order))).alias("_first")
        )
        verdicts = held.where("accepted is null").join(groups, "_key").groupBy(order).agg(
            F.max("_taken").alias("_taken"), F.bool_and(F.col("_first") == F.col(order)).alias("_leads")
        )
        decided = F.when(F.col("_taken") > 0, False).when(F.col("_leads"), True)
        state = checkpointed(
            state.join(verdicts, order, "left").select(
                order, "eligible", "_keys", F.coalesce("accepted", decided).alias("accepted")
            )
        )
    return state.drop("_keys")


def first_per_key(df: DataFrame, key: str, order: str, eligible: F.Column) -> F.Column:
    """True on the first eligible row of each key value in ``order`` (single-key first-wins, fully parallel)."""
    w = Window.partitionBy(key).orderBy(order)
    rank = F.sum(F.when(eligible, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return eligible & (rank == 1)
