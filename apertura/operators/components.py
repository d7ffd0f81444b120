"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.session import ensure_checkpoint_dir


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    The minimum is an aggregate that is joined back, not a window, so that Spark can split a node with very many
    neighbours over several tasks.  It is shuffled even where it is small: the driver would build a broadcast in every round."""
    if larger_only:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = near.join(lowest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = near.groupBy("a").agg(F.min("b").alias("low"))
        moved = near.join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of the links ``a``, ``b``.

    Alternates large-star and small-star steps, which need about log(n) rounds also for long chains.  Every round is
    checkpointed, so a lost executor costs one round at most.  Links with a null end and loops are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = _towards_smallest(_towards_smallest(links, True), False).checkpoint()
