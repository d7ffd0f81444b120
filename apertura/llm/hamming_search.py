"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are filed under each of their segments.  A query looks up all segment values at distance 0, then 1, then 2 and so
on.  Once every segment has been searched up to radius r, each code within ``segments * (r + 1) - 1`` bits has been
seen, so a query is done when its k-th verified distance is no larger than that.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apertura.session import ensure_checkpoint_dir

BITS = 64


def sign_code(vector: str) -> Column:
    """64-bit code of a vector of 64 numbers: bit i is set if number i is positive.  A null vector has no code, another
    length is an error."""
    bits = F.transform(F.col(vector), lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))
    weights = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(BITS)])
    code = F.aggregate(F.zip_with(bits, weights, lambda b, w: b * w), F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))
    return F.when(F.size(vector) == BITS, code).when(F.col(vector).isNotNull(), F.raise_error(F.lit("codes need 64 numbers")))


def _segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _filed(segments: list[tuple[int, int]]) -> Column:
    parts = [F.struct(F.lit(n).alias("segment"), F.shiftrightunsigned("code", a).bitwiseAND(F.lit((1 << w) - 1)).alias("part"))
             for n, (a, w) in enumerate(segments)]
    return F.inline(F.array(*parts))


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (1 to k), ``id`` and ``distance`` of the k rows of ``codes`` nearest to each row of
    ``queries`` in Hamming distance, itself left out; ties go to the smaller id.

    Both have ``id`` and a 64-bit ``code``; rows where either is null take no part.  Equal codes are filed once, with the
    k + 1 smallest ids that could ever be returned, so copies cost nothing.  Fewer than k other rows: all of them.
    """
    ensure_checkpoint_dir(codes.sparkSession)
    by_id = Window.partitionBy("code").orderBy("id")
    few = codes.dropna(subset=["id", "code"]).withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    table = few.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    count = table.count()
    # segments a little shorter than log2(codes): each look-up then meets a few codes
    segments = _segments(round(BITS / max(4.0, math.log2(max(count, 2)) - 2)))
    filed = table.select("code", "ids", _filed(segments))
    asked = queries.dropna(subset=["id", "code"]).select("id", "code")
    open_ = asked.select("code").distinct().select(F.col("code").alias("query"), F.lit(BITS).alias("worst"), F.array().cast(
        "array<struct<distance:int,first:bigint,code:bigint,ids:array<bigint>>>").alias("best")).checkpoint()
    done = None
    radius = 0
    while not open_.isEmpty():
        probes = None
        for n, (_, width) in enumerate(segments):
            masks = [sum(1 << i for i in bits) for bits in combinations(range(width), radius)]
            if masks:
                own = open_.select("query", "worst", F.col("query").alias("code")).select("query", "worst", _filed(segments)).where(
                    F.col("segment") == n).withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
                probes = own if probes is None else probes.union(own)
        covered = BITS if probes is None else len(segments) * (radius + 1) - 1
        if probes is not None:
            probes = probes.select("query", "worst", "segment", F.col("part").bitwiseXOR(F.col("mask")).alias("part"))
            apart = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
            met = probes.join(filed, ["segment", "part"]).where(apart <= F.col("worst")).select(
                "query", F.struct(apart.cast("int").alias("distance"), F.col("ids")[0].alias("first"), "code", "ids").alias("hit"))
            met = met.union(open_.select("query", F.explode("best").alias("hit"))).dropDuplicates(["query", "hit"])
            order = Window.partitionBy("query").orderBy("hit.distance", "hit.first")
            best = met.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).groupBy("query").agg(
                F.sort_array(F.collect_list("hit")).alias("best"))
            open_ = open_.select("query").join(best, "query", "left").withColumn("best", F.coalesce("best", F.array()))
        seen = F.aggregate(F.filter("best", lambda x: x["distance"] <= covered), F.lit(0), lambda a, x: a + F.size(x["ids"]))
        worst = F.when(F.size("best") > k, F.element_at("best", -1)["distance"]).otherwise(BITS)
        state = open_.select("query", worst.alias("worst"), "best", ((seen > k) | F.lit(covered >= BITS)).alias("over")).checkpoint()
        over = state.where("over").select("query", "best")
        done = over if done is None else done.union(over)
        open_ = state.where("not over").drop("over")
        radius += 1
    if done is None:
        done = open_.select("query", "best")
    found = asked.join(done, asked["code"] == done["query"]).select(F.col("id").alias("query_id"), F.inline("best")).select(
        "query_id", "distance", F.explode("ids").alias("id")).where("id <> query_id")
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))).where(
        F.col("rank") <= k).select("query_id", "rank", "id", "distance")
