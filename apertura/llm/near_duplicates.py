"""Near-duplicate documents by SimHash distance, found with multi-index hashing.

Fingerprints that differ in at most ``max_bits`` bits agree up to ``max_bits // segments`` bits in at least one of
``segments`` equal parts.  Each distinct fingerprint is filed under its parts; small Hamming balls around the parts
fetch the candidates, and their whole distance decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.llm.fingerprints import fingerprint
from apertura.operators.components import components
from apertura.session import ensure_checkpoint_dir

SEGMENTS = 2


def hamming_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between the ``id`` values of distinct 64-bit ``code`` values at most ``max_bits`` apart.

    A pair whose parts differ in r bits is found once for each way to get from one part to the other by setting
    bits only, so just the unset bits of a part are flipped: half of a full ball.  That covers every pair if the radius
    is 1 at most; larger radii flip all bits.
    """
    width, radius = 64 // SEGMENTS, max_bits // SEGMENTS
    masks = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    part = lambda s: F.shiftrightunsigned("code", s * width).bitwiseAND(F.lit((1 << width) - 1))
    filed = lambda s, value: F.struct(F.lit(s).alias("segment"), value.alias("part"))
    table = codes.select("id", "code", F.inline(F.array(*[filed(s, part(s)) for s in range(SEGMENTS)])))
    balls = codes.select(F.col("id").alias("a"), F.col("code").alias("probe"), F.inline(F.array(
        *[filed(s, part(s)) for s in range(SEGMENTS)]))).withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
    if radius == 1:
        balls = balls.where(F.col("part").bitwiseAND(F.col("mask")) == 0)
    balls = balls.select("a", "probe", "segment", F.col("part").bitwiseXOR(F.col("mask")).alias("part"))
    apart = F.bit_count(F.col("probe").bitwiseXOR(F.col("code")))
    # Spark takes an exploded table to be as small as its source, and would send the balls of a few MB of codes to every task
    return balls.join(table.hint("merge"), ["segment", "part"]).where((F.col("a") != F.col("id")) & (apart <= max_bits)).select(
        "a", F.col("id").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``code`` (64-bit fingerprint) and ``component_id``, the smallest doc_id that a document reaches over
    links of at most ``max_bits`` differing bits (its own if it has none).

    Documents with the same fingerprint are one node, so copies never make pairs, and a node has a bounded number of
    neighbours.  Null and blank texts share the fingerprint zero.  Rows with the same doc_id are one document; a row
    without doc_id gets the group of its fingerprint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprint(docs, shingle).checkpoint()
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("id"))
    groups = components(hamming_links(codes, max_bits))
    # tables of fingerprints grow with the corpus, so none passes through the driver
    of_code = codes.join(groups.hint("merge"), codes["id"] == groups["node"], "left").select(
        "code", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_code.hint("merge"), "code").select("doc_id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of every group the one with the smallest doc_id stays, unchanged.

    Rows without doc_id can't be told apart and stay.
    """
    later = near_duplicate_groups(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later.hint("merge"), "doc_id", "left_anti").select(docs.columns)
