"""Exact duplicates by progressive refinement: equal length, then equal beginning, then equal digest.

Each step looks only at rows that the one before left in company.  Which those are travels as a bit map of hashed keys, whose
size is fixed whatever the corpus holds, so no text is ever shuffled.  A hash clash costs one needless digest, no wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apertura.session import checkpointed

#: Characters whose hash tells texts of equal length apart before anything more of them is read.
BEGINNING = 256
#: Bits of a bit map: 16 MB at most, sent to every executor.
BITS = 1 << 27


def _slot(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITS)) + 1


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """Bit map, in parts of 32,768 bits, of the keys that more than one of ``rows`` has."""
    slot = _slot(*[F.col(k) for k in key])
    return rows.groupBy(*key).count().where("count > 1").groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))


def _marked(rows: DataFrame, shared: DataFrame, *key: str) -> DataFrame:
    """``rows`` with ``marked``: whether the bit of their key is set."""
    slot = _slot(*[F.col(k) for k in key])
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(shared), "part", "left")
    return found.withColumn("marked", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("part", "bits")


def exact_copies(docs: DataFrame, *more: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for every row of ``docs``: ``key``, ``keep_id`` (largest key among the rows with the same text), ``group_size``,
    ``kept``, and the columns ``more``, computed where the texts are read.

    Texts are equal if all their bytes are; a null counts as empty.  One row of each group is kept, also if several share the
    largest key; a null key is smaller than any other.
    """
    body = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[key].alias("key"), F.struct(F.lit(0), *more).alias("more"), body.alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text"))
    lengths = checkpointed(_shared(rows, "n_bytes"))
    rows = _marked(rows, lengths, "n_bytes").withColumn("head", F.when(F.col("marked"), F.xxhash64(F.substring("text", 1, BEGINNING))))
    heads = checkpointed(_shared(rows.where("marked"), "n_bytes", "head"))
    rows = _marked(rows.withColumnRenamed("marked", "same_length"), heads, "n_bytes", "head").select(
        "key", F.monotonically_increasing_id().alias("row"), "more",
        F.when(F.col("same_length") & F.col("marked"), F.unhex(F.sha2("text", 256))).alias("digest"))
    rows = checkpointed(rows)
    # written first, so that Spark can split the join for a text that very many rows have
    groups = checkpointed(rows.where("digest is not null").groupBy("digest").agg(
        F.max(F.struct("key", "row")).alias("last"), F.count("*").alias("n")).where("n > 1").withColumnRenamed("digest", "of"))
    hashed = rows.where("digest is not null").join(groups, F.col("digest") == F.col("of"), "left")
    alone = rows.where("digest is null").withColumns({"last": F.lit(None).cast(groups.schema["last"].dataType), "n": F.lit(None).cast("long")})
    names = ["key", "row", "more", "last", "n"]
    own = F.col("last").isNull()
    return hashed.select(names).union(alone.select(names)).select(
        F.col("key").alias(key), F.when(own, F.col("key")).otherwise(F.col("last.key")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), (own | (F.col("last.row") == F.col("row"))).alias("kept"),
        *[F.col(f"more.`{f.name}`") for f in rows.schema["more"].dataType.fields[1:]])


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text: the one with the largest key.  Rows that share a key with it can't be told apart from
    it and stay."""
    gone = exact_copies(docs, key=key, text=text).where(f"not kept and not `{key}` <=> keep_id").select(F.col(key).alias("gone")).distinct()
    return docs.join(gone, docs[key].eqNullSafe(F.col("gone")), "left_anti")
