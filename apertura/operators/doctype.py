"""DOCTYPE handling: split the declaration off the content, and resolve it to a registered schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.operators.dims import small

# '<!DOCTYPE' in exact case, one white-space character, one or more characters other than '>', then '>'
DECLARATION = r"<!DOCTYPE\s[^>]+>"
WHITE_SPACE = " \t\n\x0b\f\r"


def doctype_split(scanned: DataFrame) -> DataFrame:
    """Adds ``doctype`` (the first declaration's inside, white-space runs collapsed, '' if none) and ``body``
    (the text without that declaration and the white space directly before it).  NULL text gives NULL both."""
    text = F.col("text")
    inside = F.regexp_extract(text, r"<!DOCTYPE\s([^>]+)>", 1)
    # the white space is trimmed apart: a pattern that starts with it would try each character of a long run anew
    parts = F.split(text, DECLARATION, 2)
    body = F.when(F.size(parts) == 2, F.concat(F.rtrim(parts[0], F.lit(WHITE_SPACE)), parts[1])).otherwise(text)
    doctype = F.regexp_replace(inside, r"\s+", " ")
    return scanned.withColumn("doctype", doctype).withColumn("body", body)


def dtd_keys(dtds: DataFrame) -> DataFrame:
    """Every way a registry row can be named: its label (preferred) or its whole doctype string."""
    keys = dtds.select(
        F.explode(
            F.array(
                F.struct(F.col("dtd_label").alias("key"), F.lit(0).alias("prio"), F.col("dtd_id")),
                F.struct(F.col("dtd_doctype_string").alias("key"), F.lit(1).alias("prio"), F.col("dtd_id")),
            )
        ).alias("k")
    ).select("k.*")
    # one row per key: a label match wins over a doctype-string match of another row
    return keys.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min_by("dtd_id", F.struct("prio", "dtd_id")).alias("dtd_id")
    )


def resolve_dtd(split: DataFrame, dtds: DataFrame) -> DataFrame:
    """Adds ``dtd_id`` and ``dtd_status``: 'none' for a blank doctype, 'resolved' or 'unknown'.

    The registry is tiny; the lookup is a broadcast equi-join on the exploded keys (an ``OR`` join condition would
    plan as a nested loop)."""
    keys = small(dtd_keys(dtds).withColumnRenamed("dtd_id", "_dtd_id").withColumnRenamed("key", "_dtd_key"))
    blank = F.trim(F.coalesce(F.col("doctype"), F.lit(""))) == ""
    joined = split.join(keys, split["doctype"] == keys["_dtd_key"], "left")
    status = F.when(F.col("text").isNull(), F.lit(None)).when(blank, "none").when(
        F.col("_dtd_id").isNotNull(), "resolved"
    ).otherwise("unknown")
    return joined.withColumn("dtd_status", status).withColumn(
        "dtd_id", F.when(~blank, F.col("_dtd_id"))
    ).drop("_dtd_id", "_dtd_key")
