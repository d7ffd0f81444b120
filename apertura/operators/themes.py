"""Themes that laws cite: citation cases of near-equal wording, whatever their order, case and punctuation.

Wordings are compared as sets of words.  Two sets that share four fifths of all their words must share one of their few rarest words
too, so only sets that meet in such a word are compared, and common words bring nothing together.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apertura.functions.text import word_runs
from apertura.operators.components import components
from apertura.session import checkpointed

#: Shared words of all distinct words of two alike cases, as a fraction.
SHARED, OF = 4, 5


def word_set(text: F.Column) -> F.Column:
    """The distinct runs of letters, marks and digits of a text, in lower case and composed; none for a NULL."""

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def words(column: pa.Array) -> pa.Array:
        return pa.array([sorted(set(word_runs(t or ""))) for t in column.to_pylist()], pa.list_(pa.string()))

    return words(text)


def alike(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` (``a`` < ``b``) between the ``id`` values of distinct sets of ``words`` that are alike."""
    each = sets.select("id", F.size("words").alias("size"), F.explode("words").alias("word"))
    rarity = each.groupBy("word").agg(F.count("*").alias("n"))
    ordered = each.join(rarity, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("by"))
    # a set has to share ceil(size * SHARED / OF) words with any set like it, so not all of these rarest ones can be missing there
    rarest = F.size("by") - F.ceil(F.size("by") * SHARED / OF) + 1
    filed = ordered.select("id", F.size("by").alias("size"), F.explode(F.slice("by", F.lit(1), rarest.cast("int"))).alias("entry"))
    filed = filed.select("id", "size", F.col("entry.word").alias("word"))
    other = filed.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "word")
    fits = (F.col("size") * OF >= F.col("size_b") * SHARED) & (F.col("size_b") * OF >= F.col("size") * SHARED)
    pairs = filed.withColumnRenamed("id", "a").join(other, "word").where((F.col("a") < F.col("b")) & fits).select("a", "b").distinct()
    side = lambda name: sets.select(F.col("id").alias(name), F.col("words").alias(f"words_{name}"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    either = F.size("words_a") + F.size("words_b") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").where(shared * OF >= either * SHARED).select("a", "b")


def themes_of_cases(cases: DataFrame) -> DataFrame:
    """``cases`` that have words, each with its ``theme``: the smallest ``line_no`` of the cases that are like it or like one like it."""
    worded = checkpointed(cases.withColumn("words", word_set(F.col("citation_texts"))).where(F.size("words") > 0))
    sets = checkpointed(worded.groupBy("words").agg(F.min("line_no").alias("id")))
    groups = components(alike(sets))
    themes = sets.join(groups, sets["id"] == groups["node"], "left").select("words", F.coalesce("component", "id").alias("theme"))
    return worded.join(themes, "words").drop("words")


def cited_themes(themed: DataFrame) -> DataFrame:
    """One row per theme: its first wording, cases, laws, countries, and cases that make a closed work mandatory."""
    law = F.struct(F.coalesce("country", F.lit("")), F.col("country").isNull(), "law_pid")
    return themed.groupBy("theme").agg(
        F.min_by("citation_texts", "line_no").alias("wording"),
        F.count("*").alias("cases"),
        F.count_distinct(law).alias("laws"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count_if((F.col("rule") == "obligation") & (F.col("is_open") == F.lit(False))).alias("required_closed"),
    )
