"""Titles that give an article's type away, because articles of one type keep using them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A title tells a type if at least so many articles have it and declare a type, and this share of them the same one.
ARTICLES, SHARE = 5, 0.75


def plain_title(title: Column) -> Column:
    """Lower-cased, white space collapsed, without a closing "(revised)" and punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(title), r"\s+", " "))
    return F.rtrim(F.trim(F.regexp_replace(plain, r"\(revised\)$", "")), F.lit(" .:;!"))


def titles_of_types(docs: DataFrame) -> DataFrame:
    """``title`` and ``type`` of every telling title.  ``docs``: (title, declared_type); blank titles tell nothing."""
    declared = docs.where("title <> '' and declared_type is not null").groupBy("title", "declared_type").agg(F.count("*").alias("n"))
    totals = declared.groupBy("title").agg(F.sum("n").alias("articles"), F.max(F.struct("n", "declared_type")).alias("most"))
    return totals.where((F.col("articles") >= ARTICLES) & (F.col("most.n") >= SHARE * F.col("articles"))).select(
        "title", F.col("most.declared_type").alias("type"))
