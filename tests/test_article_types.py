"""Titles that tell an article's type, from made-up articles."""

from pyspark.sql import functions as F

from apertura.operators.article_types import plain_title, titles_of_types
from tests.helpers import rows_of


def test_titles_that_one_type_keeps_using_tell_it(spark):
    rows = [("  Errata \n(Revised)", "correction")] * 3 + [("ERRATA.", "correction"), ("errata", "research-article"), ("errata", None)]
    rows += [("editorial", "editorial")] * 4 + [("news", "other")] * 3 + [("news", "letter")] * 3 + [(None, "letter")] * 9 + [(" ", "letter")] * 9
    docs = spark.createDataFrame(rows, "raw string, declared_type string").withColumn("title", plain_title(F.col("raw")))
    # four editorials are too few, and news are of two types
    assert rows_of(titles_of_types(docs)) == [("errata", "correction")]
