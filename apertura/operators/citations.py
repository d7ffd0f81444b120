"""Law citation cases: laws that cite other works, whether those are open, and whether citing is mandatory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apertura.operators.packing import blank_to_empty

CASE_COLUMNS = [
    "local",
    "doc_type",
    "doc_year",
    "doc_code",
    "is_open",
    "citation_mechanism",
    "citation_rule",
    "citation_texts",
    "url_html",
    "local_comments",
]


def _flag(col: Column) -> Column:
    t = F.lower(F.trim(col))
    return F.when(t == "yes", True).when(t == "no", False)


def _lower_or_null(col: Column) -> Column:
    t = F.lower(F.trim(col))
    return F.when(t != "", t)


def citation_cases_load(cases: DataFrame) -> DataFrame:
    """One row per distinct case (lines equal but for line_no collapse to the smallest), with the place path
    split into country, state and city and the flags normalised."""
    distinct = cases.groupBy(*CASE_COLUMNS).agg(F.min("line_no").alias("line_no"))
    pieces = F.filter(F.split(F.lower(F.trim(F.col("local"))), ";"), lambda p: p != "")
    return distinct.select(
        "line_no",
        F.try_element_at(pieces, F.lit(1)).alias("country"),
        F.try_element_at(pieces, F.lit(2)).alias("state"),
        F.try_element_at(pieces, F.lit(3)).alias("city"),
        F.concat_ws(
            ":", blank_to_empty(F.col("doc_type")), blank_to_empty(F.col("doc_year")), blank_to_empty(F.col("doc_code"))
        ).alias("law_pid"),
        _flag(F.col("is_open")).alias("is_open"),
        _lower_or_null(F.col("citation_mechanism")).alias("mechanism"),
        _lower_or_null(F.col("citation_rule")).alias("rule"),
        "citation_texts",
        "url_html",
        "local_comments",
    )


def closed_citations(loaded: DataFrame) -> DataFrame:
    """Per (country, mechanism): cases where a non-open work is mandatory, the distinct laws among them, and all
    obligations whatever their openness."""
    obligation = F.col("rule") == "obligation"
    selected = (F.col("is_open") == F.lit(False)) & obligation
    agg = loaded.groupBy("country", "mechanism").agg(
        F.count_if(selected).alias("cases"),
        F.count_distinct(F.when(selected, F.col("law_pid"))).alias("laws"),
        F.count_if(obligation).alias("obligations"),
    )
    return agg.where(F.col("cases") > 0)


def open_citation_share(loaded: DataFrame) -> DataFrame:
    """Per country: cases, open, closed, unknown and the open share of the known ones."""
    agg = loaded.groupBy("country").agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("is_open") == F.lit(True)).alias("open"),
        F.count_if(F.col("is_open") == F.lit(False)).alias("closed"),
        F.count_if(F.col("is_open").isNull()).alias("unknown"),
    )
    return agg.withColumn("open_share", F.try_divide(F.col("open"), F.col("open") + F.col("closed")).cast("double"))
