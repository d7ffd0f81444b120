"""Journal default licences keyed by normalised ISSN."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalise_issn(col: Column) -> Column:
    """Trimmed and upper-cased, with a hyphen put after the fourth character of an eight-character id."""
    t = F.upper(F.trim(col))
    return F.when((F.length(t) == 8) & ~t.contains("-"), F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 4))).otherwise(t)


def issn_is_valid(issn: Column) -> Column:
    """Form NNNN-NNNC with C the check digit: digits weighted 8 down to 2, C = (11 - sum mod 11) mod 11, 10 as X."""
    digits = [F.substring(issn, p, 1).try_cast("int") for p in (1, 2, 3, 4, 6, 7, 8)]
    total = sum(d * w for d, w in zip(digits, range(8, 1, -1)))
    check = (F.lit(11) - total % 11) % 11
    expected = F.when(check == 10, F.lit("X")).otherwise(check.cast("string"))
    shape = issn.rlike(r"^[0-9]{4}-[0-9]{3}[0-9X]$")
    return F.coalesce(shape & (F.substring(issn, 9, 1) == expected), F.lit(False))


def normalise_licence_label(col: Column) -> Column:
    """Trimmed, lower-cased; '' and '#n/a' read as NULL."""
    t = F.lower(F.trim(col))
    return F.when(~t.isin("", "#n/a"), t)


def journal_defaults_load(journals: DataFrame) -> DataFrame:
    """One row per ISSN: the values of its last line, how many lines name it, and whether they disagree."""
    lines = journals.where(F.col("jou_id").isNotNull()).select(
        "line_no",
        normalise_issn(F.col("jou_id")).alias("issn"),
        normalise_licence_label(F.col("jou_dftLicense")).alias("default_licence"),
        "jou_name",
    )
    agg = lines.groupBy("issn").agg(
        F.max_by(F.struct("default_licence", "jou_name"), "line_no").alias("w"),
        F.count("*").cast("int").alias("n_lines"),
        F.count_distinct(F.coalesce(F.col("default_licence"), F.lit("\u0000null"))).alias("_variants"),
    )
    return agg.select(
        "issn",
        issn_is_valid(F.col("issn")).alias("valid"),
        "w.default_licence",
        "w.jou_name",
        "n_lines",
        (F.col("_variants") > 1).alias("conflicting"),
    )
