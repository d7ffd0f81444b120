"""Catalogue constraints checked on candidate rows before anything is written.

Each rule tells which rows violate it; nothing stops at the first violation.  All rules that look at one row at a time run in one pass
over their table, and so do all that look for repeated values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apertura.operators.dims import small

VIOLATION_COLUMNS = ["table_name", "constraint", "column_name", "source", "row_ref", "value"]


def violation(constraint: str, column: str, bad: Column, value: Column | None = None) -> Column:
    """What a row violates, NULL if it keeps the rule."""
    found = F.struct(
        F.lit(constraint).alias("constraint"),
        F.lit(column).alias("column_name"),
        (F.col(column) if value is None else value).cast("string").alias("value"),
    )
    return F.when(bad, found)


def filled(column: str) -> Column:
    return violation("not_null", column, F.col(column).isNull() | (F.trim(F.col(column)) == ""))


def not_null(column: str) -> Column:
    return violation("not_null", column, F.col(column).isNull())


def at_most(column: str, length: int) -> Column:
    return violation("length", column, F.length(column) > length)


def known(column: str) -> Column:
    """The value must be a key that ``with_keys`` found; a NULL refers to nothing."""
    return violation("foreign_key", column, F.col(column).isNotNull() & F.col(f"_{column}_key").isNull())


def with_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``df`` and, for the rule ``known``, the key among ``keys`` (one column) that ``column`` names."""
    allowed = small(keys.toDF(f"_{column}_key").distinct())
    return df.join(allowed, df[column] == allowed[f"_{column}_key"], "left")


def violations(df: DataFrame, table: str, *rules: Column) -> DataFrame:
    """Every rule that each row violates, in one pass over the rows."""
    each = F.explode(F.filter(F.array(*rules), lambda v: v.isNotNull())).alias("v")
    found = df.select(F.lit(table).alias("table_name"), "source", F.col("row_ref").cast("string").alias("row_ref"), each)
    return found.select("table_name", "v.constraint", "v.column_name", "source", "row_ref", "v.value")


def repeated(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Every row after the first with a value that its column already had; a NULL value never repeats another."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("text")) for c in columns]))
    values = df.select("source", "row_ref", "load_order", cells.alias("cell")).where("cell.text is not null")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("load_order"))
    later = values.withColumn("place", place).where("place > 1")
    return later.select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("constraint"), F.col("cell.name").alias("column_name"), "source",
        F.col("row_ref").cast("string").alias("row_ref"), F.col("cell.text").alias("value"))


def held_by_other_name(licences: DataFrame, table: str) -> DataFrame:
    """Licence lines whose (id_label, id_version) an earlier line of a different name already holds; a key with a NULL
    is held by nobody.  Some earlier name differs exactly if the smallest or the largest does."""
    w = Window.partitionBy("id_label", "id_version").orderBy("load_order").rowsBetween(Window.unboundedPreceding, -1)
    keyed = licences.where(F.col("id_label").isNotNull() & F.col("id_version").isNotNull())
    earlier = keyed.withColumn("_low", F.min("name").over(w)).withColumn("_high", F.max("name").over(w))
    bad = F.col("_low").isNotNull() & ~(F.col("name").eqNullSafe(F.col("_low")) & F.col("name").eqNullSafe(F.col("_high")))
    return violations(earlier, table, violation("unique", "id_label,id_version", bad, F.concat_ws(",", "id_label", "id_version")))


def constraint_audit(
    repositories: DataFrame, families: DataFrame, licences: DataFrame, docs: DataFrame
) -> DataFrame:
    """All violations among candidate rows, none of which is refused first: keys may name any candidate.

    All have ``source`` (the input table).  ``repositories``: (row_ref, load_order, label, name, url, repo_wikidata_id); ``families``: (row_ref,
    load_order, name); ``licences``: (row_ref, load_order, id_label, id_version, name, family); ``docs``: (row_ref,
    pid, repo_label)."""
    named = with_keys(licences, "family", families.select("name"))
    # a blank family is none
    family = F.when(F.trim("family") != "", known("family"))
    parts = [
        violations(repositories, "repositories", filled("label"), at_most("label", 32), filled("name"), filled("url"), at_most("url", 255),
                   at_most("repo_wikidata_id", 16)),
        repeated(repositories, "repositories", "label", "name", "url"),
        violations(families, "license_families", filled("name")),
        repeated(families, "license_families", "name"),
        violations(named, "licenses", not_null("id_label"), not_null("id_version"), not_null("name"), at_most("id_label", 32),
                   at_most("id_version", 32), at_most("name", 64), family),
        held_by_other_name(licences, "licenses"),
        violations(with_keys(docs, "repo_label", repositories.select("label")), "docs", filled("pid"), at_most("pid", 255), known("repo_label")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
