"""The repository catalogue and the lookup of a harvested folder's repository."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.operators.dims import small
from apertura.operators.packing import repositories_union
from apertura.operators.sequential import first_accepted


def repositories_candidates(sci: DataFrame, law: DataFrame) -> DataFrame:
    """Scientific lines then law lines, in line order, with a reason: 'incomplete' for a NULL or blank label,
    name or url; 'duplicate' when the label, name or url equals that of an earlier accepted line."""
    union = repositories_union(sci, law).withColumn(
        "load_order", F.when(F.col("source") == "sci", F.lit(0)).otherwise(F.lit(1)) * F.lit(10**12) + F.col("line_no")
    )
    blank = lambda c: F.col(c).isNull() | (F.trim(F.col(c)) == "")
    union = union.withColumn("incomplete", blank("label") | blank("name") | blank("url"))
    folded = first_accepted(
        union.select(
            "load_order", (~F.col("incomplete")).alias("eligible"), F.col("label").alias("k_label"),
            F.col("name").alias("k_name"), F.col("url").alias("k_url"),
        ),
        order="load_order",
        keys=["k_label", "k_name", "k_url"],
    )
    return union.join(folded.drop("eligible"), "load_order").withColumn(
        "reason", F.when(F.col("incomplete"), "incomplete").when(~F.col("accepted"), "duplicate")
    )


def repositories_from(candidates: DataFrame) -> DataFrame:
    """One row per accepted repository."""
    return candidates.where(F.col("reason").isNull()).select(
        F.col("label").alias("repo_label"),
        F.col("name").alias("repo_name"),
        "repo_wikidata_id",
        F.col("url").alias("repo_url"),
        F.col("info").alias("repo_info"),
        "source",
    )


def resolve_repository(scanned: DataFrame, repositories: DataFrame) -> DataFrame:
    """Adds ``repo_label``: the folder when it equals an accepted label exactly (case and spaces matter)."""
    labels = small(repositories.select(F.col("repo_label").alias("_label")))
    return scanned.join(labels, scanned["folder"] == labels["_label"], "left").withColumn(
        "repo_label", F.col("_label")
    ).drop("_label")
