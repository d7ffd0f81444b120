"""The journals and public bodies that publish documents, each under one identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.operators.components import components

AUTHORITY_COLUMNS = ["kind", "authority", "issns", "docs", "repositories", "default_licence"]


def journals(articles: DataFrame, defaults: DataFrame) -> DataFrame:
    """One row per journal.  ``articles``: (printed, electronic, repo_label, docs), ISSNs being NULL where there is none;
    ``defaults``: (issn, default_licence).

    ISSNs that one article names belong to one journal, and so do those linked through others.  Its default licence is the
    one that its ISSNs have, NULL if they differ."""
    linked = components(articles.select(F.col("printed").alias("a"), F.col("electronic").alias("b")))
    named = articles.withColumn("issn", F.coalesce("printed", "electronic")).where("issn is not null")
    issns = named.select(F.explode(F.array("printed", "electronic")).alias("issn")).where("issn is not null").distinct()
    issns = issns.join(linked, F.col("issn") == F.col("node"), "left").select("issn", F.coalesce("component", "issn").alias("authority"))
    licence = F.col("default_licence")
    known = issns.join(defaults.select("issn", "default_licence"), "issn", "left").groupBy("authority").agg(
        F.array_sort(F.collect_set("issn")).alias("issns"),
        F.when(F.min(licence) == F.max(licence), F.min(licence)).alias("default_licence"),
    )
    held = named.join(issns, "issn").groupBy("authority").agg(
        F.sum("docs").alias("docs"), F.array_sort(F.collect_set("repo_label")).alias("repositories"))
    return held.join(known, "authority").withColumn("kind", F.lit("sci")).select(AUTHORITY_COLUMNS)


def public_bodies(laws: DataFrame, defaults: DataFrame) -> DataFrame:
    """One row per public body: a repository and the authority before the colon of its documents' type, '' without one.
    ``laws``: (repo_label, doc_type); ``defaults``: (repo_label, default_licence)."""
    kind = F.coalesce(F.col("doc_type"), F.lit(""))
    level = F.when(kind.contains(":"), F.lower(F.trim(F.substring_index(kind, ":", 1)))).otherwise("")
    bodies = laws.groupBy("repo_label", level.alias("level")).agg(F.count("*").alias("docs"))
    return bodies.join(defaults, "repo_label", "left").select(
        F.lit("law").alias("kind"),
        F.concat("repo_label", F.lit(":"), "level").alias("authority"),
        F.array().cast("array<string>").alias("issns"),
        "docs",
        F.array("repo_label").alias("repositories"),
        "default_licence",
    )
