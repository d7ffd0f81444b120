"""Jobs for the people who keep the catalogue: what laws cite, what the next harvest should fetch, and which lines look wrong.

Every job is a function of ``(spark, root)``, ``root`` being the folder of the raw input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.operators.themes import cited_themes, themes_of_cases
from apertura.operators.urns import urn_conflicts
from apertura.plans import inputs, loads
from apertura.sources.tables import publish


def cited_themes_load(spark: SparkSession, root: str) -> DataFrame:
    """The themes that laws cite, and which of them laws make mandatory though they aren't open.

    Writes the themes and the links between laws and themes."""
    themed = inputs.stored(themes_of_cases(loads.citation_cases(spark, root)), "themed_cases")
    publish(themed.select("country", "law_pid", "theme").distinct(), "law_themes")
    return spark.read.parquet(publish(cited_themes(themed), "cited_themes"))


def harvest_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Articles that the catalogue lacks or holds only in an outdated version, with the reason.

    An article is known from its files or from its funding.  It is missing if none of its files was accepted, and outdated if the
    newest was refused but an older one accepted."""
    files = inputs.file_records(spark, root).groupBy("pid").agg(
        F.max_by(F.struct("file_id", "folder", "refusal"), "file_id").alias("newest"), F.bool_or("accepted").alias("held"))
    funded = inputs.table(spark, root, "article_funding").where("trim(pid) <> ''").select("pid").distinct()
    known = files.join(funded, "pid", "full").where("newest is null or newest.refusal is not null")
    return known.select(
        "pid",
        F.when(F.col("held"), "outdated").otherwise("missing").alias("status"),
        "newest.file_id",
        "newest.folder",
        F.when(F.col("newest").isNull(), "unharvested").otherwise(F.col("newest.refusal")).alias("reason"),
    )


def law_urn_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lines about laws whose country, type, year or code contradicts the official identifier in their own link."""
    pieces = F.filter(F.split(F.lower(F.trim("local")), ";"), lambda p: p != "")
    sides = {"law_docs": F.col("country"), "citation_cases": F.try_element_at(pieces, F.lit(1))}
    laws, cases = (
        urn_conflicts(inputs.table(spark, root, name), country).select(F.lit(name).alias("source"), "*") for name, country in sides.items()
    )
    return laws.unionByName(cases)
