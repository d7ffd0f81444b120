"""Which licence applies to a document, and how open that makes it.

The applicable licence is the first of: the licence the document states (an article's licence link, or a law
document's explicit licence), its journal's default licence (by print ISSN), its repository's default (law
repositories carry an implied licence), and finally the Berne fallback, which carries the obligations ask, by,
nc, nd and sa.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apertura.functions.text import BERNE, implied_licence, licence_from_url
from apertura.operators.dims import small


def kx_value(key: str) -> Column:
    return F.try_element_at(F.col("kx"), F.lit(key))


def info_value(key: str) -> Column:
    return F.try_element_at(F.col("info"), F.lit(key))


def stated_licence() -> Column:
    """An article's licence from its link; a law document's explicit licence, trimmed and lower-cased."""
    law_licence = F.lower(F.trim(info_value("license")))
    law_mode = F.lower(F.trim(info_value("license_mode")))
    law = F.when((law_mode == "explicit") & (law_licence != ""), law_licence)
    return F.coalesce(licence_from_url(kx_value("license_url")), law)


def print_issn() -> Column:
    return F.upper(F.trim(kx_value("issn_print")))


def publication_year() -> Column:
    year = F.trim(kx_value("pub_year"))
    return F.when(year.rlike("^[0-9]{4}$"), year.cast("int"))


def effective_licences(docs: DataFrame, journals: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per document: ``licence`` and the ``source`` that decided it ('stated', 'journal', 'repository', 'berne')."""
    cols = [c for c in ("info",) if c not in docs.columns]
    for c in cols:
        docs = docs.withColumn(c, F.lit(None).cast("map<string,string>"))
    base = docs.withColumn("_stated", stated_licence()).withColumn("_issn", print_issn())
    jd = small(journals.select(F.col("issn").alias("_j_issn"), F.col("default_licence").alias("_journal")))
    law_defaults = small(
        repositories.where(F.col("source") == "law").select(
            F.col("repo_label").alias("_r_label"),
            implied_licence(F.try_element_at(F.col("repo_info"), F.lit("dft_license"))).alias("_repo_default"),
        )
    )
    joined = base.join(jd, base["_issn"] == jd["_j_issn"], "left").join(
        law_defaults, base["repo_label"] == law_defaults["_r_label"], "left"
    )
    licence = F.coalesce("_stated", "_journal", "_repo_default", F.lit(BERNE))
    source = (
        F.when(F.col("_stated").isNotNull(), "stated")
        .when(F.col("_journal").isNotNull(), "journal")
        .when(F.col("_repo_default").isNotNull(), "repository")
        .otherwise(BERNE)
    )
    return joined.withColumn("licence", licence).withColumn("licence_source", source).drop(
        "_stated", "_issn", "_j_issn", "_journal", "_r_label", "_repo_default"
    )


def licence_keys(licence: Column):
    """(id_label, id_version) a licence name stands for: ``x/y`` is (x, y), a name without '/' is (name, '')."""
    label = F.when(licence.contains("/"), F.substring_index(licence, "/", 1)).otherwise(licence)
    version = F.when(licence.contains("/"), F.regexp_extract(licence, r"^[^/]*/(.*)$", 1)).otherwise(F.lit(""))
    return label, version


def agreement(docs: DataFrame, journals: DataFrame, *keep: Column) -> DataFrame:
    """Per document with metadata: print ISSN, stated licence, journal default and their agreement status, and the columns
    of ``docs`` in ``keep``."""
    base = docs.where(F.col("kx").isNotNull()).select(
        "pid", print_issn().alias("issn"), licence_from_url(kx_value("license_url")).alias("stated"), *keep
    )
    jd = small(journals.select(F.col("issn").alias("_j"), F.col("default_licence").alias("journal_default")))
    out = base.join(jd, base["issn"] == jd["_j"], "left").drop("_j")
    s, j = F.col("stated"), F.col("journal_default")
    status = (
        F.when(s.isNotNull() & j.isNotNull() & (s == j), "agree")
        .when(s.isNotNull() & j.isNotNull(), "disagree")
        .when(j.isNotNull(), "no_stated")
        .when(s.isNotNull(), "no_default")
        .otherwise("neither")
    )
    return out.withColumn("status", status)
