"""Jobs over the harvested XML files: scanning, splitting, quarantine, resolution, extraction and the ingest.

Every job is a function of ``(spark, root)``, ``root`` being the folder of the raw input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.functions.xmlparse import path_values
from apertura.operators.doctype import doctype_split as split_doctype
from apertura.operators.doctype import resolve_dtd as lookup_dtd
from apertura.operators.harvest import distinct_files, harvest_docs
from apertura.operators.rules import rule_dtd_check as check_rule_dtds
from apertura.operators.rules import rules_for_docs as pair_rules
from apertura.plans import inputs
from apertura.sources import xml_corpus
from apertura.sources.tables import publish


def xml_corpus_scan(spark: SparkSession, root: str) -> DataFrame:
    """Harvested files as rows: repository folder, public id, modification time, decoded text, empty flag."""
    return xml_corpus.xml_corpus_scan(inputs.table(spark, root, "article_files")).select(*xml_corpus.SCAN_COLUMNS)


def doctype_split(spark: SparkSession, root: str) -> DataFrame:
    """Each decodable file's DOCTYPE declaration (white space collapsed) and its body without it."""
    scanned = xml_corpus.xml_corpus_scan(inputs.table(spark, root, "article_files")).where(F.col("text").isNotNull())
    return split_doctype(scanned).select("file_id", "doctype", "body")


def _with_refusals(verdicts: DataFrame, table: str, reason: F.Column) -> DataFrame:
    """The verdicts, written once and read back; those with a reason are written to ``table`` too."""
    spark = verdicts.sparkSession
    stored = spark.read.parquet(publish(verdicts, f"_verdicts/{table}"))
    publish(stored.withColumn("reason", reason).where("reason is not null"), table)
    return stored


def xml_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct file with the reason it is refused ('empty', 'encoding', 'doctype', 'malformed') or NULL."""
    v = inputs.verdicts(spark, root, group=None, with_repositories=False)
    return _with_refusals(distinct_files(v, ["pid", "folder", "reason"]), "quarantine_files", F.col("reason"))


def resolve_repository(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct file's folder resolved to a catalogued repository label, or flagged as unknown."""
    from apertura.operators.repositories import resolve_repository as lookup

    scanned = xml_corpus.scan_files(inputs.table(spark, root, "article_files")).select("file_id", "folder")
    out = lookup(scanned, inputs.repositories(spark, root)).dropDuplicates(["file_id"])
    out = out.select("file_id", "folder", "repo_label", F.col("repo_label").isNull().alias("rejected"))
    return _with_refusals(out, "repository_rejects", F.when(F.col("rejected"), "repository"))


def resolve_dtd(spark: SparkSession, root: str) -> DataFrame:
    """Each decodable file's doctype resolved to a registered DTD by label or whole doctype string."""
    scanned = xml_corpus.scan_files(inputs.table(spark, root, "article_files")).where(F.col("text").isNotNull())
    split = split_doctype(scanned).select("file_id", "text", "doctype")
    out = lookup_dtd(split, inputs.table(spark, root, "dtd_registry"))
    out = out.select("file_id", "dtd_id", F.col("dtd_status").alias("status")).dropDuplicates(["file_id"])
    return _with_refusals(out, "dtd_rejects", F.when(F.col("status") == "unknown", "dtd"))


def _clean_files(spark: SparkSession, root: str, group: int | None = 1) -> DataFrame:
    """Files accepted by the quarantine, one row per file id, with DTD and metadata map."""
    v = inputs.verdicts(spark, root, group=group, with_repositories=False)
    return v.where(F.col("reason").isNull()).dropDuplicates(["file_id"])


def extract_metadata(spark: SparkSession, root: str, group: int = 1) -> DataFrame:
    """Per well-formed file, the map of metadata that the applicable rules of ``group`` extract."""
    return _clean_files(spark, root, group).select("file_id", "kx")


def _path_job(spark: SparkSession, root: str, path: str, namespaces: dict | None, how: str) -> DataFrame:
    """One path over the files the quarantine accepts, in a single parse per file: the path UDF gives NULL for a
    body that is not well-formed, which is exactly the quarantine's last test."""
    from apertura.operators.harvest import pre_parse_reason, spread

    split = split_doctype(xml_corpus.scan_files(spread(inputs.table(spark, root, "article_files"))))
    vals = split.where(pre_parse_reason().isNull()).withColumn("_v", path_values(path, namespaces)(F.col("body")))
    vals = vals.where(F.col("_v").isNotNull())
    if how == "first":
        value = F.try_element_at(F.col("_v"), F.lit(1))
    else:
        value = F.array_join(F.col("_v"), "")
    return vals.select("file_id", value.alias("value")).dropDuplicates(["file_id"])


DOI_PATH = '/article/front/article-meta/article-id[@pub-id-type="doi"]/text()'
TITLE_PATH = "/article/front//article-title//text()"
LICENSE_HREF_PATH = "//permissions/license/@x:href"
XLINK = {"x": "http://www.w3.org/1999/xlink"}


def xpath_first(spark: SparkSession, root: str, path: str = DOI_PATH, coalesce: bool = False) -> DataFrame:
    """The first node one path selects in each well-formed document, as text; NULL (or '' with ``coalesce``)."""
    out = _path_job(spark, root, path, None, "first")
    if coalesce:
        out = out.withColumn("value", F.coalesce(F.col("value"), F.lit("")))
    return out


def xpath_all(spark: SparkSession, root: str, path: str = TITLE_PATH) -> DataFrame:
    """All nodes one path selects in each well-formed document, joined without separator."""
    return _path_job(spark, root, path, None, "all")


def xpath_namespaced(
    spark: SparkSession, root: str, path: str = LICENSE_HREF_PATH, namespaces: dict | None = None
) -> DataFrame:
    """Like ``xpath_all`` with the path's prefixes bound by the caller, matched by namespace URI."""
    return _path_job(spark, root, path, namespaces or XLINK, "all")


def rules_for_docs(spark: SparkSession, root: str, group: int = 1) -> DataFrame:
    """The (file, rule) pairs that apply by the file's DTD and the rule's DTD list."""
    clean = _clean_files(spark, root, group=None).select("file_id", "dtd_id")
    return pair_rules(clean, inputs.rules(spark, root), group)


def rule_dtd_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each rule's DTD list holds only registered ids, each once."""
    return check_rule_dtds(inputs.table(spark, root, "xpath_rules"), inputs.table(spark, root, "dtd_registry"))


def xpath_rules_load(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """The rule lines parsed and judged; accepted rules are written as the rules table, the others as rejects."""
    loaded = inputs.rules(spark, root)
    if write:
        publish(loaded.where(F.col("reason").isNull()).drop("reason"), "xpath_rules")
        publish(loaded.where(F.col("reason").isNotNull()), "xpath_rules_rejects")
    return loaded


def harvest_outputs(v: DataFrame):
    """The catalogue rows and the per-file records of one harvest: (docs, quarantine, rejects, empty files)."""
    docs = harvest_docs(v)
    per_file = distinct_files(v, ["pid", "folder", "file_name", "modified_at", "length", "reason", "refusal"])
    quarantine = per_file.where(F.col("reason").isNotNull()).select("file_id", "pid", "folder", "reason")
    rejects = per_file.where(F.col("reason").isNull() & F.col("refusal").isNotNull()).select(
        "file_id", "pid", "folder", F.col("refusal").alias("reason")
    )
    empty = per_file.where(F.col("length") == 0).select("file_id", "folder", "file_name", "modified_at")
    return docs, quarantine, rejects, empty


def xml_harvest_ingest(spark: SparkSession, root: str, group: int = 1, write: bool = True) -> DataFrame:
    """Harvested files to catalogue documents with extracted metadata.

    Writes the docs table partitioned by repository, the quarantine (empty, undecodable, malformed files), the
    rejects (unknown repository or DTD) and the list of empty files, each as a new version; returns the docs."""
    v = inputs.verdicts(spark, root, group)
    if not write:
        return harvest_docs(v)
    docs, quarantine, rejects, empty = harvest_outputs(inputs.stored(v, "verdicts"))
    path = publish(docs, "docs_harvest", partition_by=["repo_label"])
    publish(quarantine, "quarantine")
    publish(rejects, "rejects")
    publish(empty, "empty_files")
    return spark.read.parquet(path).select("pid", "repo_label", "dtd_id", "content", "kx", "last_file_id")
