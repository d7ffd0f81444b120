"""Shared first steps of the jobs: the raw tables of an input folder and the catalogues derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.functions.xmlparse import cut_element
from apertura.operators.dims import small
from apertura.operators.docs import CATALOG_COLUMNS, assign_doc_ids, with_load_order
from apertura.operators.doctype import doctype_split
from apertura.operators.harvest import distinct_files, file_verdicts, harvest_docs, harvest_metadata, spread
from apertura.operators.repositories import repositories_candidates, repositories_from
from apertura.operators.rules import collect_rules, xpath_rules_load
from apertura.session import ship_package
from apertura.sources.tables import _fs, publish, read_latest, read_table
from apertura.sources.xml_corpus import scan_files

_dimensions: dict = {}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, root, name)


def _fingerprint(spark: SparkSession, root: str, names: tuple) -> tuple:
    out = []
    for name in names:
        fs, path = _fs(spark, f"{root.rstrip('/')}/{name}.parquet")
        # the data files, as a folder's own size and time say nothing about them
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            out.append((name, status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


_code_digest: list = []


def code_version() -> str:
    """A digest of this package's source: derived tables written by other code are never reused."""
    import hashlib
    import os

    if not _code_digest:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        for base, dirs, files in sorted(os.walk(pkg)):
            dirs.sort()
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(base, name), "rb") as f:
                        h.update(name.encode() + f.read())
        _code_digest.append(h.hexdigest()[:12])
    return _code_digest[0]


def dimension(spark: SparkSession, root: str, what: str, names: tuple, build) -> DataFrame:
    """A table derived from the inputs ``names``, computed once per version of their data files and written under the
    output folder.  Later jobs read the written table, whose real size Catalyst knows; a changed input, or changed code, is
    never answered from an old one."""
    import hashlib

    fingerprint = _fingerprint(spark, root, names)
    key = (spark.sparkContext.applicationId, root, what, fingerprint)
    if key not in _dimensions:
        digest = hashlib.sha1(repr((root, fingerprint, code_version())).encode()).hexdigest()[:16]
        table_name = f"_dimensions/{what}-{digest}"
        df = read_latest(spark, table_name)
        if df is None:
            publish(build(), table_name)
            df = read_latest(spark, table_name)
        _dimensions[key] = df
    return _dimensions[key]


def repository_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every repository line with the reason for which it is refused, if any."""
    return dimension(
        spark, root, "repositories", ("sci_repos", "law_repos"),
        lambda: repositories_candidates(table(spark, root, "sci_repos"), table(spark, root, "law_repos")),
    )


def repositories(spark: SparkSession, root: str) -> DataFrame:
    return repositories_from(repository_lines(spark, root))


def rules(spark: SparkSession, root: str) -> DataFrame:
    return dimension(
        spark, root, "xpath_rules", ("xpath_rules", "dtd_registry"),
        lambda: xpath_rules_load(table(spark, root, "xpath_rules"), table(spark, root, "dtd_registry")),
    )


def verdicts(
    spark: SparkSession,
    root: str,
    group: int | None = 1,
    with_repositories: bool = True,
    files: DataFrame | None = None,
    locate: bool = False,
) -> DataFrame:
    """Per-file verdicts over every row of ``article_files`` (copies included), or over ``files`` when given
    (a subset of its rows, such as one harvest batch)."""
    rule_list = collect_rules(rules(spark, root), group) if group is not None else None
    return file_verdicts(
        files if files is not None else table(spark, root, "article_files"),
        repositories(spark, root) if with_repositories else None,
        table(spark, root, "dtd_registry"),
        rule_list,
        locate,
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared output folder and read back: steps that use it more than once compute it once, and
    nothing is lost with an executor."""
    return df.sparkSession.read.parquet(publish(df, f"_work/{name}"))


def stored_batch(rows: DataFrame, name: str) -> DataFrame:
    """Document batch rows, stored with a ``row_id`` that tells copies of a row apart."""
    return stored(rows.withColumn("row_id", F.monotonically_increasing_id()), name)


def batch_documents(rows: DataFrame, run_ts, known: DataFrame | None = None) -> DataFrame:
    """The documents that a stored batch makes: per public id its accepted row latest in load order, with a document id.

    ``known`` is the catalogue so far, whose ids stay.  Contents aren't shuffled: the rows that another one replaces, and the ids
    that aren't just a hash, are found without them, and usually are few enough to be sent to where the contents lie."""
    accepted = with_load_order(rows.where("refusal is null").drop("refusal"))
    newest = accepted.groupBy("pid").agg(F.max(F.struct("load_order", "row_id")).alias("_newest"))
    replaced = accepted.select("pid", "row_id").join(newest, "pid").where("row_id != _newest.row_id").select("row_id")
    ids = assign_doc_ids(accepted.select("pid"), None if known is None else known.select("pid", "doc_id"))
    special = ids.where(F.col("doc_id") != F.xxhash64("pid")).withColumnRenamed("doc_id", "_id")
    latest = accepted.join(small(stored(replaced, "replaced")), "row_id", "left_anti").where("pid is not null")
    latest = latest.join(small(stored(special, "document_ids")), "pid", "left")
    return latest.withColumns({"doc_id": F.coalesce("_id", F.xxhash64("pid")), "info_modified": F.lit(run_ts).cast("timestamp")}).select(*CATALOG_COLUMNS)


FILE_COLUMNS = ["folder", "file_name", "pid", "modified_at", "length", "doctype", "dtd_id", "dtd_status", "repo_label",
                "reason", "refusal", "accepted", "kx", "elements"]


def file_records(spark: SparkSession, root: str, group: int = 1) -> DataFrame:
    """Everything known of each harvested file (one row per file id) but its content: reports read this stored table and
    neither parse nor shuffle an article."""
    return dimension(
        spark, root, f"file_records-{group}", ("article_files", "dtd_registry", "xpath_rules", "sci_repos", "law_repos"),
        lambda: distinct_files(verdicts(spark, root, group, locate=True), FILE_COLUMNS),
    )


def article_metadata(spark: SparkSession, root: str, group: int = 1) -> DataFrame:
    """The documents catalogue of the harvested files without their bodies."""
    return harvest_metadata(file_records(spark, root, group))


def with_body_values(spark: SparkSession, root: str, docs: DataFrame, **values) -> DataFrame:
    """``docs`` of ``article_metadata`` with columns computed from each document's XML ``body``.  They are computed where the
    files are read, so that only the values travel, not the articles."""
    wanted = small(docs.select(F.col("last_file_id").alias("file_id")))  # only these files are parsed
    files = doctype_split(scan_files(spread(table(spark, root, "article_files").join(wanted, "file_id", "left_semi"))))
    found = files.select(F.col("file_id").alias("last_file_id"), *[c.alias(n) for n, c in values.items()])
    return docs.join(found.dropDuplicates(["last_file_id"]), "last_file_id")


def with_element(spark: SparkSession, root: str, docs: DataFrame, kind: str) -> DataFrame:
    """``docs`` of ``article_metadata`` with their first 'abstract' or 'license' element as an XML fragment in a column of that
    name, NULL where there is none.  It is cut out of the text where it was found when the file was first read."""
    spans = file_records(spark, root).select("file_id", F.col("elements")[kind].alias("span")).where("span is not null")
    wanted = small(docs.select(F.col("last_file_id").alias("file_id")).join(spans, "file_id"))
    files = doctype_split(scan_files(table(spark, root, "article_files")).join(wanted, "file_id"))
    found = files.select(F.col("file_id").alias("last_file_id"), cut_element(F.col("body"), kind, F.col("span")).alias(kind))
    return docs.join(found.dropDuplicates(["last_file_id"]), "last_file_id", "left")


def harvest_catalog(spark: SparkSession, root: str, group: int = 1) -> DataFrame:
    """The documents catalogue of the harvested files: one row per pid with an accepted file."""
    return harvest_docs(verdicts(spark, root, group))
