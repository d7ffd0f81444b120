"""Reading the raw input tables and publishing versioned output tables.

Raw inputs live in one folder as ``<name>.parquet``.  Outputs are written as immutable versions
``<output>/<table>/v=<run id>/``; a version counts once Spark's ``_SUCCESS`` marker is in it, and the newest
complete version is the table.  A rerun after a stop therefore never appends to, or half-replaces, an earlier
version, and nothing that an earlier run wrote has to be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apertura.session import new_run_id, output_root

RAW_TABLES = (
    "article_files",
    "law_docs",
    "citation_cases",
    "xpath_rules",
    "dtd_registry",
    "sci_repos",
    "law_repos",
    "journal_defaults",
    "licence_families",
    "licence_batches",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw input table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete versions of a published table, oldest first."""
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(status.getPath().toString())
    return sorted(out)


def publish(
    df: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    root: str | None = None,
    run_id: str | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a new version of ``table`` and return the version's path."""
    spark = df.sparkSession
    base = (root or output_root(spark)).rstrip("/")
    path = f"{base}/{table}/v={run_id or new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, table: str, root: str | None = None, fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version of a published table, or None when it was never written."""
    base = (root or output_root(spark)).rstrip("/")
    versions = complete_versions(spark, f"{base}/{table}")
    if not versions:
        return None
    return spark.read.format(fmt).load(versions[-1])
