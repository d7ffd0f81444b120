"""The harvest ingest as a Structured Streaming query.

Harvested file rows arrive as Parquet files in a folder, in any order, possibly more than once.  The query
removes repeated file ids with Spark's streaming deduplication (the seen ids live in the state store and are
committed with the checkpoint), then each micro-batch goes through the same per-file verdicts as the batch ingest
and writes three things under the output folder, each as a part named by the batch id:

* ``files/``: one narrow record per new file (folder, pid, quarantine reason, refusal),
* ``docs_delta/``: the batch's winning accepted file per pid,
* ``counts/``: running per-folder counts (the previous batch's counts plus this batch's).

A part is written to ``batch=<id>/attempt=<uuid>`` and counts once its ``_SUCCESS`` marker exists.  A batch that
is replayed after a failure recomputes the same rows from the same checkpointed state, so whichever complete
attempt a reader takes, nothing is lost or counted twice.  The catalogue is the largest file id per pid over all
deltas: the log of deltas is the docs table, and each micro-batch costs in proportion to its own size.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apertura.operators.harvest import file_verdicts, latest_per_pid
from apertura.plans import inputs
from apertura.operators.rules import collect_rules
from apertura.sources.tables import _fs

ARTICLE_FILES_SCHEMA = "file_id bigint, path string, modified_at timestamp, length bigint, content binary"
FILE_RECORD_COLUMNS = ["file_id", "folder", "pid", "reason", "refusal", "accepted", "batch_id"]
COUNT_COLUMNS = ["folder", "files", "accepted", "quarantined", "rejected"]


def _complete_parts(spark: SparkSession, base: str, before: int | None = None) -> list[str]:
    """One complete attempt per batch id under ``base`` (the newest), optionally only for batches < ``before``."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    chosen = []
    for batch in fs.listStatus(jpath):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch=")):
            continue
        bid = int(name.split("=", 1)[1])
        if before is not None and bid >= before:
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(batch.getPath())
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            chosen.append((bid, attempts[-1]))
    return [p for _, p in sorted(chosen)]


def _read_parts(spark: SparkSession, base: str, schema: str, before: int | None = None) -> DataFrame:
    parts = _complete_parts(spark, base, before)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def _write_part(df: DataFrame, base: str, batch_id: int) -> None:
    path = f"{base}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)


FILES_SCHEMA = (
    "file_id bigint, folder string, pid string, reason string, refusal string, accepted boolean, batch_id bigint"
)
DOCS_SCHEMA = "pid string, repo_label string, dtd_id int, content string, kx map<string,string>, last_file_id bigint"
COUNTS_SCHEMA = "folder string, files bigint, accepted bigint, quarantined bigint, rejected bigint"


class HarvestStream:
    """A streaming harvest ingest writing under ``out_dir`` with its checkpoint at ``checkpoint_dir``.

    ``root`` is the folder of the raw input tables that hold the repository lists, the schema registry and the
    extraction rules; they are small and read once when the stream starts."""

    def __init__(self, spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str, group: int = 1):
        self.spark = spark
        self.root = root
        self.out_dir = out_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir
        self.group = group

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        v = file_verdicts(batch, self._repos, self._dtds, self._rules).withColumn("batch_id", F.lit(batch_id))
        v = v.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_part(v.select(*FILE_RECORD_COLUMNS), f"{self.out_dir}/files", batch_id)
            accepted = v.where(F.col("accepted")).select(
                "pid", "repo_label", "dtd_id", F.col("body").alias("content"), "kx", "file_id"
            )
            delta = latest_per_pid(accepted, ["repo_label", "dtd_id", "content", "kx", "file_id"]).withColumnRenamed(
                "file_id", "last_file_id"
            )
            _write_part(delta, f"{self.out_dir}/docs_delta", batch_id)
            prev = _complete_parts(spark, f"{self.out_dir}/counts", before=batch_id)
            previous = (
                spark.read.schema(COUNTS_SCHEMA).parquet(prev[-1])
                if prev
                else spark.createDataFrame([], COUNTS_SCHEMA)
            )
            now = v.groupBy("folder").agg(
                F.count("*").alias("files"),
                F.count_if(F.col("accepted")).alias("accepted"),
                F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
                F.count_if(F.col("reason").isNull() & F.col("refusal").isNotNull()).alias("rejected"),
            )
            counts = previous.unionByName(now).groupBy("folder").agg(
                *[F.sum(c).alias(c) for c in COUNT_COLUMNS[1:]]
            )
            _write_part(counts, f"{self.out_dir}/counts", batch_id)
        finally:
            v.unpersist()

    def start(self, source_dir: str, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
        spark = self.spark
        self._repos = inputs.repositories(spark, self.root).select("repo_label").persist()
        self._dtds = inputs.table(spark, self.root, "dtd_registry").persist()
        self._rules = collect_rules(inputs.rules(spark, self.root), self.group)
        stream = (
            spark.readStream.format("parquet")
            .schema(ARTICLE_FILES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(source_dir)
            .dropDuplicates(["file_id"])
        )
        writer = stream.writeStream.foreachBatch(self._handle).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    # -- readers ---------------------------------------------------------------------------------------------

    def catalog(self) -> DataFrame:
        """The documents catalogue: per pid the accepted file with the largest file id over all deltas."""
        deltas = _read_parts(self.spark, f"{self.out_dir}/docs_delta", DOCS_SCHEMA)
        best = deltas.groupBy("pid").agg(
            F.max_by(F.struct("repo_label", "dtd_id", "content", "kx", "last_file_id"), "last_file_id").alias("w")
        )
        return best.select("pid", "w.*")

    def file_records(self) -> DataFrame:
        return _read_parts(self.spark, f"{self.out_dir}/files", FILES_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.file_records().where(F.col("reason").isNotNull()).select("file_id", "pid", "folder", "reason")

    def rejects(self) -> DataFrame:
        return self.file_records().where(F.col("reason").isNull() & F.col("refusal").isNotNull()).select(
            "file_id", "pid", "folder", F.col("refusal").alias("reason")
        )

    def counts(self) -> DataFrame:
        parts = _complete_parts(self.spark, f"{self.out_dir}/counts")
        if not parts:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(parts[-1])
