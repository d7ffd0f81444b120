"""Session helpers: a sensible local session, and where jobs write their tables."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "apertura.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "apertura") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("APERTURA_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write catalogue tables.

    ``apertura.output.dir`` wins; otherwise the shared folder the cluster names in ``spark.checkpoint.dir``.
    Writing under a shared folder (not a machine-local one) keeps outputs reachable after an executor is lost.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/apertura"
    if spark.sparkContext.master.startswith("local"):
        # a single machine: its own scratch folder is shared by every task
        import tempfile

        local = tempfile.mkdtemp(prefix="apertura-out-")
        spark.conf.set(OUTPUT_CONF, local)
        return local
    raise RuntimeError(
        "No output folder: set spark.checkpoint.dir (a shared folder) or apertura.output.dir on the session"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the context's folder, else use ``spark.checkpoint.dir``, else
    a folder under the output root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or output_root(spark) + "/_checkpoints")


def checkpointed(df):
    """``df`` written to the checkpoint folder and read from there: later steps never recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, used for streaming checkpoints."""
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        return output_root(spark) + "/_checkpoints"
    return checkpoint.rstrip("/")


def new_run_id() -> str:
    """A run id that sorts in time order and never repeats: UTC time plus a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}-" + uuid.uuid4().hex[:8]


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per Spark context.

    The Arrow-batched helpers run in Python workers, which on a cluster do not see the driver's files.  The
    package is zipped from the driver's copy and added with ``addPyFile``, which Spark distributes itself."""
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="apertura-pkg-"), "apertura.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(key)
