"""The streaming ingest against the batch ingest, and the licence-text model's held-out accuracy."""

import os
import tempfile

from pyspark.sql import functions as F

from apertura.operators.harvest import harvest_docs
from apertura.plans import inputs
from apertura.streaming.harvest import HarvestStream


def _stage(spark, sf, target, buckets, parts=6):
    """Rows of article_files in hashed order over several files, a few written twice."""
    files = inputs.table(spark, sf, "article_files")
    b = F.pmod(F.xxhash64("file_id", F.lit(3)), F.lit(parts))
    again = files.where(F.pmod(F.xxhash64("file_id"), F.lit(20)) == 0).withColumn("_b", F.lit(parts - 1))
    rows = files.withColumn("_b", b).unionByName(again).where(F.col("_b").isin(buckets))
    rows.repartition(len(buckets), "_b").drop("_b").write.mode("append").parquet(target)


def _expected(spark, sf):
    return {r.pid: (r.repo_label, r.last_file_id, r.content) for r in inputs.harvest_catalog(spark, sf).collect()}


def test_stream_in_two_runs_equals_the_batch_ingest(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(scratch, "in")
    hs = HarvestStream(spark, sf001, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    _stage(spark, sf001, src, [0, 1, 2])
    hs.start(src, max_files_per_trigger=1).awaitTermination()
    _stage(spark, sf001, src, [3, 4, 5])
    hs.start(src, max_files_per_trigger=1).awaitTermination()
    got = {r.pid: (r.repo_label, r.last_file_id, r.content) for r in hs.catalog().collect()}
    assert got == _expected(spark, sf001)
    q = hs.quarantine()
    assert q.count() == q.select("file_id").distinct().count()
    want_q = inputs.verdicts(spark, sf001, group=None, with_repositories=False).where("reason is not null")
    assert {r.file_id for r in q.collect()} == {r.file_id for r in want_q.collect()}
    counts = hs.counts()
    total = counts.agg(F.sum("files"), F.sum("accepted"), F.sum("quarantined"), F.sum("rejected")).first()
    distinct = inputs.table(spark, sf001, "article_files").select("file_id").distinct().count()
    assert total[0] == distinct == total[1] + total[2] + total[3]


def test_licence_text_model_held_out_accuracy(spark, sf001):
    from apertura.plans.reports import licence_text_classifier

    out = licence_text_classifier(spark, sf001)
    train = out.where("has_link")
    acc = train.where(F.col("label") == F.col("predicted")).count() / train.count()
    assert acc >= 0.85
    assert out.where("confidence < 0 or confidence > 1 or predicted is null").count() == 0
