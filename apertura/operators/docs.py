"""The documents catalogue: law-document lines, upserts keyed by public id, and stable document ids.

A document is keyed by its public id alone.  Within a batch the last accepted row of a pid wins; across batches a
row replaces the catalogue's version only when it comes later in load order (for files: a larger file id), so
applying batches in any split gives the same catalogue as one load.  Ids are 64-bit hashes of the pid, checked for
collisions against each other and against the ids already in the catalogue, so an id never changes once given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.operators.dims import small
from apertura.operators.packing import blank_to_empty, law_doc_keys

LAW_INFO_FIELDS = ["license", "license_mode", "url_html", "url_pdf"]
SOURCE_RANK = {"law": 0, "file": 1}
CATALOG_COLUMNS = [
    "doc_id",
    "pid",
    "repo_label",
    "dtd_id",
    "content",
    "info",
    "kx",
    "source",
    "row_ref",
    "load_order",
    "info_modified",
]
LOAD_ORDER_SCALE = 2**61  # row references (line numbers, file ids) stay below this


def load_order(source_rank: F.Column, row_ref: F.Column) -> F.Column:
    """One sortable number per batch row: law lines before files, each in its own order."""
    return source_rank.cast("bigint") * F.lit(LOAD_ORDER_SCALE) + row_ref.cast("bigint")


def law_doc_rows(law_docs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Law lines as batch rows: repository ``lex:<country>``, pid, packed info, and reason 'repository' when the
    repository is not catalogued."""
    keys = law_doc_keys(law_docs)
    info = F.create_map(*[x for f in LAW_INFO_FIELDS for x in (F.lit(f), blank_to_empty(F.col(f)))])
    rows = law_docs.join(keys, "line_no").select(
        F.lit("law").alias("source"),
        F.col("line_no").alias("row_ref"),
        "pid",
        "repo_label",
        F.lit(None).cast("int").alias("dtd_id"),
        F.lit(None).cast("string").alias("content"),
        info.alias("info"),
        F.lit(None).cast("map<string,string>").alias("kx"),
    )
    labels = small(repositories.select(F.col("repo_label").alias("_known")))
    rows = rows.join(labels, rows["repo_label"] == labels["_known"], "left")
    return rows.withColumn("refusal", F.when(F.col("_known").isNull(), F.lit("repository"))).drop("_known")


def file_rows(verdicts: DataFrame) -> DataFrame:
    """Harvested files as batch rows (copies of a file stay; they collapse in the per-pid merge)."""
    return verdicts.select(
        F.lit("file").alias("source"),
        F.col("file_id").alias("row_ref"),
        "pid",
        F.coalesce(F.col("repo_label"), F.col("folder")).alias("repo_label"),
        "dtd_id",
        F.col("body").alias("content"),
        F.lit(None).cast("map<string,string>").alias("info"),
        "kx",
        "refusal",
    )


def with_load_order(rows: DataFrame) -> DataFrame:
    rank = F.when(F.col("source") == "law", F.lit(0)).otherwise(F.lit(1))
    return rows.withColumn("load_order", load_order(rank, F.col("row_ref")))


def assign_doc_ids(pids: DataFrame, existing: DataFrame | None = None, max_rounds: int = 8) -> DataFrame:
    """``(pid, doc_id)`` for every pid: its catalogue id if it has one, else a 64-bit hash that no other pid holds.

    A clash (two new pids with one hash, or a new hash equal to a held id) is settled deterministically: the
    smallest clashing new pid keeps the hash unless an existing id holds it, the others rehash with a salt."""
    distinct = pids.select("pid").distinct()
    if existing is not None:
        held = existing.select("pid", "doc_id")
        new = distinct.join(held.select("pid"), "pid", "left_anti")
    else:
        held = None
        new = distinct
    cand = new.withColumn("doc_id", F.xxhash64("pid"))
    for salt in range(1, max_rounds + 1):
        taken = cand.groupBy("doc_id").agg(F.min("pid").alias("keeper"), F.count("*").alias("n"))
        clashing = taken.where(F.col("n") > 1)
        if held is not None:
            owned = held.select("doc_id").distinct().withColumn("owned", F.lit(True))
            judged = cand.join(taken, "doc_id").join(owned, "doc_id", "left")
            lose = F.coalesce(F.col("owned"), F.lit(False)) | (F.col("pid") != F.col("keeper"))
        else:
            if clashing.limit(1).count() == 0:
                break
            judged = cand.join(taken, "doc_id")
            lose = F.col("pid") != F.col("keeper")
        losers = judged.where(lose)
        if losers.limit(1).count() == 0:
            break
        cand = judged.select(
            "pid", F.when(lose, F.xxhash64("pid", F.lit(salt))).otherwise(F.col("doc_id")).alias("doc_id")
        )
    else:
        raise RuntimeError("document ids still clash after rehashing")
    return cand if held is None else held.unionByName(cand)


def upsert_outcomes(rows: DataFrame, existing: DataFrame | None = None, keep: list[str] = ()) -> DataFrame:
    """Per batch row (copies collapsed): action 'reject' with its reason, 'insert' for the first accepted row of
    a pid not yet in the catalogue, 'update' otherwise.  ``keep`` names extra narrow columns to carry."""
    narrow = with_load_order(rows.select("source", "row_ref", "pid", "refusal", *keep)).dropDuplicates(
        ["source", "row_ref"]
    )
    accepted = narrow.where(F.col("refusal").isNull())
    firsts = accepted.groupBy("pid").agg(F.min("load_order").alias("_first"))
    out = narrow.join(firsts, "pid", "left")
    if existing is not None:
        present = existing.select("pid").withColumn("_present", F.lit(True))
        out = out.join(present, "pid", "left")
        is_new = F.col("_present").isNull()
    else:
        is_new = F.lit(True)
    action = (
        F.when(F.col("refusal").isNotNull(), "reject")
        .when(is_new & (F.col("load_order") == F.col("_first")), "insert")
        .otherwise("update")
    )
    return out.select(
        "source", "row_ref", "pid", action.alias("action"), F.col("refusal").alias("reason"), *keep
    )


def merge_catalog(
    rows: DataFrame, existing: DataFrame | None, run_ts, batch_wins: bool = True, with_ids: bool = True
) -> DataFrame:
    """The catalogue after applying the accepted batch rows.  Within the batch the row latest in load order wins.
    With ``batch_wins`` (an upsert) the batch's version replaces the catalogue's; without it (rows arriving in
    any order, as in a stream) the version latest in load order wins wherever it came from.  A pid keeps its id;
    a version that wins is stamped with the run time, the others keep their stamp.  Readers that need no ids
    pass ``with_ids=False`` and skip the id check (which reads the merged rows a second time)."""
    batch = with_load_order(rows.where(F.col("refusal").isNull()).drop("refusal")).withColumn(
        "info_modified", F.lit(run_ts).cast("timestamp")
    )
    payload = ["repo_label", "dtd_id", "content", "info", "kx", "source", "row_ref", "load_order", "info_modified"]
    if existing is not None:
        both = existing.select("pid", *payload, F.lit(0).alias("_epoch")).unionByName(
            batch.select("pid", *payload, F.lit(1).alias("_epoch"))
        )
    else:
        both = batch.select("pid", *payload, F.lit(1).alias("_epoch"))
    order = F.struct("_epoch", "load_order") if batch_wins else F.col("load_order")
    latest = both.groupBy("pid").agg(F.max_by(F.struct(*payload), order).alias("w")).select("pid", "w.*")
    if not with_ids:
        return latest.withColumn("doc_id", F.lit(None).cast("bigint")).select(*CATALOG_COLUMNS)
    # the merged pids are the catalogue's plus the batch's accepted ones: ids come from those narrow rows
    ids = assign_doc_ids(batch.select("pid"), existing)
    return latest.join(ids, "pid").select(*CATALOG_COLUMNS)


def law_docs_ingest(law_docs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Law lines into documents: per pid the accepted line with the largest line number."""
    rows = law_doc_rows(law_docs, repositories).where(F.col("refusal").isNull())
    picked = rows.groupBy("pid").agg(F.max_by(F.struct("repo_label", "info", "row_ref"), "row_ref").alias("w"))
    return picked.select("pid", "w.repo_label", "w.info", F.col("w.row_ref").alias("last_line_no"))
