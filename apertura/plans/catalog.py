"""Jobs that build and maintain the documents catalogue.

Every job is a function of ``(spark, root)``, ``root`` being the folder of the raw input tables.  Written tables
are new versions under the session's output folder (see ``apertura.sources.tables``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.operators import docs as D
from apertura.operators.dims import small
from apertura.operators.refresh import DIGESTS, affected_by, changed_keys, refreshed_metadata, rule_digests
from apertura.operators.rules import collect_rules
from apertura.plans import inputs, loads
from apertura.session import new_run_id
from apertura.sources.buckets import merge_buckets, read_buckets
from apertura.sources.tables import publish


def _now():
    return datetime.now(timezone.utc).replace(tzinfo=None)


def law_rows(spark: SparkSession, root: str) -> DataFrame:
    return D.law_doc_rows(inputs.table(spark, root, "law_docs"), inputs.repositories(spark, root))


def merge_documents(rows: DataFrame, table: str, run_ts, run: int | None = None) -> DataFrame:
    """Upsert the accepted batch rows into the published catalogue ``table`` and return it.

    Documents keep their ids, and with a ``run`` number also ``first_run``.  Only the buckets of the batch's public ids are
    rewritten; of the others, and of stored contents, nothing is read but ids."""
    spark = rows.sparkSession
    if "row_id" not in rows.columns:
        rows = inputs.stored_batch(rows, "batch")
    published = read_buckets(spark, table)
    new = inputs.batch_documents(rows, run_ts, published)
    if run is not None:
        if published is not None:
            again = published.select("pid", F.col("first_run").alias("_first")).join(rows.where("refusal is null").select("pid"), "pid", "left_semi")
            new = new.join(small(inputs.stored(again, "first_runs")), "pid", "left")
        first = F.lit(run) if published is None else F.coalesce("_first", F.lit(run))
        new = new.withColumns({"first_run": first, "last_run": F.lit(run)})
    merge_buckets(new.select(*D.CATALOG_COLUMNS, *(["first_run", "last_run"] if run is not None else [])), table)
    return read_buckets(spark, table)


def law_docs_ingest(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Law document lines upserted into the documents catalogue under their country repositories, beside the articles that it
    holds; writes the rejected lines too."""
    rows = inputs.stored_batch(law_rows(spark, root), "batch")
    out = D.law_docs_ingest(inputs.table(spark, root, "law_docs"), inputs.repositories(spark, root))
    if write:
        merge_documents(rows, "docs", _now())
        publish(rows.where(F.col("refusal").isNotNull()).select("row_ref", "pid", "repo_label", F.col("refusal").alias("reason")), "docs_law_rejects")
    return out


def batch_rows(spark: SparkSession, root: str, group: int = 1) -> DataFrame:
    """The document batch of a full load: law lines by line number, then harvested files by file id."""
    return law_rows(spark, root).unionByName(D.file_rows(inputs.verdicts(spark, root, group)))


def docs_upsert(spark: SparkSession, root: str, write: bool = True, run_ts=None) -> DataFrame:
    """The full document batch merged into an empty catalogue; per batch row its action, reason and doc id.
    Writes the new docs snapshot, the rejected rows and the per-row outcomes (returned as written)."""
    rows = inputs.stored_batch(batch_rows(spark, root), "batch")
    outcomes = D.upsert_outcomes(rows)
    catalog = inputs.batch_documents(rows, run_ts or _now())
    if write:
        merge_buckets(catalog, "docs", replace=True)
        catalog = read_buckets(spark, "docs")
        publish(outcomes.where(F.col("action") == "reject"), "docs_rejects")
    ids = D.assign_doc_ids(outcomes.select("pid"), catalog.select("pid", "doc_id"))
    result = outcomes.join(ids, "pid", "left").select("source", "row_ref", "pid", "action", "reason", "doc_id")
    if write:
        result = spark.read.parquet(publish(result, "docs_upsert_outcomes"))
    return result


def narrow_rows(spark: SparkSession, root: str) -> DataFrame:
    """``batch_rows`` without contents, one row per line or file, from the stored records of the harvested files."""
    files = inputs.file_records(spark, root).withColumn("body", F.lit(None).cast("string"))
    return law_rows(spark, root).unionByName(D.file_rows(files))


def full_catalog(spark: SparkSession, root: str, run_ts=None, with_ids: bool = False) -> DataFrame:
    """The docs catalogue of a full load (law documents and harvested articles) without contents, not written; document ids
    only when asked for."""
    return D.merge_catalog(narrow_rows(spark, root), None, run_ts or _now(), with_ids=with_ids)


def catalog_full_reload(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Rebuild every catalogue table from the raw inputs, each as a new complete version that replaces the
    previous one: licence families, licences, rules, repositories, then documents (law lines, then harvested
    files).  The schema registry is read, never rewritten.  Returns rows written and rejected per table."""
    from apertura.operators import licences as L
    from apertura.operators.repositories import repositories_from

    run_ts = run_ts or _now()
    fam_loaded = L.families_load(inputs.table(spark, root, "licence_families"))
    fams = L.accepted_families(fam_loaded)
    outcomes = loads.licence_outcomes(spark, root)
    lic = L.licence_catalog(outcomes, fams, run_ts)
    rules = inputs.rules(spark, root)
    cand = inputs.repository_lines(spark, root)
    repos = repositories_from(cand)

    counts = []

    def write(df, name, rejected):
        """The accepted rows, and beside them the rejected ones with their reasons."""
        if name == "docs":
            merge_buckets(df, name, replace=True)
            written = read_buckets(spark, name)
        else:
            written = spark.read.parquet(publish(df, name))
        counts.append((name, written.count(), spark.read.parquet(publish(rejected, f"{name}_rejects")).count()))

    write(fams, "license_families", fam_loaded.where(F.col("reason").isNotNull()))
    write(lic, "licenses", outcomes.where(F.col("action") == "reject"))
    write(rules.where(F.col("reason").isNull()).drop("reason"), "xpath_rules", rules.where(F.col("reason").isNotNull()))
    write(repos, "repositories", cand.where(F.col("reason").isNotNull()))

    rows = inputs.stored_batch(batch_rows(spark, root), "batch")
    rejected = D.upsert_outcomes(rows).where(F.col("action") == "reject")
    write(inputs.batch_documents(rows, run_ts), "docs", rejected)
    return spark.createDataFrame(counts, "table_name string, rows_written bigint, rows_rejected bigint")


DELIVERY_TABLE = "docs_published"


def apply_delivery(
    spark: SparkSession, root: str, law_docs: DataFrame, files: DataFrame, run: int, table: str = DELIVERY_TABLE
) -> DataFrame:
    """Merge one delivery of law lines and harvested files into the published catalogue ``table`` and return it as published.

    Law lines apply by line number, then files by file id; the last accepted row of a public id replaces what is published.
    Documents keep their ids; ``first_run`` and ``last_run`` tell which runs first and last wrote them, and only documents
    that this run wrote are stamped.  Refused rows are written beside the table with their reasons.  Applying a delivery
    again under the same run number changes no document."""
    rows = D.law_doc_rows(law_docs, inputs.repositories(spark, root)).unionByName(
        D.file_rows(inputs.verdicts(spark, root, files=files))
    )
    rows = inputs.stored_batch(rows, "delivery")
    published = read_buckets(spark, table)
    publish(D.upsert_outcomes(rows, published).where("action = 'reject'"), f"{table}_rejects")
    return merge_documents(rows, table, _now(), run)


def catalog_export(spark: SparkSession, root: str, catalog: DataFrame | None = None) -> DataFrame:
    """The docs catalogue as JSON lines, one folder per repository, maps as JSON objects and NULL as null.
    Returns per repository the documents and those with metadata, counted from the export read back."""
    from apertura.session import new_run_id, output_root

    docs = catalog if catalog is not None else full_catalog(spark, root)
    path = f"{output_root(spark)}/export/v={new_run_id()}"
    (
        docs.select("pid", "repo_label", "dtd_id", "kx", "info", F.col("repo_label").alias("repository"))
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .partitionBy("repository")
        .json(path)
    )
    back = spark.read.schema(
        "pid string, repo_label string, dtd_id int, kx map<string,string>, info map<string,string>, repository string"
    ).json(path)
    return back.groupBy("repo_label").agg(
        F.count("*").alias("docs"), F.count_if(F.col("kx").isNotNull()).alias("with_kx")
    )


def metadata_refresh(
    spark: SparkSession, root: str, group: int = 2, lo: str | None = None, hi: str | None = None, write: bool = True,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Recompute the extracted metadata of harvested documents with the rules of ``group``: every document when
    ``lo`` is None, the pid ``lo`` when only ``hi`` is None, else pids from ``lo`` to ``hi`` inclusive.

    ``docs`` is a published catalogue; without one, the harvested files are merged into an empty catalogue first.  The new
    snapshot has its columns, ids and stamps; only ``kx`` changes."""
    if docs is None:
        files = inputs.verdicts(spark, root) if write else inputs.file_records(spark, root).withColumn("body", F.lit(None).cast("string"))
        docs = D.merge_catalog(D.file_rows(files), None, _now(), with_ids=write)
    if lo is None:
        selected = F.lit(True)
    elif hi is None:
        selected = F.col("pid") == F.lit(lo)
    else:
        selected = (F.col("pid") >= F.lit(lo)) & (F.col("pid") <= F.lit(hi))
    fresh = inputs.file_records(spark, root, group).select(F.col("file_id").alias("row_ref"), F.lit("file").alias("source"), F.col("kx").alias("_new"))
    # a law document has no file and no metadata to extract
    refreshed = docs.join(fresh, ["source", "row_ref"], "left").withColumn("kx", F.when(selected, F.col("_new")).otherwise(F.col("kx")))
    if write:
        refreshed = spark.read.parquet(publish(refreshed.select(docs.columns), "docs_refreshed", partition_by=["repo_label"]))
    return refreshed.select("pid", "kx", selected.alias("refreshed"))


def metadata_and_rules(spark: SparkSession, root: str, group: int, changed: int):
    """Stored metadata of the harvested documents, the digests of the rules of ``group`` that gave them, and a changed rule set: with the
    rules of ``changed``, which replace those of ``group`` for keys that both define."""
    rules = inputs.rules(spark, root)
    old, new = collect_rules(rules, group), collect_rules(rules, changed)
    redefined = {r.jkey for r in new}
    return inputs.article_metadata(spark, root, group), rule_digests(old), [r for r in old if r.jkey not in redefined] + new


def metadata_rule_update(spark: SparkSession, root: str, group: int = 1, changed: int = 2) -> DataFrame:
    """Stored metadata after the rules of ``changed`` joined those of ``group``, and whether a document had to be read again for it.

    Writes the new metadata, and the digests of the rules behind them, from which the next change starts."""
    docs, before, rules = metadata_and_rules(spark, root, group, changed)
    new = refreshed_metadata(docs, inputs.table(spark, root, "article_files"), inputs.table(spark, root, "dtd_registry"), before, rules)
    publish(spark.createDataFrame(rule_digests(rules), DIGESTS), "docs_metadata_rules")
    written = spark.read.parquet(publish(new, "docs_metadata"))
    return written.select("pid", "kx", affected_by(changed_keys(before, rules)).alias("read_again"))


def docs_incremental_merge(spark: SparkSession, root: str, k: int = 4, run_ts=None) -> DataFrame:
    """Harvested files applied as ``k`` consecutive file-id ranges of near-equal size, each upserted into the
    catalogue that the previous ones left.  Each batch reads
    only its own range of raw rows (the range filter reaches the Parquet scan)."""
    run_ts = run_ts or _now()
    raw = inputs.table(spark, root, "article_files")
    bounds = raw.select("file_id").distinct().select(
        F.percentile_approx("file_id", [i / k for i in range(1, k)], 100000).alias("b")
    ).first()["b"] if k > 1 else []
    edges = [None] + sorted(set(bounds)) + [None]
    table = f"docs_incremental/{new_run_id()}"
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("file_id") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("file_id") <= F.lit(hi))
        rows = inputs.stored_batch(D.file_rows(inputs.verdicts(spark, root, files=raw.where(cond))), "batch")
        snapshot = merge_documents(rows, table, run_ts)
    return snapshot.select(
        "pid", "repo_label", "dtd_id", "content", "kx", F.col("row_ref").alias("last_file_id")
    )


def docs_change_set(spark: SparkSession, root: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Which pids a later batch inserted, updated or left alone: the catalogue of the files modified before
    ``cutoff`` (UTC), then an upsert of the other files.  Contents are compared by digest, so that no article is shuffled."""
    raw = inputs.table(spark, root, "article_files")
    # the cutoff is a UTC wall-clock time, whatever the session's time zone
    instant = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc)
    late = F.col("modified_at") >= F.lit(instant)
    accepted = inputs.verdicts(spark, root, files=raw).where("accepted").select(
        "pid", "file_id", late.alias("late"), F.sha2("body", 256).alias("digest")
    )
    side = lambda of: F.max_by(F.when(of, F.col("digest")), F.when(of, F.col("file_id")))
    per = accepted.groupBy("pid").agg(side(~F.col("late")).alias("before"), side(F.col("late")).alias("after"))
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNotNull(), "updated").otherwise("unchanged")
    return per.select(
        "pid",
        change.alias("change"),
        ((change == "updated") & (F.col("before") != F.col("after"))).alias("content_changed"),
    )


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines scanned (header included) and used per CSV-shaped input, files scanned, used and empty per folder."""
    from apertura.operators import licences as L
    from apertura.sources.manifest import blank_lines

    def csv_row(name, used_df):
        t = inputs.table(spark, root, name)
        stats = t.agg(F.count("*").alias("n"), F.count_if(blank_lines(t)).alias("empty")).first()
        return (name, stats["n"] + 1, used_df.count(), stats["empty"])

    cand = inputs.repository_lines(spark, root)
    fam_loaded = L.families_load(inputs.table(spark, root, "licence_families"))
    outcomes = loads.licence_outcomes(spark, root)
    rows = [
        csv_row("xpath_rules", inputs.rules(spark, root).where(F.col("reason").isNull())),
        csv_row("sci_repos", cand.where(F.col("reason").isNull() & (F.col("source") == "sci"))),
        csv_row("law_repos", cand.where(F.col("reason").isNull() & (F.col("source") == "law"))),
        csv_row("law_docs", law_rows(spark, root).where(F.col("refusal").isNull())),
        csv_row("licence_families", fam_loaded.where(F.col("reason").isNull())),
        csv_row("licence_batches", outcomes.where(F.col("action") != "reject")),
    ]
    csv_part = spark.createDataFrame(rows, "dataset string, scanned bigint, used bigint, empty bigint")
    xml_part = inputs.file_records(spark, root).groupBy("folder").agg(
        F.count("*").alias("scanned"),
        F.count_if(F.col("accepted")).alias("used"),
        F.count_if(F.col("length") == 0).alias("empty"),
    ).select(F.concat(F.lit("xml:"), F.col("folder")).alias("dataset"), "scanned", "used", "empty")
    return csv_part.unionByName(xml_part)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every NOT NULL, length, uniqueness and foreign-key violation among the candidate catalogue rows."""
    from apertura.operators import audit
    from apertura.operators.packing import law_doc_keys, repositories_union
    from apertura.sources.xml_corpus import scan_files

    union = repositories_union(inputs.table(spark, root, "sci_repos"), inputs.table(spark, root, "law_repos"))
    repos = union.select(
        F.concat("source", F.lit("_repos")).alias("source"),
        F.col("line_no").alias("row_ref"),
        (F.when(F.col("source") == "sci", F.lit(0)).otherwise(F.lit(1)) * F.lit(10**12) + F.col("line_no")).alias(
            "load_order"
        ),
        "label",
        "name",
        "url",
        "repo_wikidata_id",
    )
    of = lambda name: F.lit(name).alias("source")
    fams = inputs.table(spark, root, "licence_families").select(of("licence_families"), F.col("line_no").alias("row_ref"), F.col("line_no").alias("load_order"), "name")
    lic = inputs.table(spark, root, "licence_batches").select(
        of("licence_batches"), F.col("line_no").alias("row_ref"), F.col("line_no").alias("load_order"), "id_label", "id_version", "name", "family"
    )
    law = law_doc_keys(inputs.table(spark, root, "law_docs")).select(
        of("law_docs"), F.col("line_no").alias("row_ref"), "pid", "repo_label")
    files = (
        scan_files(inputs.table(spark, root, "article_files"))
        .select(of("article_files"), F.col("file_id").alias("row_ref"), "pid", F.col("folder").alias("repo_label"))
        .dropDuplicates(["row_ref"])
    )
    return audit.constraint_audit(repos, fams, lic, law.unionByName(files))
