"""From harvested file rows to accepted documents: the per-file verdict and the per-pid winner.

Per file, in one pass and without a shuffle: folder and public id from the path, UTF-8 check, DOCTYPE split, DTD
and repository lookups (broadcast joins against small dimensions), then one Python parse of the body that both
checks well-formedness and evaluates every applicable extraction rule.  Copies of a row (same file id) are not
removed here: the only wide step is the per-pid merge, which collapses copies and picks the largest file id in the
same shuffle, with map-side partial aggregation so that a hot pid never lands whole on one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.functions.xmlparse import Rule, document_check
from apertura.operators.doctype import doctype_split, resolve_dtd
from apertura.operators.repositories import resolve_repository
from apertura.sources.xml_corpus import scan_files

# quarantine reasons in the order they are checked, then the two rejects
QUARANTINE_REASONS = ("empty", "encoding", "doctype", "malformed")
REJECT_REASONS = ("repository", "dtd")

DOC_COLUMNS = ["pid", "repo_label", "dtd_id", "content", "kx", "last_file_id"]


def pre_parse_reason() -> F.Column:
    return (
        F.when(F.col("length") == 0, "empty")
        .when(F.col("text").isNull(), "encoding")
        .when(F.lower(F.col("body")).contains("<!doctype"), "doctype")
    )


def spread(files: DataFrame) -> DataFrame:
    """The files as their scan splits them, or dealt over ``apertura.parse.partitions`` tasks where that is set.

    Parsing costs more than reading, so a few large row groups leave cores idle; the setting costs a shuffle of all files."""
    partitions = files.sparkSession.conf.get("apertura.parse.partitions", None)
    return files.repartition(int(partitions)) if partitions else files


def resolved_files(files: DataFrame, repositories: DataFrame | None, dtds: DataFrame) -> DataFrame:
    """One row per input row before any parse: scan columns, ``doctype``, ``body``, ``dtd_id``, ``dtd_status``,
    ``repo_label`` (NULL without ``repositories``) and ``_pre``, the reason for which a file is not worth parsing."""
    resolved = resolve_dtd(doctype_split(scan_files(spread(files))), dtds)
    if repositories is not None:
        resolved = resolve_repository(resolved, repositories)
    else:
        resolved = resolved.withColumn("repo_label", F.lit(None).cast("string"))
    return resolved.withColumn("_pre", pre_parse_reason()).drop("text")


def file_verdicts(
    files: DataFrame,
    repositories: DataFrame | None,
    dtds: DataFrame,
    rules: list[Rule] | None,
    locate: bool = False,
) -> DataFrame:
    """One row per input row: scan columns, ``doctype``, ``body``, ``dtd_id``, ``dtd_status``, ``repo_label``,
    ``reason`` (quarantine), ``refusal`` (quarantine reason, else 'repository' or 'dtd'), ``accepted`` and ``kx``
    (the metadata map of every well-formed file); with ``locate`` also ``elements``, where abstract and licence stand.

    ``rules`` None checks well-formedness only; ``repositories`` None skips the repository lookup."""
    resolved = resolved_files(files, repositories, dtds)
    # rules are evaluated on every well-formed file with a resolved DTD, whatever its repository
    wanted = F.col("_pre").isNull() & (F.col("dtd_status") == "resolved") if rules else F.lit(False)
    check = document_check(rules, locate)
    checked = resolved.withColumn(
        "_check",
        check(F.when(F.col("_pre").isNull(), F.col("body")), F.when(wanted, F.col("dtd_id")).cast("int")),
    )
    reason = F.coalesce(F.col("_pre"), F.when(~F.col("_check.well_formed"), F.lit("malformed")))
    out = checked.withColumn("reason", reason)
    refusal = F.coalesce(
        F.col("reason"),
        F.when(F.col("repo_label").isNull(), F.lit("repository")) if repositories is not None else F.lit(None),
        F.when(F.col("dtd_status") == "unknown", F.lit("dtd")),
    )
    out = out.withColumn("refusal", refusal).withColumn("accepted", F.col("refusal").isNull())
    out = out.withColumn("kx", F.when(F.col("reason").isNull(), F.col("_check.kx"))).withColumn(
        "_kx_lines", F.col("_check.kx_lines")
    )
    if locate:
        out = out.withColumn("elements", F.col("_check.elements"))
    out = out.drop("_pre", "_check")
    ok = F.col("reason").isNull() & (F.col("dtd_status") == "resolved")
    return builtin_rule_values(out, rules, "body", "dtd_id", ok, lines="_kx_lines").drop("_kx_lines")


def _builtin_value(rule: Rule, body: F.Column) -> F.Column | None:
    """A rule's value by Spark's built-in XPath (no namespace support), by its transducer mode."""
    path = F.lit(rule.xpath_str)
    if re.match(r"^\s*[A-Za-z][\w-]*\s*\(", rule.xpath_str) and not rule.xpath_str.strip().startswith(("text(", "node(")):
        # a scalar expression such as count(...) or string(...): its string value, whatever the mode
        return F.xpath_string(body, path) if rule.transducer in range(8) else None
    if rule.transducer in (0, 2):
        return F.when(F.size(F.xpath(body, path)) > 0, F.xpath_string(body, path))
    if rule.transducer in (1, 3):
        return F.xpath_string(body, path)
    if rule.transducer in (4, 5, 6, 7):
        return F.array_join(F.xpath(body, path), "")
    return None


def builtin_rule_values(
    df: DataFrame, rules: list[Rule], body: str, dtd: str, ok: F.Column, kx: str = "kx", lines: str | None = None
) -> DataFrame:
    """Adds to ``kx`` the values of rules whose path is outside the namespace-aware subset, computed by Spark's
    built-in XPath on the well-formed bodies (``ok``).  ``lines`` names a column mapping each key to the line that
    set it; a rule replaces a key set by a later line, so the smaller line number wins a shared key."""
    empty = F.create_map().cast("map<string,string>")
    fallback = sorted((r for r in rules or [] if r.compiled is None), key=lambda r: r.line_no)
    if not fallback:
        return df
    set_by = "_set_by"
    df = df.withColumn(set_by, F.col(lines) if lines else F.lit(None).cast("map<string,bigint>"))
    for rule in fallback:
        applies = ok & F.col(dtd).isin(list(rule.dtd_set))
        base = F.when(applies, F.coalesce(F.col(kx), empty)).otherwise(F.col(kx))
        value = _builtin_value(rule, F.col(body))
        if value is None:
            df = df.withColumn(kx, base)
            continue
        value = F.when(applies, value)
        holder = F.try_element_at(F.col(set_by), F.lit(rule.jkey))
        free = ~F.coalesce(F.map_contains_key(base, F.lit(rule.jkey)), F.lit(False)) | (holder > rule.line_no)
        wins = value.isNotNull() & free
        replaced = F.map_concat(
            F.map_filter(base, lambda k, v: k != F.lit(rule.jkey)), F.create_map(F.lit(rule.jkey), value)
        )
        new_lines = F.map_concat(
            F.map_filter(F.coalesce(F.col(set_by), F.create_map().cast("map<string,bigint>")), lambda k, v: k != F.lit(rule.jkey)),
            F.create_map(F.lit(rule.jkey), F.lit(rule.line_no).cast("bigint")),
        )
        # both columns are decided by the same test on the line map as it was before this rule
        df = df.withColumn("_wins", wins)
        df = df.withColumn(kx, F.when(F.col("_wins"), replaced).otherwise(base))
        df = df.withColumn(set_by, F.when(F.col("_wins"), new_lines).otherwise(F.col(set_by))).drop("_wins")
    return df.drop(set_by)


def latest_per_pid(accepted: DataFrame, columns: list[str], order: str = "file_id") -> DataFrame:
    """Per pid the row with the largest ``order``; copies of a row collapse into it."""
    picked = accepted.groupBy("pid").agg(F.max_by(F.struct(*columns), F.col(order)).alias("w"))
    return picked.select("pid", "w.*")


def harvest_metadata(files: DataFrame) -> DataFrame:
    """``harvest_docs`` without the article bodies."""
    return latest_per_pid(
        files.where("accepted").withColumn("last_file_id", F.col("file_id")), ["repo_label", "dtd_id", "kx", "last_file_id"]
    )


def harvest_docs(verdicts: DataFrame) -> DataFrame:
    """The document catalogue of the accepted files: one row per pid, the largest file id winning."""
    accepted = verdicts.where(F.col("accepted")).select(
        "pid", "repo_label", "dtd_id", F.col("body").alias("content"), "kx", "file_id"
    )
    winners = latest_per_pid(accepted, ["repo_label", "dtd_id", "content", "kx", "file_id"])
    return winners.withColumnRenamed("file_id", "last_file_id").select(*DOC_COLUMNS)


def distinct_files(verdicts: DataFrame, columns: list[str]) -> DataFrame:
    """Narrow per-file columns, one row per file id (copies are identical, so any one stands for all)."""
    return verdicts.select("file_id", *[c for c in columns if c != "file_id"]).dropDuplicates(["file_id"])
