"""Licence families and the licence catalogue.

Families carry five openness degrees (access, attribution, commercial use, derivatives, share-alike; higher is more
open).  Licence lines are applied one by one in load order, keyed by name; an equivalent must already be in the
catalogue when its line is applied, and no two names may hold the same (label, version).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apertura.operators.dims import small
from apertura.operators.sequential import first_per_key
from apertura.session import checkpointed

DEGREE_COLUMNS = ["deg_access", "deg_attribution", "deg_commercial", "deg_derivatives", "deg_sharealike"]


def _as_int(col: F.Column) -> F.Column:
    t = F.trim(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def family_degrees(families: DataFrame) -> DataFrame:
    """Per family line: the five degrees as an ordered integer vector, or NULL and ``valid`` false when any is
    NULL, blank or not a base-10 integer."""
    ints = [_as_int(F.col(c)) for c in DEGREE_COLUMNS]
    valid = F.lit(True)
    for i in ints:
        valid = valid & i.isNotNull()
    return families.select(
        "line_no", "name", F.when(valid, F.array(*ints)).alias("degrees"), valid.alias("valid")
    )


def families_load(families: DataFrame) -> DataFrame:
    """Family lines with ``reason``: 'incomplete' (blank name), 'degrees' (invalid vector), 'duplicate'
    (name of an earlier accepted family) or NULL.  A single key, so first-wins is a window, not a fold."""
    deg = family_degrees(families)
    blank = F.col("name").isNull() | (F.trim(F.col("name")) == "")
    eligible = ~blank & F.col("valid")
    first = first_per_key(deg, "name", "line_no", eligible)
    return deg.withColumn("first", first).withColumn(
        "reason",
        F.when(blank, "incomplete").when(~F.col("valid"), "degrees").when(~F.col("first"), "duplicate"),
    ).drop("first")


def accepted_families(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("reason").isNull()).select(F.col("name").alias("fam_name"), F.col("degrees"))


def resolve_family(lines: DataFrame, families: DataFrame) -> DataFrame:
    """Per licence line: ``family`` and ``family_status`` ('none' for blank, 'resolved', 'unknown')."""
    names = small(families.select(F.col("fam_name").alias("_fam")))
    blank = F.col("family").isNull() | (F.trim(F.col("family")) == "")
    joined = lines.join(names, lines["family"] == names["_fam"], "left")
    return joined.withColumn(
        "family_status", F.when(blank, "none").when(F.col("_fam").isNotNull(), "resolved").otherwise("unknown")
    ).withColumn("family_resolved", F.col("_fam")).drop("_fam")


def _possible_keys(alias: F.Column) -> F.Column:
    """Every (label, version) that is spelled ``label-version`` like ``alias``."""
    parts = F.split(alias, "-")
    cuts = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1))
    return F.transform(
        cuts,
        lambda i: F.struct(
            F.array_join(F.slice(parts, F.lit(1), i), "-").alias("id_label"),
            F.array_join(F.slice(parts, i + 1, F.size(parts)), "-").alias("id_version"),
        ),
    )


def _judge_lines(lines: DataFrame) -> DataFrame:
    """The outcome of every line if exactly the earlier lines marked ``accepted`` were applied before it."""
    applied = lines.where("accepted")
    by_name = applied.groupBy(F.col("name").alias("_name")).agg(F.min("line_no").alias("_since"))
    # a name holds its label and version from the line that set them to the next accepted line of that name
    until = F.lead("line_no").over(Window.partitionBy("name").orderBy("line_no"))
    holder = F.struct(F.col("line_no").alias("since"), until.alias("until"), "name")
    sets = applied.select("id_label", "id_version", F.col("line_no").alias("_at"), holder.alias("_holder"))
    own = lines.where("id_label is not null").select("id_label", "id_version", F.col("line_no").alias("_at"), F.lit(True).alias("_own"))
    meant = lines.select(F.col("line_no").alias("_at"), F.explode(_possible_keys(F.col("equiv"))).alias("k"))
    asked = own.unionByName(meant.select("k.id_label", "k.id_version", "_at", F.lit(False).alias("_own")))
    before = Window.partitionBy("id_label", "id_version").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        asked.unionByName(sets, allowMissingColumns=True)
        .withColumn("_last", F.last("_holder", ignorenulls=True).over(before))
        .where("_own is not null and _last is not null and (_last.until is null or _last.until >= _at)")
        .groupBy(F.col("_at").alias("line_no"))
        .agg(
            F.max(F.when(F.col("_own"), F.col("_last.name"))).alias("_held_by"),
            F.max(F.when(~F.col("_own"), F.col("_last"))).alias("_meant"),
        )
    )
    judged = lines.join(found, "line_no", "left").join(by_name, F.col("equiv") == F.col("_name"), "left")
    direct = F.when(F.col("_since") < F.col("line_no"), F.col("equiv"))
    judged = judged.withColumn("equiv_name", F.coalesce(direct, F.col("_meant.name"))).withColumn(
        "equiv_status",
        F.when(F.col("equiv").isNull(), "none").when(F.col("equiv_name").isNull(), "unknown").otherwise("resolved"),
    )
    reason = (
        F.when(F.col("family_status") == "unknown", "family")
        .when(F.col("equiv_status") == "unknown", "equivalent")
        # the catalogue needs a name and a label; checked after the reasons above so they keep priority
        .when(F.col("name").isNull() | F.col("id_label").isNull(), "incomplete")
        .when(F.col("_held_by") != F.col("name"), "label_version")
    )
    return judged.withColumn("reason", reason).drop("_held_by", "_meant", "_name", "_since")


def licence_line_outcomes(lines: DataFrame, families: DataFrame) -> DataFrame:
    """Every licence line with its family lookup and its outcome: action ('insert', 'update', 'reject'), reason,
    and the equivalent it resolved to (one hop, against the catalogue left by the earlier lines).

    A line's outcome hangs on the earlier lines only.  All lines are judged at once against the last pass's outcomes until a
    pass changes none; each pass settles at least one more line, and as many passes are needed as the longest chain of lines
    that hang on each other."""
    with_family = resolve_family(lines, families)
    state = checkpointed(
        with_family.select(
            "line_no", "name", "id_label", F.coalesce("id_version", F.lit("")).alias("id_version"),
            F.when(F.trim("name_of_equiv") != "", F.col("name_of_equiv")).alias("equiv"), "family_status",
            (F.col("name").isNotNull() & F.col("id_label").isNotNull() & (F.col("family_status") != "unknown")).alias("accepted"),
        )
    )
    columns = state.columns
    while True:
        judged = checkpointed(_judge_lines(state))
        if judged.where(F.col("accepted") != F.col("reason").isNull()).isEmpty():
            break
        state = judged.withColumn("accepted", F.col("reason").isNull()).select(columns)
    firsts = judged.where("accepted").groupBy("name").agg(F.min("line_no").alias("_since"))
    action = F.when(~F.col("accepted"), "reject").when(F.col("_since") < F.col("line_no"), "update").otherwise("insert")
    outcome = judged.join(firsts, "name", "left").select("line_no", action.alias("action"), "reason", "equiv_name", "equiv_status")
    return with_family.join(outcome, "line_no")


def licence_catalog(outcomes: DataFrame, families: DataFrame, run_ts=None) -> DataFrame:
    """The catalogue after all lines: per name the last accepted line's fields, with family degrees."""
    accepted = outcomes.where(F.col("action") != "reject")
    last = accepted.groupBy("name").agg(
        F.max_by(
            F.struct(
                "id_label",
                F.coalesce(F.col("id_version"), F.lit("")).alias("id_version"),
                F.col("family_resolved").alias("family"),
                "equiv_name",
                F.create_map(F.lit("url"), F.col("url"), F.lit("notes"), F.col("notes")).alias("info"),
                F.col("line_no").alias("last_line_no"),
            ),
            "line_no",
        ).alias("w")
    ).select("name", "w.*")
    fam = small(families.select(F.col("fam_name").alias("family"), F.col("degrees").alias("family_degrees")))
    out = last.join(fam, "family", "left").select(
        "name", "id_label", "id_version", "family", "family_degrees", "equiv_name", "info", "last_line_no"
    )
    if run_ts is not None:
        # the id follows from the name, which is the key of an update, so it outlives every change of the other fields
        out = out.withColumn("lic_id", F.xxhash64("name"))
        out = out.withColumn("lic_modified", F.lit(run_ts).cast("timestamp"))
    return out


def equivalence_jumps(catalog: DataFrame) -> DataFrame:
    """Pointer jumping over the equivalence edges: per licence, where its chain ends (``done``), after how many
    hops, and the smallest name seen on the way.  After ceil(log2(n + 1)) + 1 doublings every chain that ends has
    ended, and the rest run into a cycle.  Each round is one small join, checkpointed to cut the lineage."""
    n = catalog.count()
    edges = catalog.select("name", F.col("equiv_name").alias("nxt"))
    jumps = edges.select(
        "name",
        F.coalesce("nxt", "name").alias("tgt"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).alias("steps"),
        F.col("nxt").isNull().alias("done"),
        F.least(F.col("name"), F.coalesce("nxt", "name")).alias("mn"),
    )
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        other = jumps.select(
            F.col("name").alias("o_name"),
            F.col("tgt").alias("o_tgt"),
            F.col("steps").alias("o_steps"),
            F.col("done").alias("o_done"),
            F.col("mn").alias("o_mn"),
        )
        joined = jumps.join(small(other), jumps["tgt"] == other["o_name"], "left")
        keep = F.col("done") | F.col("o_name").isNull()
        jumps = checkpointed(
            joined.select(
                "name",
                F.when(keep, F.col("tgt")).otherwise(F.col("o_tgt")).alias("tgt"),
                F.when(keep, F.col("steps")).otherwise(F.col("steps") + F.col("o_steps")).alias("steps"),
                F.when(keep, F.col("done")).otherwise(F.col("o_done")).alias("done"),
                F.when(keep, F.col("mn")).otherwise(F.least("mn", "o_mn")).alias("mn"),
            )
        )
    return jumps


def equivalence_closure(catalog: DataFrame) -> DataFrame:
    """Per licence its canonical licence (end of its chain) and hop count; NULL both and ``in_cycle`` for a
    licence on a cycle or leading into one."""
    j = equivalence_jumps(catalog)
    return j.select(
        "name",
        F.when(F.col("done"), F.col("tgt")).alias("canonical"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("hops"),
        (~F.col("done")).alias("in_cycle"),
    )


def equivalence_cycles(catalog: DataFrame) -> DataFrame:
    """One row per cycle of equivalence pointers: its members sorted, and its size.

    After at least n steps every unfinished chain sits on its cycle, and the step map is a bijection on each
    cycle, so the cycle members are exactly the end points of the unfinished chains; the smallest name over a
    window of at least n steps is the cycle's smallest member and names the cycle."""
    j = equivalence_jumps(catalog)
    on_cycle = j.where(~F.col("done")).select(F.col("tgt").alias("member")).distinct()
    labelled = on_cycle.join(j.select(F.col("name").alias("member"), "mn"), "member")
    return labelled.groupBy("mn").agg(F.sort_array(F.collect_list("member")).alias("members")).select(
        "members", F.size("members").cast("int").alias("size")
    )
