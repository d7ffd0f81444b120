"""Mixing sources to target sizes along a time-varying curriculum.

Every source has a weight that changes linearly over the training run.  Its integral is the source's share of the mix;
inverting the source's cumulative demand tells when each of its documents is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apertura.llm.text import word_count
from apertura.session import ensure_checkpoint_dir

#: Weight at the start and at the end of training, for the sources in order of name, repeating.  The mean over the run
#: sets the share: 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: Size of the mix, as a multiple of all sizes.
TOTAL = 1.5
#: A source is passed over at most this often.
PASSES = 2
#: Documents whose running total one task adds up.
RUN = 8192


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, total: float = TOTAL,
                   passes: int = PASSES) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``slope`` of each source, from rows with ``source`` and ``size``.

    Targets are in proportion to the mean weights, but stop at ``passes`` times the source's size; what is over goes
    to the other sources by weight.  In order of (limit / weight) the sources that reach their limit come first, so
    one running sum finds the level at which the rest share.  Sources follow each other by code point, null last.
    """
    means = F.array(*[F.lit((a + b) / 2) for a, b in schedule])
    slopes = F.array(*[F.lit((b - a) / (a + b)) for a, b in schedule])
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", means[place].alias("weight"), slopes[place].alias("slope"),
        (passes * F.col("source_size")).cast("double").alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.lit(total) * F.sum("source_size").over(everything) - (F.sum("limit").over(order) - F.col("limit"))
    level = left / (F.sum("weight").over(everything) - (F.sum("weight").over(order) - F.col("weight")))
    ranked = sources.withColumns({"level": level, "full": F.col("limit") <= level * F.col("weight")})
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", shared * F.col("weight")))
    return ranked.select("source", "source_size", target.alias("target"), "slope")


def due(share: Column, slope: Column) -> Column:
    """Time in [0, 1] at which a source has given ``share`` of its target, if its weight runs from 1 - slope to
    1 + slope: the inverse of t + slope * (t * t - t)."""
    return 2 * share / ((1 - slope) + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))


def mix_plan(docs: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, total: float = TOTAL,
             passes: int = PASSES) -> DataFrame:
    """What the mix takes of every document, sorted by its first position in training.

    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``uses``: for each pass that takes the document, ``position`` in [0, 1] and ``words`` taken.  A source's documents
    queue up in an order drawn from a hash of their ids, so that reruns agree; only the document at which the target is
    reached is cut.  A null text has size 0, a null source is a source, rows with the same doc_id each count.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"),
                        F.xxhash64("doc_id", F.lit("mixture")).alias("draw")).checkpoint()
    bits = max(0, (sizes.count() // RUN).bit_length())
    # running totals per source in two steps: over runs of the queue, then within each run
    run = F.shiftrightunsigned("draw", 64 - bits) if bits else F.lit(0).cast("long")
    sizes = sizes.withColumn("run", run)
    runs = sizes.groupBy("source", "run").agg(F.sum("size").alias("sum"))
    runs = runs.select(F.col("source").alias("of"), F.col("run").alias("at"), (F.sum("sum").over(
        Window.partitionBy("source").orderBy("run")) - F.col("sum")).alias("before"))
    targets = source_targets(sizes, schedule, total, passes).withColumnRenamed("source", "name")
    queue = Window.partitionBy("source", "run").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    queued = sizes.withColumn("inside", F.coalesce(F.sum("size").over(queue), F.lit(0)))
    queued = queued.join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at")))
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("name")))
    uses = []
    for n in range(passes):
        start = F.col("before") + F.col("inside") + n * F.col("source_size")
        words = F.greatest(F.lit(0), F.least("size", F.floor("target") - start)).cast("long")
        position = due(F.least(F.lit(1.0), (start + words / 2) / F.col("target")), F.col("slope"))
        uses.append(F.when(words > 0, F.struct(position.alias("position"), words.alias("words"))))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda a, x: a + x["words"])
    return queued.withColumn("uses", F.array_compact(F.array(*uses))).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "uses").orderBy(
        F.try_element_at("uses", F.lit(1))["position"].asc_nulls_last(), "doc_id")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space as it is."""
    return F.array_join(F.slice(F.split(text, "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"), F.lit(1), n), "")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row with the columns of ``docs`` for each use of a document, range-sorted by position in
    training.  A document used in part ends after the words taken, and ``n_chars``, if there is such a column, follows."""
    plan = mix_plan(docs, **options).select(F.col("doc_id").alias("of"), F.col("size"), F.inline("uses"))
    # the documents' own columns travel packed, so that none can be taken for one of the plan's
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("row.text"), F.col("words").cast("int"))).otherwise(F.col("row.text"))
    mixed = rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("of"))).repartitionByRange("position", "of").sortWithinPartitions("position", "of")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
