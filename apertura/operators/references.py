"""Which catalogued documents the references of articles cite.

A reference cites a document if it holds the words of its DOI, or those of its title and its year.  Stretches of a few words are
looked up, not texts: each DOI or title is filed under its rarest stretch, so a reference is compared only with the few that share
it.  Single words would not do: a language has only so many, and each stands in more titles as the catalogue grows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apertura.functions.text import word_runs
from apertura.session import checkpointed

#: Words that a title needs at least: shorter ones turn up in references by chance.
TITLE_WORDS = 5
#: Words of a stretch by which DOIs and titles are looked up; shorter ones are looked up whole.
WINDOW = 5


def word_sequence(text: Column) -> Column:
    """The words of a text in order, joined by spaces; '' for a NULL."""

    @F.arrow_udf(T.StringType())
    def sequence(column: pa.Array) -> pa.Array:
        return pa.array([" ".join(word_runs(t or "")) for t in column.to_pylist()], pa.string())

    return sequence(text)


def _holds(text: str, run: str) -> Column:
    spaced = lambda c: F.concat(F.lit(" "), F.col(c), F.lit(" "))
    return F.contains(spaced(text), spaced(run))


def _names(docs: DataFrame) -> DataFrame:
    """What documents can be cited by: ``kind`` (0 for a DOI, 1 for a title), ``run``, ``year``, and the first two ``pids`` of those that
    share it.  The second is for references in the first one itself."""
    worded = docs.select("pid", *[word_sequence(F.col(c)).alias(c) for c in ("doi", "title", "year")])
    by_doi = worded.where("doi <> ''").select("pid", F.lit(0).alias("kind"), F.col("doi").alias("run"), F.lit("").alias("year"))
    titled = worded.where((F.size(F.split("title", " ")) >= TITLE_WORDS) & (F.col("year") != ""))
    names = by_doi.union(titled.select("pid", F.lit(1), "title", "year"))
    order = Window.partitionBy("kind", "run", "year").orderBy("pid")
    first = names.withColumn("n", F.row_number().over(order)).where("n <= 2")
    return first.groupBy("kind", "run", "year").agg(F.array_sort(F.collect_list("pid")).alias("pids"))


def _windows(text: str, size: Column | int) -> Column:
    """Hashes of all stretches of ``size`` neighbouring words of a text."""
    words = F.split(text, " ")
    last = F.size(words) - size + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, size), " "))))


def _candidates(marked: DataFrame, runs: DataFrame) -> DataFrame:
    """``mark`` and ``run`` for every run of words whose rarest stretch is in the ``text`` of that mark."""
    sized = runs.select("run", F.least(F.size(F.split("run", " ")), F.lit(WINDOW)).alias("size"))
    each = sized.select("run", "size", F.explode(_windows("run", F.col("size"))).alias("window"))
    rarity = each.groupBy("size", "window").agg(F.count("*").alias("n"))
    rarest = each.join(rarity, ["size", "window"]).groupBy("run").agg(F.min(F.struct("n", "size", "window")).alias("rarest"))
    filed = rarest.select("run", "rarest.size", "rarest.window")
    lengths = sorted(r[0] for r in sized.select("size").distinct().collect())  # WINDOW numbers at most
    sought = F.array(*[F.struct(F.lit(n).alias("size"), _windows("text", n).alias("windows")) for n in lengths])
    if not lengths:
        return marked.join(filed, F.lit(False)).select("mark", "run")
    words = marked.select("mark", F.inline(sought)).select("mark", "size", F.explode("windows").alias("window"))
    return words.join(filed, ["size", "window"]).select("mark", "run").distinct()


def _runs_in(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``text`` and ``run`` for every run of words that a text holds.  Both inputs are distinct."""
    # the hash only keeps long texts out of the shuffle; texts that share one are told apart by the comparison
    marked = texts.select("text", F.xxhash64("text").alias("mark"))
    return _candidates(marked, runs).join(marked, "mark").where(_holds("text", "run")).select("text", "run")


def cited_documents(references: DataFrame, docs: DataFrame) -> DataFrame:
    """``references`` (``pid`` of the citing document, ``place`` in it, ``text``: words joined by spaces) with the ``cited`` pid, NULL if
    none fits.  ``docs``: (pid, doi, title, year), one row per document.

    A DOI goes before a title, then the longer run of words, then the smallest pid.  No document cites itself."""
    names = checkpointed(_names(docs))
    found = _runs_in(references.select("text").distinct(), names.select("run").distinct())
    fits = found.join(names, "run").where((F.col("year") == "") | _holds("text", "year"))
    named = references.join(fits, "text").withColumn("cited", F.try_element_at(F.filter("pids", lambda p: p != F.col("pid")), F.lit(1)))
    rank = F.struct("kind", (-F.size(F.split("run", " "))).alias("length"), "cited")
    best = named.where("cited is not null").groupBy("pid", "place").agg(F.min(rank)["cited"].alias("cited"))
    return references.join(best, ["pid", "place"], "left")
