"""Row shaping shared by the CSV-shaped inputs: name normalisation, packing extras into a map, key derivation,
blank filling, appending two inputs and per-source limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalise_name(name: str) -> str:
    """Field names are lower-cased and ``-`` becomes ``_``."""
    return name.lower().replace("-", "_")


def blank_to_empty(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def info_map(df: DataFrame, exclude: list[str], null_as_empty: bool = False) -> Column:
    """A map from the normalised names of every column not in ``exclude`` to its value as a string."""
    excluded = {normalise_name(c) for c in exclude}
    pairs = []
    for c in df.columns:
        key = normalise_name(c)
        if key in excluded:
            continue
        value = F.col(f"`{c}`").cast("string")
        pairs += [F.lit(key), blank_to_empty(value) if null_as_empty else value]
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*pairs)


def pack_extra_columns(df: DataFrame, keep: list[str], passthrough: list[str] = ("line_no",)) -> DataFrame:
    """Role columns (normalised names, values as given) plus ``info``, a map of every other column; NULL values
    are kept as null entries."""
    by_norm = {normalise_name(c): c for c in df.columns}
    missing = [k for k in keep if normalise_name(k) not in by_norm]
    if missing:
        raise ValueError(f"role columns not in the input: {missing}")
    cols = [F.col(p) for p in passthrough if p in df.columns]
    cols += [F.col(f"`{by_norm[normalise_name(k)]}`").alias(normalise_name(k)) for k in keep]
    cols.append(info_map(df, list(passthrough) + [by_norm[normalise_name(k)] for k in keep]).alias("info"))
    return df.select(*cols)


def law_doc_keys(law_docs: DataFrame) -> DataFrame:
    """Repository ``lex:<country>`` and public id ``<type>:<year>:<code>``; NULL parts read as '', nothing trimmed."""
    e = blank_to_empty
    return law_docs.select(
        "line_no",
        F.concat(F.lit("lex:"), e(F.col("country"))).alias("repo_label"),
        F.concat_ws(":", e(F.col("doc_type")), e(F.col("doc_year")), e(F.col("doc_code"))).alias("pid"),
    )


def fill_blanks(df: DataFrame, defaults: dict[str, str], passthrough: list[str] = ("line_no",)) -> DataFrame:
    """Each listed column with NULL or exactly '' replaced by its default; other values, white space included,
    kept.  Columns come out under their normalised names."""
    by_norm = {normalise_name(c): c for c in df.columns}
    cols = [F.col(p) for p in passthrough if p in df.columns]
    for name, default in defaults.items():
        src = F.col(f"`{by_norm[normalise_name(name)]}`").cast("string")
        cols.append(F.coalesce(F.nullif(src, F.lit("")), F.lit(default)).alias(normalise_name(name)))
    return df.select(*cols)


REPO_ROLE_COLUMNS = ["label", "name", "repo_wikidata_id", "url"]


def repositories_union(sci: DataFrame, law: DataFrame) -> DataFrame:
    """Both repository lists on their four shared columns, each side's extras packed into ``info``."""
    def side(df: DataFrame, source: str) -> DataFrame:
        packed = pack_extra_columns(df, REPO_ROLE_COLUMNS)
        return packed.select(F.lit(source).alias("source"), "line_no", *REPO_ROLE_COLUMNS, "info")

    return side(sci, "sci").unionByName(side(law, "law"))


def limit_per_source(df: DataFrame, source: str, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each ``source`` value in ``order`` (binary string order), with their rank; n = 0
    keeps every row.  Spark plans the rank filter as a per-partition group limit before the shuffle."""
    w = Window.partitionBy(source).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked if n == 0 else ranked.where(F.col("rank") <= n)
