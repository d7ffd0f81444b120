"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it wrote as Parquet and returns a DataFrame; all but the last keep the columns
of ``documents``.  A null text counts as empty.  Empty texts fall to the quality rules, and of repeated texts one stays; rows without
doc_id can't be told apart and are kept by the stages that compare documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.llm import mixture, near_duplicates, packing, quality, repeats, tokens
from apertura.session import ship_package
from apertura.sources.tables import publish


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return quality.good_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose 3-word fingerprints are linked by 3 bits or fewer."""
    return near_duplicates.drop_near_duplicates(docs, shingle=3, max_bits=3)


def repeat_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 100 bytes that occurred in an earlier document."""
    return repeats.without_repeats(docs, width=100)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order documents so that sources reach their shares over the training run."""
    return mixture.mix_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign documents to training sequences of up to 4,096 tokens, in the order in which the mixture wrote them: by file, then by
    row in the file.  Copies of a document never meet in a sequence."""
    part = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast("long")
    place = F.struct("doc_id", part.alias("part"), "_metadata.file_name", "_metadata.row_index").alias("place")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    measured = tokens.count_tokens(docs.select(place, "text"), vocabulary, key="place")
    order = [F.col(c) for c in ("part", "file_name", "row_index")]
    return packing.pack(measured.select("place.*", "n_tokens"), length=F.col("n_tokens"), order=order)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("repeat removal", repeat_removal),
    ("source mixture", source_mixture),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``.  Each result is written to the shared folder and read again, so a
    lost executor never costs more than the stage at hand."""
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = spark.read.parquet(publish(stage(spark, docs, folder), f"_work/{name.replace(' ', '-')}"))
    return docs
