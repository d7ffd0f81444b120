"""The corpus operators applied to whole tables of one input folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.llm import chat, exact_copies, hamming_search, mixture, near_duplicates, ngram, packing, pages, prefix_trie, quality, repeats, spelling, tokens
from apertura.session import ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = tokens.count_tokens(table(spark, folder, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, fingerprints at most 3 bits apart."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.document_quality(table(spark, folder, "documents"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document, and when."""
    plan = mixture.mix_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "uses")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 512 to 4,096 words."""
    return packing.pack(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by the bits of their signs, of every embedding whose id is divisible by 20."""
    codes = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), hamming_search.sign_code("embedding").alias("code"))
    return hamming_search.nearest(codes, codes.where("id % 20 = 0"), k=10)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations as training tokens, read back and summed up: one row per conversation."""
    ship_package(conversations.sparkSession)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return chat.transcript_digests(chat.format_turns(conversations, vocabulary), vocabulary)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(table(spark, folder, "pages"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a trigram model of four fifths of them; the other fifth is held out."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = ngram.train(docs.where(~held_out), order=3)
    return ngram.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occurred earlier."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.cut_repeats(docs, width=100).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which document of each group stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return exact_copies.exact_copies(table(spark, folder, "documents"), digest)


def conversation_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Which conversations share their first turns; ``members`` names those without turns too."""
    ship_package(turns.sparkSession)
    return prefix_trie.prefix_trie(turns, members)


def word_forms(docs: DataFrame) -> DataFrame:
    """The words of all texts and the commoner spelling that each is likely to mean."""
    ship_package(docs.sparkSession)
    return spelling.spelling_variants(spelling.word_counts(docs))
