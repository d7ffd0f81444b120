"""What the catalogue gives to others: texts that may be passed on, who publishes them, and how open their sources are.

Every job is a function of ``(spark, root)``, ``root`` being the folder of the raw input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.functions.text import implied_licence
from apertura.functions.xmlparse import author_names, listed, reference_words
from apertura.operators import authorities
from apertura.operators.licensing import kx_value as kx
from apertura.operators.references import cited_documents
from apertura.plans import catalog, inputs, loads, reports
from apertura.session import checkpointed
from apertura.sources.tables import publish

#: Smallest degree of access, attribution, commercial use, derivatives and share-alike of a licence that lets a text be passed on.
MINIMUM = (5, 0, 5, 5, 0)


def release_terms(spark: SparkSession, root: str, minimum: tuple[int, ...] = MINIMUM) -> DataFrame:
    """Each article's licence, what decided it, and the ``reason`` to withhold its text: 'unknown' if nothing is known of how open the
    licence is, 'closed' if a degree is below its minimum, NULL if the text may be released."""
    judged = reports.with_degrees(spark, root, reports.effective_rows(spark, root, inputs.article_metadata(spark, root)))
    least = F.array(*map(F.lit, minimum))
    below = F.exists(F.zip_with("degrees", least, lambda has, needs: has < needs), lambda short: short)
    reason = F.when(F.col("degrees").isNull(), "unknown").when(below, "closed")
    return judged.select(
        "pid", "repo_label", "licence", F.col("licence_source").alias("source"), kx("article_title").alias("title"), reason.alias("reason"),
        "last_file_id")


def open_corpus_release(spark: SparkSession, root: str, minimum: tuple[int, ...] = MINIMUM) -> DataFrame:
    """Articles whose licence allows others to pass them on and adapt them, and why the rest is withheld.

    Writes a new ``open_release``, with text, licence and authors, which replaces the one before, and ``open_release_withheld``."""
    docs = release_terms(spark, root, minimum)
    docs = inputs.stored(inputs.with_body_values(spark, root, docs, authors=listed(author_names)(F.col("body"))), "release_terms")
    released = inputs.with_body_values(spark, root, docs.where("reason is null"), content=F.col("body"))
    publish(released.select("pid", "licence", "authors", "title", "content"), "open_release")
    columns = ["pid", "repo_label", "licence", "source", "title", "authors", "reason"]
    publish(docs.where("reason is not null").select(columns), "open_release_withheld")
    return docs.select(columns)


def article_reference_openness(spark: SparkSession, root: str) -> DataFrame:
    """How far each article with references rests on open works: its references, those to catalogued documents, and those to
    documents whose text may be released."""
    terms = checkpointed(release_terms(spark, root).select("pid", F.col("reason").isNull().alias("open")))
    docs = inputs.article_metadata(spark, root)
    listing = inputs.with_body_values(spark, root, docs.select("pid", "last_file_id"), texts=listed(reference_words)(F.col("body")))
    references = inputs.stored(listing.select("pid", F.posexplode("texts").alias("place", "text")), "references")
    names = docs.select("pid", kx("doi").alias("doi"), kx("article_title").alias("title"), kx("pub_year").alias("year"))
    cited = cited_documents(references, names)
    cited = cited.join(terms.select(F.col("pid").alias("cited"), F.col("open").alias("cited_open")), "cited", "left")
    per = cited.groupBy("pid").agg(
        F.count("*").alias("refs"), F.count("cited").alias("linked"), F.count_if("cited_open").alias("linked_open"))
    return per.join(terms, "pid").select(
        "pid", "open", "refs", "linked", "linked_open", F.try_divide("linked_open", "linked").cast("double").alias("open_share"))


def publishing_authorities(spark: SparkSession, root: str) -> DataFrame:
    """The authority file: journals and public bodies that publish catalogued documents, with their default licences.  Writes it."""
    docs = catalog.full_catalog(spark, root)
    issn = lambda key: F.nullif(F.upper(F.trim(kx(key))), F.lit(""))
    articles = docs.where("source = 'file'").groupBy(
        issn("issn_print").alias("printed"), issn("issn_electronic").alias("electronic"), "repo_label").agg(F.count("*").alias("docs"))
    types = inputs.table(spark, root, "law_docs").select(F.col("line_no").alias("row_ref"), "doc_type").distinct()
    laws = docs.where("source = 'law'").select("row_ref", "repo_label").join(types, "row_ref")
    defaults = inputs.repositories(spark, root).where("source = 'law'").select(
        "repo_label", implied_licence(F.try_element_at("repo_info", F.lit("dft_license"))).alias("default_licence"))
    journals = authorities.journals(checkpointed(articles), loads.journal_defaults(spark, root))
    return spark.read.parquet(publish(journals.union(authorities.public_bodies(laws, defaults)), "authorities"))
