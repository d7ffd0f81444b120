"""Report jobs over the catalogue: listings, licences, openness, data quality and approximate statistics.

Every job is a function of ``(spark, root)``, ``root`` being the folder of the raw input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apertura.functions.text import BERNE_OBLIGATIONS, licence_from_url
from apertura.functions.xmlparse import element_text, match_flags, path_values
from apertura.operators import licensing as LZ
from apertura.operators.article_types import plain_title, titles_of_types
from apertura.operators.dims import small
from apertura.operators.docs import law_docs_ingest as law_docs_latest
from apertura.operators.doctype import doctype_split
from apertura.operators.harvest import resolved_files, spread
from apertura.operators.packing import limit_per_source as limit_rows
from apertura.operators.rules import accepted_rules, collect_rules
from apertura.plans import catalog, inputs, loads
from apertura.sources.xml_corpus import scan_files

kx = LZ.kx_value


# -- listings over the harvested catalogue ---------------------------------------------------------------------


def article_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued documents that have XML, with public id, article type and title from their metadata."""
    docs = inputs.article_metadata(spark, root)
    return docs.select("pid", kx("article_type").alias("article_type"), kx("article_title").alias("title"))


def research_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """The first abstract element, as XML markup, of every catalogued research article."""
    docs = inputs.article_metadata(spark, root).where(kx("article_type") == "research-article")
    docs = inputs.with_element(spark, root, docs, "abstract")
    return docs.select("pid", "repo_label", "abstract")


def missing_license_text(spark: SparkSession, root: str) -> DataFrame:
    """The licence element of documents whose extracted licence link is empty, for a person to read."""
    docs = inputs.article_metadata(spark, root).where(kx("license_url") == "")
    docs = inputs.with_element(spark, root, docs, "license")
    return docs.select("pid", "repo_label", "license")


def licence_url_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each document's stated licence link reduced to ``<label>/<version>``."""
    docs = inputs.article_metadata(spark, root)
    url = kx("license_url")
    return docs.select("pid", url.alias("license_url"), licence_from_url(url).alias("licence"))


def catalog_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued documents counted by repository, schema and article type."""
    docs = catalog.full_catalog(spark, root)
    dtds = small(inputs.table(spark, root, "dtd_registry").select("dtd_id", "dtd_label"))
    joined = docs.join(dtds, "dtd_id", "left")
    return joined.groupBy("repo_label", "dtd_label", kx("article_type").alias("article_type")).agg(
        F.count("*").alias("docs"), F.count_if(F.col("kx").isNotNull()).alias("with_kx")
    )


# -- licences ----------------------------------------------------------------------------------------------------


def effective_rows(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    docs = docs if docs is not None else catalog.full_catalog(spark, root)
    return LZ.effective_licences(docs, loads.journal_defaults(spark, root), inputs.repositories(spark, root))


def effective_license(spark: SparkSession, root: str) -> DataFrame:
    """Which licence applies to each catalogued document and which source decided it."""
    return effective_rows(spark, root).select(
        "pid", "repo_label", "licence", F.col("licence_source").alias("source")
    )


def license_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether each article's stated licence agrees with its journal's default licence."""
    return LZ.agreement(inputs.article_metadata(spark, root), loads.journal_defaults(spark, root)).select(
        "pid", "issn", "stated", "journal_default", "status"
    )


def journal_agreement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per journal, how many of its articles agree or disagree with its default licence."""
    jd = loads.journal_defaults(spark, root)
    rows = LZ.agreement(inputs.article_metadata(spark, root), jd).where(F.col("issn").isNotNull())
    counts = {s: F.count_if(F.col("status") == s).alias(s) for s in ("agree", "disagree", "no_stated", "no_default", "neither")}
    agg = rows.groupBy("issn").agg(F.count("*").alias("articles"), *counts.values())
    listed = small(jd.select(F.col("issn").alias("_l")).distinct())
    out = agg.join(listed, agg["issn"] == listed["_l"], "left")
    return out.select(
        "issn", "articles", "agree", "disagree", "no_stated", "no_default", "neither",
        F.try_divide(F.col("agree"), F.col("agree") + F.col("disagree")).cast("double").alias("agree_share"),
        F.col("_l").isNotNull().alias("listed"),
    )


def journal_default_inference(spark: SparkSession, root: str) -> DataFrame:
    """A proposed default licence for journals lacking one: the licence their articles state most often."""
    jd = loads.journal_defaults(spark, root)
    rows = LZ.agreement(inputs.article_metadata(spark, root), jd).where(
        F.col("issn").isNotNull() & F.col("stated").isNotNull() & F.col("journal_default").isNull()
    )
    per = rows.groupBy("issn", "stated").agg(F.count("*").alias("n"))
    w = Window.partitionBy("issn").orderBy(F.col("n").desc(), F.col("stated").asc())
    tot = Window.partitionBy("issn")
    ranked = per.withColumn("_r", F.row_number().over(w)).withColumn("articles", F.sum("n").over(tot))
    best = ranked.where(F.col("_r") == 1)
    listed = small(jd.select(F.col("issn").alias("_l")).distinct())
    out = best.join(listed, best["issn"] == listed["_l"], "left")
    return out.select(
        "issn", "articles", F.col("stated").alias("proposed"), F.col("n").alias("support"),
        F.col("_l").isNotNull().alias("listed"),
    )


def repository_default_licences(spark: SparkSession, root: str) -> DataFrame:
    return loads.repository_default_licences(spark, root)


def with_degree(spark: SparkSession, root: str, rows: DataFrame, licence: str = "licence") -> DataFrame:
    """``rows`` with the ``family`` of their licence ('unknown' without one) and ``family_degree``, how open it is."""
    total = F.aggregate("degrees", F.lit(0), lambda acc, x: acc + x).cast("int")
    return with_degrees(spark, root, rows, licence).withColumn("family_degree", total).drop("degrees")


def with_degrees(spark: SparkSession, root: str, rows: DataFrame, licence: str = "licence") -> DataFrame:
    """``rows`` with the ``family`` of their licence ('unknown' without one) and its ``degrees``: access, attribution, commercial
    use, derivatives and share-alike, NULL without a family."""
    label, version = LZ.licence_keys(F.col(licence))
    lic = small(
        loads.licence_catalog(spark, root).select(
            F.col("id_label").alias("_label"),
            F.col("id_version").alias("_version"),
            F.col("family").alias("_family"),
            F.col("family_degrees").alias("_degrees"),
        )
    )
    # the Berne fallback is not a catalogued licence
    rows = rows.withColumn("_label", F.when(F.col(licence) != "berne", label)).withColumn("_version", version)
    return rows.join(lic, ["_label", "_version"], "left").withColumn(
        "family", F.coalesce(F.col("_family"), F.lit("unknown"))
    ).withColumn("degrees", F.when(F.col("_family").isNotNull(), F.col("_degrees"))).drop("_label", "_version", "_family", "_degrees")


def openness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and licence family: documents, their share, the family's degree and the repository mean."""
    joined = with_degree(spark, root, effective_rows(spark, root).select("repo_label", "licence"))
    per = joined.groupBy("repo_label", "family").agg(
        F.count("*").alias("docs"),
        F.first("family_degree", ignorenulls=True).alias("family_degree"),
        F.sum("family_degree").alias("_deg_sum"),
        F.count("family_degree").alias("_deg_n"),
    )
    repo = Window.partitionBy("repo_label")
    return per.select(
        "repo_label",
        "family",
        "docs",
        (F.col("docs") / F.sum("docs").over(repo)).alias("share"),
        "family_degree",
        F.try_divide(F.sum("_deg_sum").over(repo), F.sum("_deg_n").over(repo)).cast("double").alias("repo_mean_degree"),
    )


def unlicensed_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents with no stated, journal or repository licence, which fall back to the Berne obligations."""
    eff = effective_rows(spark, root).where(F.col("licence_source") == "berne")
    return eff.select(
        "pid",
        "repo_label",
        F.col("kx").isNotNull().alias("is_article"),
        F.array(*[F.lit(o) for o in BERNE_OBLIGATIONS]).alias("obligations"),
    )


def licence_usage_by_repository(spark: SparkSession, root: str) -> DataFrame:
    """Documents per repository and effective licence, with each licence's share of the repository."""
    eff = effective_rows(spark, root)
    per = eff.groupBy("repo_label", "licence").agg(
        F.count("*").alias("docs"), F.count_if(F.col("licence_source") == "stated").alias("stated")
    )
    return per.withColumn("share", F.col("docs") / F.sum("docs").over(Window.partitionBy("repo_label")))


def openness_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and publication year, documents by the source of their licence."""
    eff = effective_rows(spark, root).where(F.col("kx").isNotNull())
    per = eff.groupBy("repo_label", LZ.publication_year().alias("year")).agg(
        F.count("*").alias("docs"),
        F.count_if(F.col("licence_source") == "stated").alias("stated"),
        F.count_if(F.col("licence_source") == "journal").alias("journal"),
        F.count_if(F.col("licence_source") == "berne").alias("berne"),
    )
    return per.withColumn("stated_share", (F.col("stated") / F.col("docs")).cast("double"))


def law_licences(spark: SparkSession, root: str) -> DataFrame:
    """The catalogued law documents with the licence that applies to each and its source."""
    law = law_docs_latest(inputs.table(spark, root, "law_docs"), inputs.repositories(spark, root)).withColumn(
        "kx", F.lit(None).cast("map<string,string>")
    )
    return effective_rows(spark, root, law)


def cited_laws(spark: SparkSession, root: str) -> DataFrame:
    """Every citation case with the catalogued law document that it names, if there is one."""
    cases = loads.citation_cases(spark, root)
    eff = law_licences(spark, root).select(F.col("pid").alias("_pid"), F.col("repo_label").alias("_repo"), F.col("licence").alias("doc_licence"))
    key = F.concat(F.lit("lex:"), F.col("country"))
    return cases.join(eff, (cases["law_pid"] == eff["_pid"]) & (key == eff["_repo"]), "left")


def law_citations_to_docs(spark: SparkSession, root: str) -> DataFrame:
    """Each citation case linked to the catalogued law document it names, with that document's licence."""
    return cited_laws(spark, root).select(
        "line_no", F.col("_pid").alias("pid"), F.col("_pid").isNotNull().alias("matched"), "doc_licence", "is_open"
    )


# -- extraction and data quality ---------------------------------------------------------------------------------


def extraction_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and metadata key, how often extraction yields a non-empty value."""
    docs = inputs.article_metadata(spark, root).where(F.col("kx").isNotNull())
    keys = sorted({r.jkey for r in collect_rules(inputs.rules(spark, root), 1)})
    aggs = [F.count("*").alias("docs")] + [
        F.count_if(F.coalesce(kx(k), F.lit("")) != "").alias(f"_k{i}") for i, k in enumerate(keys)
    ]
    per = docs.groupBy("repo_label").agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("jkey"), F.col(f"_k{i}").alias("present")) for i, k in enumerate(keys)]))
    out = per.select("repo_label", "docs", pairs.alias("p")).select("repo_label", "p.jkey", "docs", "p.present")
    return out.withColumn("coverage", (F.col("present") / F.col("docs")).cast("double"))


def rule_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted rule (all groups): documents it applies to, those it matches and those it does not."""
    rules = collect_rules(inputs.rules(spark, root), None)
    docs = inputs.article_metadata(spark, root).where(F.col("dtd_id").isNotNull())
    # Spark's own XPath stops the job on a malformed body, which has no flags
    builtin = [F.when(F.col("flags").isNotNull(), F.xpath_boolean("body", F.lit(r.xpath_str))) if r.compiled is None
               else F.col("flags")[i] for i, r in enumerate(rules)]
    files = inputs.table(spark, root, "article_files")
    found = doctype_split(scan_files(spread(files))).withColumn("flags", match_flags(rules)(F.col("body")))
    found = found.select(F.col("file_id").alias("last_file_id"), F.array(*builtin).alias("flags"))
    flagged = docs.select("last_file_id", "dtd_id").join(found.dropDuplicates(["last_file_id"]), "last_file_id")
    aggs = []
    for i, r in enumerate(rules):
        applies = F.col("dtd_id").isin(list(r.dtd_set)) if r.dtd_set else F.lit(False)
        aggs += [
            F.count_if(applies).alias(f"a{i}"),
            F.count_if(applies & F.coalesce(F.col("flags")[i], F.lit(False))).alias(f"m{i}"),
        ]
    totals = flagged.agg(*aggs) if aggs else None
    meta = spark.createDataFrame(
        [(i, r.line_no) for i, r in enumerate(rules)], "i int, line_no bigint"
    )
    if totals is None:
        return meta.select("line_no").limit(0)
    stacked = totals.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"a{i}").alias("applicable"), F.col(f"m{i}").alias("matched")) for i in range(len(rules))])).alias("s")
    ).select("s.*")
    info = accepted_rules(inputs.rules(spark, root)).select("line_no", "jkey_group", "jkey")
    out = stacked.join(meta, "i").join(info, "line_no")
    return out.select(
        "line_no", "jkey_group", "jkey", "applicable", "matched", (F.col("applicable") - F.col("matched")).alias("unmatched")
    )


def unknown_doctype_report(spark: SparkSession, root: str) -> DataFrame:
    """DOCTYPE strings that match no registered DTD, with how many files and folders carry each."""
    unknown = inputs.file_records(spark, root).where(F.col("dtd_status") == "unknown")
    return unknown.groupBy("doctype").agg(
        F.count("*").alias("files"),
        F.count_distinct("folder").alias("folders"),
        F.min("modified_at").alias("first_seen"),
        F.min_by("pid", "file_id").alias("example_pid"),
    )


def docs_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Refused document rows summarised by source, attempted repository and reason."""
    refused = catalog.narrow_rows(spark, root).where(F.col("refusal").isNotNull()).select(
        "source", "row_ref", "pid", F.col("repo_label").alias("repo_tried"), F.col("refusal").alias("reason")
    )
    return refused.groupBy("source", "repo_tried", "reason").agg(
        F.count("*").alias("rows"), F.count_distinct("pid").alias("pids")
    )


def pid_in_many_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Public ids harvested under more than one repository, with the repository the catalogue kept."""
    acc = inputs.file_records(spark, root).where("accepted")
    per = acc.groupBy("pid").agg(
        F.sort_array(F.collect_set("repo_label")).alias("repos"),
        F.max_by("repo_label", "file_id").alias("kept"),
        F.count("*").alias("files"),
    )
    return per.where(F.size("repos") >= 2)


def doi_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """DOIs shared by more than one catalogued document, compared without regard to letter case.  One
    aggregation: the pid list is only kept for DOIs that turn out to be shared (it is the output)."""
    docs = inputs.article_metadata(spark, root)
    d = F.lower(F.trim(kx("doi")))
    per = docs.where(d != "").groupBy(d.alias("doi")).agg(F.sort_array(F.collect_set("pid")).alias("pids"))
    return per.where(F.size("pids") >= 2).select("doi", "pids", F.size("pids").cast("bigint").alias("docs"))


def stale_update_report(spark: SparkSession, root: str) -> DataFrame:
    """Public ids whose winning file is older, by modification time, than another of their accepted files."""
    acc = inputs.file_records(spark, root).where("accepted")
    per = acc.groupBy("pid").agg(
        F.max_by(F.struct("file_id", "modified_at"), "file_id").alias("winner"),
        F.max_by(F.struct("file_id", "modified_at"), F.struct("modified_at", "file_id")).alias("newest"),
    )
    stale = per.where(F.col("newest.modified_at") > F.col("winner.modified_at"))
    return stale.select(
        "pid",
        F.col("winner.file_id").alias("winner_file_id"),
        F.col("winner.modified_at").alias("winner_modified"),
        F.col("newest.file_id").alias("newest_file_id"),
        F.col("newest.modified_at").alias("newest_modified"),
    )


def corpus_size_by_repository(spark: SparkSession, root: str) -> DataFrame:
    """Per harvested folder: files, bytes, empty and quarantined files, distinct public ids, largest file."""
    return inputs.file_records(spark, root).groupBy("folder").agg(
        F.count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.count_if(F.col("length") == 0).alias("empty"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.count_distinct("pid").alias("pids"),
        F.max("length").alias("max_length"),
    )


DOI_PATH = '/article/front/article-meta/article-id[@pub-id-type="doi"]/text()'


def accepted_file_dois(spark: SparkSession, root: str) -> DataFrame:
    """``repo_label``, ``file_id``, ``modified_at``, ``length`` and ``doi`` of all accepted files, whatever their schema; NULL without
    one.  Copies of a file stay."""
    files = resolved_files(
        inputs.table(spark, root, "article_files"), inputs.repositories(spark, root), inputs.table(spark, root, "dtd_registry")
    ).where("_pre is null and repo_label is not null and dtd_status <> 'unknown'")
    # a malformed body has no values at all: one parse finds the DOI and tells whether the file is accepted
    narrow = ["repo_label", "file_id", "modified_at", "length"]
    found = files.select(*narrow, path_values(DOI_PATH)(F.col("body")).alias("found")).where("found is not null")
    return found.select(*narrow, F.expr("nullif(lower(trim(try_element_at(found, 1))), '')").alias("doi"))


def approx_distinct_dois(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct DOIs per repository over all accepted files (HyperLogLog++, relative error ``rsd``)."""
    return accepted_file_dois(spark, root).groupBy("repo_label").agg(
        F.approx_count_distinct("doi", rsd).cast("double").alias("approx_dois")
    )


def content_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile file size per folder (rank error at most n / accuracy)."""
    files = scan_files(inputs.table(spark, root, "article_files")).select("file_id", "folder", "length").dropDuplicates(["file_id"])
    q = files.groupBy("folder").agg(F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("folder", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_journals(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` journals with the most catalogued articles.  Counts per ISSN are exact (a partial aggregate
    per task, then one small shuffle), which is well inside the allowed error."""
    docs = inputs.article_metadata(spark, root)
    issn = F.upper(F.trim(kx("issn_print")))
    per = docs.where(issn != "").groupBy(issn.alias("issn")).agg(F.count("*").cast("double").alias("approx_articles"))
    return per.orderBy(F.col("approx_articles").desc(), F.col("issn")).limit(k)


def limit_per_source(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` files of each repository folder in file-name order (all files when n is 0)."""
    files = scan_files(inputs.table(spark, root, "article_files")).select("folder", "file_name", "file_id").dropDuplicates(["file_id"])
    return limit_rows(files, "folder", ["file_name", "file_id"], n).select(
        "folder", "file_name", "file_id", F.col("rank").cast("int")
    )


# -- licence text and article type -------------------------------------------------------------------------------


def licence_text_classifier(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Learn licences from licence texts whose link is known; predict the licence of texts without a link."""
    from apertura.operators.classify import licence_text_predictions

    docs = inputs.article_metadata(spark, root)
    docs = inputs.with_body_values(spark, root, docs, text=element_text("any_license")(F.col("body")))
    rows = docs.select("pid", "text", licence_from_url(kx("license_url")).alias("label"))
    return licence_text_predictions(rows, folds)


# Titles that mark a letter to the editor in the corpus' three languages, known without any example.
LETTER_TITLES = ["letter to the editor", "carta ao editor", "carta al editor"]


def article_type_mislabels(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose declared type disagrees with what their title shows.

    Titles such as "Letter to the editor" recur, and articles that share one nearly all have one type.  Which titles tell a type is
    learned from the catalogue (see ``titles_of_types``), so that editorials, corrections and the like are found as well.  A missing
    declared type disagrees too.  Output: pid, repository, declared and inferred type, the evidence ('title' for the letters' known
    titles, 'recurring title' for learned ones), and the body's text length, which helps a reader to judge."""
    docs = inputs.article_metadata(spark, root).where(F.col("kx").isNotNull())
    docs = docs.select("pid", "repo_label", "last_file_id", kx("article_type").alias("declared_type"), plain_title(kx("article_title")).alias("title"))
    learned = small(titles_of_types(docs).withColumnRenamed("type", "_learned"))
    letter = F.col("title").isin(*LETTER_TITLES)
    judged = docs.join(learned, "title", "left").withColumns({
        "inferred_type": F.when(letter, "letter").otherwise(F.col("_learned")),
        "evidence": F.when(letter, "title").otherwise("recurring title"),
    })
    flagged = judged.where("inferred_type is not null and not inferred_type <=> declared_type")
    body_text = F.regexp_replace(F.regexp_extract(F.col("body"), r"(?s)<body>(.*)</body>", 1), r"<[^>]*>", "")
    flagged = inputs.with_body_values(spark, root, flagged, body_chars=F.length(body_text))
    return flagged.select("pid", "repo_label", "declared_type", "inferred_type", "evidence", "body_chars")


# Reference SQL (DuckDB dialect, over the raw tables registered as views under their names).
LIMIT_PER_SOURCE_SQL = """
WITH f AS (
    SELECT DISTINCT file_id, string_split(path, '/')[-2] AS folder, string_split(path, '/')[-1] AS file_name
    FROM article_files
)
SELECT folder, file_name, file_id, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY file_name, file_id) AS rank FROM f
) WHERE rank <= 5
"""
