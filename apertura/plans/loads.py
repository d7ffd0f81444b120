"""Jobs that load the CSV-shaped inputs: repositories, schemas, journals, citation cases, licences, families.

Every job is a function of ``(spark, root)``, ``root`` being the folder of the raw input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.functions.text import implied_licence
from apertura.operators import citations, journals, licences, packing
from apertura.operators.repositories import repositories_from
from apertura.plans import inputs
from apertura.sources.manifest import manifest_scan
from apertura.sources.tables import publish

LAW_DOC_ROLES = ["country", "doc_type", "doc_year", "doc_code"]


def manifest_csv_scan(spark: SparkSession, root: str, name: str = "law_docs", roles=None) -> DataFrame:
    """A CSV-shaped table read by its declared role fields; fails on a leading header that differs."""
    return manifest_scan(inputs.table(spark, root, name), list(roles or LAW_DOC_ROLES))


def pack_extra_columns(spark: SparkSession, root: str) -> DataFrame:
    """Law repositories with their four role columns kept and every other column folded into ``info``."""
    return packing.pack_extra_columns(inputs.table(spark, root, "law_repos"), packing.REPO_ROLE_COLUMNS)


def law_doc_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repository label and public id of each law document line."""
    return packing.law_doc_keys(inputs.table(spark, root, "law_docs"))


FILL_DEFAULTS = {"license_mode": "implicit", "url_pdf": "none", "doc_code": "0"}


def fill_blanks(spark: SparkSession, root: str, defaults: dict | None = None) -> DataFrame:
    """Law document lines with NULL or empty values replaced by per-column defaults."""
    return packing.fill_blanks(inputs.table(spark, root, "law_docs"), defaults or FILL_DEFAULTS)


def repositories_union(spark: SparkSession, root: str) -> DataFrame:
    """Scientific and law repository lists appended on their shared columns."""
    return packing.repositories_union(inputs.table(spark, root, "sci_repos"), inputs.table(spark, root, "law_repos"))


def repositories_load(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """The repository catalogue; writes it and the rejected lines with their reasons."""
    cand = inputs.repository_lines(spark, root)
    repos = repositories_from(cand)
    if write:
        publish(repos, "repositories")
        publish(cand.where(F.col("reason").isNotNull()).select("source", "line_no", "label", "name", "url", "reason"), "repositories_rejects")
    return repos


def list_repositories(spark: SparkSession, root: str) -> DataFrame:
    """The repository catalogue as users browse it."""
    return inputs.repositories(spark, root).select("repo_label", "repo_name", "repo_url", "repo_wikidata_id", "repo_info")


def list_dtds(spark: SparkSession, root: str) -> DataFrame:
    """The registered document schemas."""
    return inputs.table(spark, root, "dtd_registry").select(
        "dtd_id", "dtd_domain", "dtd_label", "dtd_label_family", "dtd_label_vers", "dtd_doctype_string", "url_definition"
    )


def journal_defaults(spark: SparkSession, root: str) -> DataFrame:
    return inputs.dimension(
        spark, root, "journal_defaults", ("journal_defaults",),
        lambda: journals.journal_defaults_load(inputs.table(spark, root, "journal_defaults")),
    )


def journal_defaults_load(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Journal default licences keyed by normalised ISSN; writes the journal defaults table."""
    out = journal_defaults(spark, root)
    if write:
        out = spark.read.parquet(publish(out, "journal_defaults"))
    return out


def citation_cases(spark: SparkSession, root: str) -> DataFrame:
    return citations.citation_cases_load(inputs.table(spark, root, "citation_cases"))


def citation_cases_load(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Distinct citation cases with the place path split and flags normalised; writes the table."""
    out = citation_cases(spark, root)
    if write:
        out = spark.read.parquet(publish(out, "citation_cases"))
    return out


def closed_citations(spark: SparkSession, root: str) -> DataFrame:
    """Laws that make a non-open work mandatory, by jurisdiction and citation mechanism."""
    return citations.closed_citations(citation_cases(spark, root))


def open_citation_share(spark: SparkSession, root: str) -> DataFrame:
    """Per jurisdiction, how many cited works are open, closed or of unknown status."""
    return citations.open_citation_share(citation_cases(spark, root))


def family_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Each licence family's degree fields as an ordered integer vector, flagging non-integer values."""
    return licences.family_degrees(inputs.table(spark, root, "licence_families"))


def families(spark: SparkSession, root: str) -> DataFrame:
    return inputs.dimension(
        spark, root, "license_families", ("licence_families",),
        lambda: licences.accepted_families(licences.families_load(inputs.table(spark, root, "licence_families"))),
    )


def licence_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return inputs.dimension(
        spark, root, "licence_outcomes", ("licence_families", "licence_batches"),
        lambda: licences.licence_line_outcomes(inputs.table(spark, root, "licence_batches"), families(spark, root)),
    )


def licence_catalog(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return licences.licence_catalog(licence_outcomes(spark, root), families(spark, root), run_ts)


def resolve_family(spark: SparkSession, root: str) -> DataFrame:
    """Each licence line's family resolved to a loaded family, or flagged unknown."""
    out = licences.resolve_family(inputs.table(spark, root, "licence_batches"), families(spark, root))
    return out.select("line_no", F.col("family_resolved").alias("family"), F.col("family_status").alias("status"))


def resolve_equivalent(spark: SparkSession, root: str) -> DataFrame:
    """Each licence line's equivalent resolved against the licences loaded before it."""
    return licence_outcomes(spark, root).select(
        "line_no", "equiv_name", F.col("equiv_status").alias("status")
    )


def licenses_upsert(spark: SparkSession, root: str, write: bool = True, run_ts=None) -> DataFrame:
    """Licence lines applied one by one, keyed by name; writes the updated licences table."""
    from datetime import datetime, timezone

    run_ts = run_ts or datetime.now(timezone.utc).replace(tzinfo=None)
    outcomes = licence_outcomes(spark, root)
    if write:
        publish(licences.licence_catalog(outcomes, families(spark, root), run_ts), "licenses")
    return outcomes.select("line_no", "name", "action", "reason")


def licence_catalog_load(spark: SparkSession, root: str, write: bool = True, run_ts=None) -> DataFrame:
    """Families with degree vectors, then licence lines in load order; writes families, licences and rejects."""
    from datetime import datetime, timezone

    run_ts = run_ts or datetime.now(timezone.utc).replace(tzinfo=None)
    fam_loaded = licences.families_load(inputs.table(spark, root, "licence_families"))
    fams = licences.accepted_families(fam_loaded)
    outcomes = licence_outcomes(spark, root)
    catalog = licences.licence_catalog(outcomes, fams, run_ts)
    if write:
        publish(fams, "license_families")
        path = publish(catalog, "licenses")
        rejects = fam_loaded.where(F.col("reason").isNotNull()).select(
            F.lit("licence_families").alias("input"), "line_no", "name", "reason"
        ).unionByName(
            outcomes.where(F.col("action") == "reject").select(
                F.lit("licence_batches").alias("input"), "line_no", "name", "reason"
            )
        )
        publish(rejects, "licence_rejects")
        catalog = spark.read.parquet(path)
    return catalog.select(
        "name", "id_label", "id_version", "family", "family_degrees", "equiv_name", "info", "last_line_no"
    )


def list_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence catalogue with family and equivalent names."""
    return licence_catalog(spark, root).select("name", "id_label", "id_version", "family", "equiv_name")


def licence_equivalence_closure(spark: SparkSession, root: str) -> DataFrame:
    """Each licence's canonical licence and chain length, following equivalence pointers."""
    return licences.equivalence_closure(licence_catalog(spark, root).select("name", "equiv_name"))


def licence_equivalence_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The cycles formed by licence equivalence pointers."""
    return licences.equivalence_cycles(licence_catalog(spark, root).select("name", "equiv_name"))


def repository_default_licences(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's default licence resolved to the licence catalogue (implied licences normalised)."""
    repos = inputs.repositories(spark, root)
    default = F.when(F.col("source") == "law", implied_licence(F.col("repo_info")["dft_license"]))
    with_default = repos.select("repo_label", default.alias("default_licence"))
    lic = (
        licence_catalog(spark, root)
        .where(F.col("id_version") == "")
        .groupBy("id_label")
        .agg(F.min("name").alias("licence_name"))
    )
    out = with_default.join(F.broadcast(lic), with_default["default_licence"] == lic["id_label"], "left")
    return out.select(
        "repo_label", "default_licence", "licence_name", F.col("licence_name").isNotNull().alias("resolved")
    )


# Reference SQL (DuckDB dialect, over the raw tables registered as views under their names).  Each states the same
# result as the job of the same name without Spark, and the tests compare the two.

LAW_DOC_KEYS_SQL = """
SELECT line_no,
       'lex:' || coalesce(country, '') AS repo_label,
       coalesce(doc_type, '') || ':' || coalesce(doc_year, '') || ':' || coalesce(doc_code, '') AS pid
FROM law_docs
"""

FILL_BLANKS_SQL = """
SELECT line_no,
       coalesce(nullif(license_mode, ''), 'implicit') AS license_mode,
       coalesce(nullif(url_pdf, ''), 'none') AS url_pdf,
       coalesce(nullif(doc_code, ''), '0') AS doc_code
FROM law_docs
"""

LIST_DTDS_SQL = """
SELECT dtd_id, dtd_domain, dtd_label, dtd_label_family, dtd_label_vers, dtd_doctype_string, url_definition
FROM dtd_registry
"""

CITATION_CASES_SQL = """
WITH d AS (
    SELECT min(line_no) AS line_no, local, doc_type, doc_year, doc_code, is_open, citation_mechanism,
           citation_rule, citation_texts, url_html, local_comments
    FROM citation_cases
    GROUP BY ALL
), p AS (
    SELECT *, list_filter(string_split(lower(trim(local)), ';'), lambda x: x <> '') AS pieces FROM d
)
SELECT line_no, pieces[1] AS country, pieces[2] AS state, pieces[3] AS city,
       coalesce(doc_type, '') || ':' || coalesce(doc_year, '') || ':' || coalesce(doc_code, '') AS law_pid,
       CASE lower(trim(is_open)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_open,
       nullif(lower(trim(citation_mechanism)), '') AS mechanism,
       nullif(lower(trim(citation_rule)), '') AS rule,
       citation_texts, url_html, local_comments
FROM p
"""

OPEN_CITATION_SHARE_SQL = f"""
WITH c AS ({CITATION_CASES_SQL})
SELECT country, count(*) AS cases,
       count_if(is_open) AS open, count_if(NOT is_open) AS closed, count_if(is_open IS NULL) AS unknown,
       CASE WHEN count_if(is_open IS NOT NULL) = 0 THEN NULL
            ELSE count_if(is_open) / count_if(is_open IS NOT NULL) END AS open_share
FROM c GROUP BY country
"""

CLOSED_CITATIONS_SQL = f"""
WITH c AS ({CITATION_CASES_SQL})
SELECT country, mechanism,
       count_if(is_open = false AND rule = 'obligation') AS cases,
       count(DISTINCT CASE WHEN is_open = false AND rule = 'obligation' THEN law_pid END) AS laws,
       count_if(rule = 'obligation') AS obligations
FROM c GROUP BY country, mechanism
HAVING count_if(is_open = false AND rule = 'obligation') > 0
"""

JOURNAL_DEFAULTS_SQL = """
WITH t AS (
    SELECT line_no, jou_name, upper(trim(jou_id)) AS u,
           CASE WHEN lower(trim(jou_dftLicense)) IN ('', '#n/a') THEN NULL ELSE lower(trim(jou_dftLicense)) END
               AS default_licence
    FROM journal_defaults WHERE jou_id IS NOT NULL
), l AS (
    SELECT line_no, jou_name, default_licence,
           CASE WHEN length(u) = 8 AND strpos(u, '-') = 0 THEN substr(u, 1, 4) || '-' || substr(u, 5, 4) ELSE u END
               AS issn
    FROM t
), last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issn ORDER BY line_no DESC) AS rn FROM l) WHERE rn = 1
), agg AS (
    SELECT issn, count(*) AS n_lines, count(DISTINCT coalesce(default_licence, '<null>')) AS variants
    FROM l GROUP BY issn
), chk AS (
    SELECT issn, (11 - (try_cast(substr(issn, 1, 1) AS INTEGER) * 8 + try_cast(substr(issn, 2, 1) AS INTEGER) * 7
               + try_cast(substr(issn, 3, 1) AS INTEGER) * 6 + try_cast(substr(issn, 4, 1) AS INTEGER) * 5
               + try_cast(substr(issn, 6, 1) AS INTEGER) * 4 + try_cast(substr(issn, 7, 1) AS INTEGER) * 3
               + try_cast(substr(issn, 8, 1) AS INTEGER) * 2) % 11) % 11 AS c
    FROM last
)
SELECT last.issn,
       coalesce(regexp_full_match(last.issn, '[0-9]{4}-[0-9]{3}[0-9X]')
                AND substr(last.issn, 9, 1) = CASE WHEN chk.c = 10 THEN 'X' ELSE CAST(chk.c AS VARCHAR) END, false)
           AS valid,
       last.default_licence, last.jou_name, CAST(agg.n_lines AS INTEGER) AS n_lines, agg.variants > 1 AS conflicting
FROM last JOIN agg USING (issn) JOIN chk USING (issn)
"""

RULE_DTD_CHECK_SQL = r"""
WITH p AS (
    SELECT line_no,
           CASE WHEN dtds IS NULL OR trim(dtds) IN ('', '{}') THEN [1]
                ELSE list_transform(string_split(regexp_replace(trim(dtds), '^\{|\}$', '', 'g'), ','),
                                    lambda x: try_cast(trim(x) AS INTEGER)) END AS lst
    FROM xpath_rules
), e AS (
    SELECT line_no, unnest(lst) AS id FROM p
), h AS (
    SELECT line_no, count(DISTINCT id) AS n FROM e WHERE id IN (SELECT dtd_id FROM dtd_registry) GROUP BY line_no
)
SELECT p.line_no, CAST(len(p.lst) AS INTEGER) AS list_size, CAST(coalesce(h.n, 0) AS INTEGER) AS registered_distinct,
       len(p.lst) = coalesce(h.n, 0) AS valid
FROM p LEFT JOIN h USING (line_no)
"""

RESOLVE_FAMILY_SQL = r"""
WITH f AS (
    SELECT line_no, name,
           coalesce(regexp_full_match(trim(deg_access), '[+-]?[0-9]+') AND try_cast(trim(deg_access) AS INTEGER) IS NOT NULL
               AND regexp_full_match(trim(deg_attribution), '[+-]?[0-9]+') AND try_cast(trim(deg_attribution) AS INTEGER) IS NOT NULL
               AND regexp_full_match(trim(deg_commercial), '[+-]?[0-9]+') AND try_cast(trim(deg_commercial) AS INTEGER) IS NOT NULL
               AND regexp_full_match(trim(deg_derivatives), '[+-]?[0-9]+') AND try_cast(trim(deg_derivatives) AS INTEGER) IS NOT NULL
               AND regexp_full_match(trim(deg_sharealike), '[+-]?[0-9]+') AND try_cast(trim(deg_sharealike) AS INTEGER) IS NOT NULL,
               false) AS valid
    FROM licence_families
), accepted AS (
    SELECT DISTINCT name FROM f WHERE name IS NOT NULL AND trim(name) <> '' AND valid
)
SELECT b.line_no,
       CASE WHEN b.family IS NULL OR trim(b.family) = '' THEN NULL WHEN a.name IS NOT NULL THEN b.family END AS family,
       CASE WHEN b.family IS NULL OR trim(b.family) = '' THEN 'none'
            WHEN a.name IS NOT NULL THEN 'resolved' ELSE 'unknown' END AS status
FROM licence_batches b LEFT JOIN accepted a ON b.family = a.name
"""
