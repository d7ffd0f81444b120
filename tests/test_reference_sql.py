"""Jobs that have reference SQL give the same rows as DuckDB running that SQL over the same tables."""

import pytest

from apertura.plans import loads, reports
from helpers import duckdb_rows, rows_of

CASES = [
    ("law_doc_keys", loads.law_doc_keys, loads.LAW_DOC_KEYS_SQL, ["law_docs"]),
    ("fill_blanks", loads.fill_blanks, loads.FILL_BLANKS_SQL, ["law_docs"]),
    ("list_dtds", loads.list_dtds, loads.LIST_DTDS_SQL, ["dtd_registry"]),
    ("citation_cases", loads.citation_cases, loads.CITATION_CASES_SQL, ["citation_cases"]),
    ("open_citation_share", loads.open_citation_share, loads.OPEN_CITATION_SHARE_SQL, ["citation_cases"]),
    ("closed_citations", loads.closed_citations, loads.CLOSED_CITATIONS_SQL, ["citation_cases"]),
    ("journal_defaults", loads.journal_defaults, loads.JOURNAL_DEFAULTS_SQL, ["journal_defaults"]),
    ("rule_dtd_check", lambda s, r: __import__("apertura.plans.harvest", fromlist=["x"]).rule_dtd_check(s, r),
     loads.RULE_DTD_CHECK_SQL, ["xpath_rules", "dtd_registry"]),
    ("limit_per_source", reports.limit_per_source, reports.LIMIT_PER_SOURCE_SQL, ["article_files"]),
    ("resolve_family", loads.resolve_family, loads.RESOLVE_FAMILY_SQL, ["licence_families", "licence_batches"]),
]


@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, job, sql, tables, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of(job(spark, root))
    want = duckdb_rows(root, sql, tables)
    assert got == want
