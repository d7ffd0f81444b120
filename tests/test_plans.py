"""Physical plans: lookups are broadcast, each document is parsed once, and reports neither parse nor move articles."""

from pyspark.sql import functions as F

from apertura.plans import catalog, inputs, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalogue_plan(spark, sf001):
    plan = _plan(inputs.harvest_catalog(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2
    assert "partial_max_by" in plan


def test_each_file_is_parsed_once(spark, sf001):
    for job in (reports.rule_hit_rates, reports.approx_distinct_dois, catalog.docs_change_set):
        assert _plan(job(spark, sf001)).count("ArrowEvalPython") == 1, job.__name__
    # elements are cut out at places that the stored file records name
    for job in (reports.research_abstracts, reports.missing_license_text):
        assert "ArrowEvalPython" not in _plan(job(spark, sf001)), job.__name__


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = inputs.table(spark, sf001, "law_docs").where(F.col("country") == "br").select("line_no")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,br)]" in plan
    assert "ReadSchema: struct<line_no:bigint,country:string>" in plan
