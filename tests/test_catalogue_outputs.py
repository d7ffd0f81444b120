"""Properties of catalogue outputs on the real tables: fragments, export round trip, audit keys, upsert ids."""

import glob
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from apertura.functions.xpath import parse_document
from apertura.plans import catalog, inputs, reports
from apertura.session import output_root


def _same_tree(a, b):
    return (
        a.tag == b.tag and a.attrib == b.attrib and (a.text or "") == (b.text or "") and len(a) == len(b)
        and all(_same_tree(x, y) and (x.tail or "") == (y.tail or "") for x, y in zip(a, b))
    )


def _first_abstract(doc):
    return next((e for front in doc.iter("front") for e in front.iter("abstract")), None)


def test_abstract_fragments_parse_to_the_source_element(spark, sf001):
    content = {r.pid: r.content for r in inputs.harvest_catalog(spark, sf001).collect()}
    rows = reports.research_abstracts(spark, sf001).collect()
    assert rows
    for r in rows:
        source = _first_abstract(parse_document(content[r.pid]))
        if r.abstract is None:
            assert source is None
        else:
            assert _same_tree(ET.fromstring(r.abstract), source)


def test_export_reads_back_as_the_catalogue(spark, sf001):
    docs = catalog.full_catalog(spark, sf001)
    counts = {r.repo_label: (r.docs, r.with_kx) for r in catalog.catalog_export(spark, sf001, catalog=docs).collect()}
    path = sorted(glob.glob(output_root(spark) + "/export/v=*"))[-1]
    back = spark.read.schema(
        "pid string, repo_label string, dtd_id int, kx map<string,string>, info map<string,string>"
    ).json(path)

    def key(df):
        return sorted(
            (r.pid, r.repo_label, r.dtd_id, None if r.kx is None else sorted(r.kx.items()),
             None if r.info is None else sorted(r.info.items()))
            for r in df.collect()
        )

    assert key(back) == key(docs.select("pid", "repo_label", "dtd_id", "kx", "info"))
    assert sum(d for d, _ in counts.values()) == docs.count()


def test_audit_has_one_row_per_violation(spark, odd):
    audit = catalog.constraint_audit(spark, odd)
    assert audit.groupBy("table_name", "constraint", "column_name", "source", "row_ref").count().where("count > 1").isEmpty()


def test_a_licence_key_with_null_is_held_by_nobody(spark):
    from apertura.operators.audit import held_by_other_name

    rows = [(1, "a", "1", "x"), (2, "a", "1", "x"), (3, "a", "1", "y"), (4, "b", None, "x"), (5, "b", None, "y"), (6, "a,b", "c", "p"), (7, "a", "b,c", "q")]
    lines = spark.createDataFrame([("licence_batches", i, i, *r) for i, *r in rows],
                                  "source string, row_ref int, load_order int, id_label string, id_version string, name string")
    assert [r.row_ref for r in held_by_other_name(lines, "licenses").collect()] == ["3"]


def test_upsert_ids_one_per_pid(spark, sf001):
    out = catalog.docs_upsert(spark, sf001, write=False)
    assert out.groupBy("pid").agg(F.count_distinct("doc_id").alias("n")).where("n != 1").count() == 0
    assert out.groupBy("doc_id").agg(F.count_distinct("pid").alias("n")).where("n != 1").count() == 0


def test_metadata_refresh_selects_all_one_or_a_range(spark, sf001):
    base = {r.pid: r.kx for r in inputs.harvest_catalog(spark, sf001).collect()}
    pids = sorted(base)
    lo, hi = pids[10], pids[20]
    one = {r.pid: r for r in catalog.metadata_refresh(spark, sf001, group=2, lo=lo, write=False).collect()}
    assert [p for p, r in one.items() if r.refreshed] == [lo]
    assert all(r.kx == base[p] for p, r in one.items() if p != lo)
    span = catalog.metadata_refresh(spark, sf001, group=2, lo=lo, hi=hi, write=False)
    assert sorted(r.pid for r in span.where("refreshed").collect()) == pids[10:21]
    every = {r.pid: r for r in catalog.metadata_refresh(spark, sf001, group=2, write=False).collect()}
    assert all(r.refreshed for r in every.values())
    # group 2 holds no key of group 1, so a refreshed map never keeps a group-1 key
    assert all(r.kx is None or "doi" not in r.kx for r in every.values())
    assert every[lo].kx == one[lo].kx
