"""The harvest chain on files written for the test: scan, DOCTYPE split, quarantine, lookups and last-wins."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from apertura.operators.harvest import file_verdicts, harvest_docs
from apertura.sources.xml_corpus import xml_corpus_scan

SCHEMA = "file_id bigint, path string, modified_at timestamp, length bigint, content binary"
DTDS = [(1, "sci", "jats-v1.0", "jats", "1.0", 'article PUBLIC "-//X//DTD A v1//EN" "a.dtd"', None),
        (4, "law", "lexml-v1.0", "lexml", "1.0", None, None)]
DTD_SCHEMA = ("dtd_id int, dtd_domain string, dtd_label string, dtd_label_family string, dtd_label_vers string, "
              "dtd_doctype_string string, url_definition string")
T0 = dt.datetime(2020, 1, 1)
GOOD = '<article article-type="research-article"><front><article-title>T{}</article-title></front></article>'


def files(spark, rows):
    data = [(i, p, T0 + dt.timedelta(days=i), len(c), c) for i, p, c in rows]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture()
def sample(spark):
    enc = lambda s: s.encode("utf-8")
    # made up for the test, including the deliberately broken files (bad bytes, undeclared entity, unclosed tag)
    rows = [
        (1, "file:/srv/harvest/sci/repo-a/P1.xml", enc('<!DOCTYPE article PUBLIC "-//X//DTD A v1//EN" "a.dtd">\n' + GOOD.format(1))),
        (2, "file:/srv/harvest/sci/repo-a/P2.XML", enc('<?xml version="1.0"?>\n  <!DOCTYPE  article\n PUBLIC "-//X//DTD A v1//EN"  "a.dtd">' + GOOD.format(2))),
        (3, "file:/srv/harvest/sci/repo-a/P3.xml", b""),
        (4, "file:/srv/harvest/sci/repo-a/P4.xml", "<article>é</article>".encode("latin-1")),
        (5, "file:/srv/harvest/sci/repo-a/P5.xml", enc("<article>&nbsp;</article>")),
        (6, "file:/srv/harvest/sci/repo-a/P6.xml", enc('<!doctype article SYSTEM "x.dtd"><article/>')),
        (7, "file:/srv/harvest/sci/Repo-A/P7.xml", enc(GOOD.format(7))),
        (8, "file:/srv/harvest/sci/repo-a/P8.xml", enc("<!DOCTYPE unknown-thing>" + GOOD.format(8))),
        (9, "file:/srv/harvest/sci/repo-a/P1.xml", enc(GOOD.format(9))),
        (10, "file:/srv/harvest/sci/repo-a/P1.xml", enc("<article><unclosed></article>")),
        (11, "file:/srv/harvest/sci/repo-a/P11.xml", enc("<a><y:b/></a>")),
        (12, "file:/srv/harvest/sci/repo-a/ab", enc(GOOD.format(12))),
    ]
    df = files(spark, rows)
    return df.unionByName(df.where("file_id in (1, 9)"))  # copies of two rows


def verdicts(spark, df):
    repos = spark.createDataFrame([("repo-a",)], "repo_label string")
    return file_verdicts(df, repos, spark.createDataFrame(DTDS, DTD_SCHEMA), None)


def test_scan_keeps_every_distinct_file(spark, sample):
    scanned = {r.file_id: r for r in xml_corpus_scan(sample).collect()}
    assert len(scanned) == 12
    assert scanned[2].pid == "P2" and scanned[12].pid == "ab" and scanned[12].file_name == "ab"
    assert scanned[3].is_empty and scanned[4].text is None and scanned[1].kind == "sci"


def test_doctype_split_and_reasons(spark, sample):
    v = {r.file_id: r for r in verdicts(spark, sample).dropDuplicates(["file_id"]).collect()}
    assert v[1].doctype == 'article PUBLIC "-//X//DTD A v1//EN" "a.dtd"'
    assert v[1].body == "\n" + GOOD.format(1)
    # only one white-space character follows the keyword; the rest is kept (collapsed), never trimmed
    assert v[2].doctype == ' article PUBLIC "-//X//DTD A v1//EN" "a.dtd"'
    assert v[2].body == '<?xml version="1.0"?>' + GOOD.format(2)
    assert v[6].doctype == ""
    reasons = {k: r.reason for k, r in v.items()}
    assert reasons == {1: None, 2: None, 3: "empty", 4: "encoding", 5: "malformed", 6: "doctype", 7: None,
                       8: None, 9: None, 10: "malformed", 11: "malformed", 12: None}
    refusals = {k: r.refusal for k, r in v.items() if r.reason is None}
    assert refusals == {1: None, 2: "dtd", 7: "repository", 8: "dtd", 9: None, 12: None}
    assert v[1].dtd_id == 1 and v[1].dtd_status == "resolved" and v[9].dtd_status == "none"


def test_largest_accepted_file_id_wins_and_refused_files_never_replace(spark, sample):
    docs = {r.pid: r for r in harvest_docs(verdicts(spark, sample)).collect()}
    assert set(docs) == {"P1", "ab"}
    assert docs["P1"].last_file_id == 9  # file 10 is malformed, so 9 stays
    assert docs["P1"].dtd_id is None


def test_label_beats_doctype_string(spark):
    from apertura.operators.doctype import resolve_dtd

    dtds = spark.createDataFrame(
        [(1, "sci", "a", "f", "1", "b", None), (2, "sci", "b", "f", "1", "c", None)], DTD_SCHEMA
    )
    rows = spark.createDataFrame([(1, "x", "b"), (2, "x", "c"), (3, "x", "  "), (4, "x", "B")],
                                 "file_id int, text string, doctype string")
    got = {r.file_id: (r.dtd_id, r.dtd_status) for r in resolve_dtd(rows, dtds).collect()}
    assert got == {1: (2, "resolved"), 2: (2, "resolved"), 3: (None, "none"), 4: (None, "unknown")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_harvest_matches_brute_force_on_real_tables(spark, scale):
    """The Spark chain against a plain-Python walk of the same rows (parse, split, lookups, last wins)."""
    import re
    import xml.etree.ElementTree as ET

    import pyarrow.parquet as pq

    from apertura.functions.xpath import parse_document
    from apertura.plans import inputs

    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = pq.read_table(f"{sf001}/article_files.parquet").to_pylist()
    labels = {r.repo_label for r in inputs.repositories(spark, sf001).collect()}
    registry = pq.read_table(f"{sf001}/dtd_registry.parquet").to_pylist()
    known = {d["dtd_label"] for d in registry} | {d["dtd_doctype_string"] for d in registry}
    want = {}
    for f in sorted(rows, key=lambda r: r["file_id"]):
        folder, name = f["path"].split("/")[-2:]
        pid = re.sub(r"(?i)\.xml$", "", name)
        try:
            text = f["content"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        if f["length"] == 0 or folder not in labels:
            continue
        m = re.search(r"<!DOCTYPE\s([^>]+)>", text)
        body = text
        if m and re.sub(r"\s+", " ", m.group(1)).strip() and re.sub(r"\s+", " ", m.group(1)) not in known:
            continue
        if m:
            start = m.start()
            while start and text[start - 1].isspace():
                start -= 1
            body = text[:start] + text[m.end():]
        if "<!doctype" in body.lower():
            continue
        try:
            parse_document(body)
        except ET.ParseError:
            continue
        want[pid] = (folder, f["file_id"], body)
    got = {
        r.pid: (r.repo_label, r.last_file_id, r.content)
        for r in inputs.harvest_catalog(spark, sf001).collect()
    }
    assert want == got


def test_rules_outside_the_path_subset_use_the_builtin_xpath(spark):
    from apertura.functions.xmlparse import Rule

    doc = '<!DOCTYPE jats-v1.0><article><back><ref>a x</ref><ref>b</ref><ref>c x</ref></back></article>'
    rules = [
        Rule(1, "refs", 0, "count(//ref)", {}, (1,)),
        Rule(2, "with_x", 7, "//ref[contains(., 'x')]/text()", {}, (1,)),
        Rule(3, "first", 2, "/article/back/ref[2]/text()", {}, (1,)),
        Rule(4, "refs", 0, "/article/back/ref[1]/text()", {}, (1,)),
    ]
    assert rules[0].compiled is None and rules[1].compiled is None and rules[2].compiled is not None
    repos = spark.createDataFrame([("repo-a",)], "repo_label string")
    dtds = spark.createDataFrame([(1, "sci", "jats-v1.0", "jats", "1.0", None, None)], DTD_SCHEMA)
    df = files(spark, [(1, "file:/srv/harvest/sci/repo-a/Q1.xml", doc.encode())])
    kx = file_verdicts(df, repos, dtds, rules).first().kx
    # the smaller line number wins a shared key, whichever evaluator produced the value
    assert kx == {"refs": "3", "with_x": "a xc x", "first": "b"}


def test_reading_a_folder_keeps_empty_files(spark):
    import tempfile

    from apertura.sources.xml_corpus import read_xml_folder, xml_corpus_scan

    root = tempfile.mkdtemp(prefix="harvest-")
    folder = os.path.join(root, "harvest", "sci", "repo-a")
    os.makedirs(folder)
    for name, body in (("P1.xml", b"<a/>"), ("P2.xml", b""), ("P3.XML", b"<b/>")):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(body)
    rows = {r.pid: r for r in xml_corpus_scan(read_xml_folder(spark, root)).collect()}
    assert sorted(rows) == ["P1", "P2", "P3"]
    assert rows["P2"].is_empty and rows["P2"].modified_at is not None and not rows["P1"].is_empty
    assert {r.kind for r in rows.values()} == {"sci"} and {r.folder for r in rows.values()} == {"repo-a"}


def test_a_hot_public_id_is_merged_right(spark):
    """A third of all rows are re-fetches and copies of one pid; the largest accepted file id wins."""
    rows = [(i, "file:/srv/harvest/sci/repo-a/HOT.xml", GOOD.format(i).encode()) for i in range(1, 301)]
    rows += [(1000 + i, f"file:/srv/harvest/sci/repo-a/P{i}.xml", GOOD.format(i).encode()) for i in range(600)]
    rows.append((301, "file:/srv/harvest/sci/repo-a/HOT.xml", b"<article><broken></article>"))
    df = files(spark, rows)
    df = df.unionByName(df.where("file_id <= 300"))
    docs = {r.pid: r for r in harvest_docs(verdicts(spark, df.repartition(16))).collect()}
    assert len(docs) == 601
    assert docs["HOT"].last_file_id == 300 and docs["HOT"].content == GOOD.format(300)
