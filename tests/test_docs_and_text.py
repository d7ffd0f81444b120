"""Document upserts and ids, licence links, ISSNs and the applicable licence, on rows written for the test."""

import datetime as dt
import time

from pyspark.sql import functions as F

from apertura.functions.text import implied_licence, licence_from_url
from apertura.operators import docs as D
from apertura.operators.journals import issn_is_valid, journal_defaults_load, normalise_issn
from apertura.plans import inputs

ROWS = "source string, row_ref bigint, pid string, repo_label string, dtd_id int, content string, " \
       "info map<string,string>, kx map<string,string>, refusal string"


def batch(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def test_upsert_actions_and_ids(spark):
    rows = batch(spark, [
        ("law", 2, "a:1:", "lex:br", None, None, {"license": ""}, None, None),
        ("law", 3, "a:1:", "lex:xx", None, None, {}, None, "repository"),
        ("file", 10, "P", "r", 1, "<a/>", None, {"k": "v"}, None),
        ("file", 12, "P", "r", 1, "<a>2</a>", None, {"k": "w"}, None),
        ("file", 11, "P", "r", 1, "<b/>", None, None, "malformed"),
        ("file", 12, "P", "r", 1, "<a>2</a>", None, {"k": "w"}, None),  # a copy
    ])
    out = {(r.source, r.row_ref): (r.action, r.reason) for r in D.upsert_outcomes(rows).collect()}
    assert out == {("law", 2): ("insert", None), ("law", 3): ("reject", "repository"),
                   ("file", 10): ("insert", None), ("file", 11): ("reject", "malformed"),
                   ("file", 12): ("update", None)}
    cat = {r.pid: r for r in D.merge_catalog(rows, None, dt.datetime(2026, 1, 1)).collect()}
    assert cat["P"].content == "<a>2</a>" and cat["P"].row_ref == 12 and len({r.doc_id for r in cat.values()}) == 2


def test_ids_survive_incremental_batches_and_match_a_full_load(spark):
    rows = [("file", i, f"P{i % 7}", "r", 1, f"<a>{i}</a>", None, None, None) for i in range(1, 40)]
    full = {r.pid: (r.doc_id, r.content) for r in D.merge_catalog(batch(spark, rows), None, dt.datetime(2026, 1, 1)).collect()}
    snap = None
    for lo in range(0, 40, 10):
        part = [r for r in rows if lo < r[1] <= lo + 10]
        merged = D.merge_catalog(batch(spark, part), snap, dt.datetime(2026, 1, 1)).checkpoint(eager=True)
        if snap is not None:
            before = {r.pid: r.doc_id for r in snap.collect()}
            after = {r.pid: r.doc_id for r in merged.collect()}
            assert all(after[p] == i for p, i in before.items())
        snap = merged
    assert {r.pid: (r.doc_id, r.content) for r in snap.collect()} == full


def test_out_of_order_arrival_keeps_the_largest_file_id(spark):
    first = batch(spark, [("file", 9, "P", "r", 1, "<a>9</a>", None, None, None)])
    late = batch(spark, [("file", 5, "P", "r", 1, "<a>5</a>", None, None, None)])
    snap = D.merge_catalog(first, None, dt.datetime(2026, 1, 1))
    assert D.merge_catalog(late, snap, dt.datetime(2026, 1, 2), batch_wins=False).first().content == "<a>9</a>"
    assert D.merge_catalog(late, snap, dt.datetime(2026, 1, 2), batch_wins=True).first().content == "<a>5</a>"


def test_licence_links(spark):
    cases = [
        ("http://licences.example.org/licenses/by-nc/4.0/", "by-nc/4.0"),
        ("https://LICENCES.example.org/licenses/BY/4.0/deed.pt", "by/4.0"),
        ("http://x/licenses/by/4.0", "by/4.0"),
        ("http://x/publicdomain/zero/1.0/", "zero/1.0"),
        ("http://a/licenses/by-nc/4.0/http://b/licenses/by/4.0/", "by-nc/4.0"),
        ("http://x/licenses/by", None),
        ("http://x/licenses/by/", None),
        ("http://x/other/mit", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "url string, want string")
    got = df.select(licence_from_url(F.col("url")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]
    names = spark.createDataFrame([("impliedLicense-BR",), (" Implied-US ",), ("",), (None,)], "n string")
    assert [r[0] for r in names.select(implied_licence(F.col("n"))).collect()] == ["implied-br", "implied-us", None, None]


def test_issn_normalisation_and_check_digit(spark):
    rows = [(" 4321-7656 ",), ("43217656",), ("2434-561x",), ("2434-5619",), ("1234",), (None,)]
    df = spark.createDataFrame(rows, "jou_id string").select(normalise_issn(F.col("jou_id")).alias("i"))
    got = [(r.i, r.v) for r in df.select("i", issn_is_valid(F.col("i")).alias("v")).collect()]
    assert got == [("4321-7656", True), ("4321-7656", True), ("2434-561X", True), ("2434-5619", False),
                   ("1234", False), (None, False)]
    jd = spark.createDataFrame(
        [(1, "4321-7656", "by/4.0", "A"), (2, "43217656", "#N/A", "B"), (3, "0001-0002", "", "C"), (4, "0001-0002", None, "D")],
        "line_no bigint, jou_id string, jou_dftLicense string, jou_name string",
    )
    out = {r.issn: (r.default_licence, r.jou_name, r.n_lines, r.conflicting) for r in journal_defaults_load(jd).collect()}
    assert out == {"4321-7656": (None, "B", 2, True), "0001-0002": (None, "D", 2, False)}


def test_effective_licence_order(spark):
    from apertura.operators.licensing import effective_licences

    docs = spark.createDataFrame([
        ("a", "sci-1", {"license_url": "http://x/licenses/by/4.0/", "issn_print": "4321-7656"}, None),
        ("b", "sci-1", {"license_url": "", "issn_print": " 4321-7656 "}, None),
        ("c", "sci-1", {"license_url": ""}, None),
        ("d", "lex:br", None, {"license": " BY/4.0 ", "license_mode": "Explicit"}),
        ("e", "lex:br", None, {"license": "by/4.0", "license_mode": "implicit"}),
        ("f", "lex:fr", None, {"license": "", "license_mode": "explicit"}),
    ], "pid string, repo_label string, kx map<string,string>, info map<string,string>")
    journals = spark.createDataFrame([("4321-7656", "by-nc/4.0")], "issn string, default_licence string")
    repos = spark.createDataFrame([
        ("lex:br", {"dft_license": "impliedLicense-BR"}, "law"), ("lex:fr", {"dft_license": " "}, "law"),
        ("sci-1", {"dft_license": "x"}, "sci"),
    ], "repo_label string, repo_info map<string,string>, source string")
    got = {r.pid: (r.licence, r.licence_source) for r in effective_licences(docs, journals, repos).collect()}
    assert got == {"a": ("by/4.0", "stated"), "b": ("by-nc/4.0", "journal"), "c": ("berne", "berne"),
                   "d": ("by/4.0", "stated"), "e": ("implied-br", "repository"), "f": ("berne", "berne")}


def test_doctype_is_cut_after_characters_outside_the_basic_plane(spark):
    from apertura.operators.doctype import doctype_split

    text = "<!-- \U0001F600\U0001F600 -->\n<!DOCTYPE a  b><t>a</t><!DOCTYPE c>"
    row = doctype_split(spark.createDataFrame([(text,), (None,), ("<t/>",)], "text string")).collect()
    assert [(r.doctype, r.body) for r in row] == [("a b", "<!-- \U0001F600\U0001F600 --><t>a</t><!DOCTYPE c>"), (None, None), ("", "<t/>")]


def test_a_fragment_keeps_carriage_returns(spark):
    from pyspark.sql import functions as F

    from apertura.functions.xmlparse import cut_element, element_spans

    text = "<t><front><abstract>a&#13;b</abstract></front></t>"
    span = F.struct(*[F.lit(v).alias(k) for k, v in dict(element_spans(text))["abstract"].items()])
    assert spark.range(1).select(cut_element(F.lit(text), "abstract", span)).first()[0] == "<abstract>a&#13;b</abstract>"


def test_an_alias_survives_the_update_of_another_key_that_spells_alike(spark):
    from apertura.operators.licences import licence_line_outcomes

    lines = spark.createDataFrame(
        [(1, "x", "a-b", "1", None), (2, "y", "a", "b-1", None), (3, "y", "c", "1", None), (4, "z", "d", "1", "a-b-1")],
        "line_no bigint, name string, id_label string, id_version string, name_of_equiv string",
    ).selectExpr("*", "string(null) as family")
    families = spark.createDataFrame([], "fam_name string, degrees array<int>")
    out = {r.line_no: (r.action, r.reason, r.equiv_name, r.equiv_status) for r in licence_line_outcomes(lines, families).collect()}
    assert out[4] == ("insert", None, "x", "resolved")


def test_long_runs_of_white_space_take_no_time(spark):
    from apertura.operators.doctype import doctype_split

    # made-up files with a megabyte of white space, which took hours when every character of it started a search
    gap = " \n\t " * 250_000
    texts = [f"<a>{gap}</a>", f"<?xml?>{gap}<!DOCTYPE a{gap}b>{gap}<a/>", gap]
    start = time.monotonic()
    rows = doctype_split(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [(r.doctype, r.body) for r in rows] == [("", texts[0]), ("a b", f"<?xml?>{gap}<a/>"), ("", gap)]
    assert time.monotonic() - start < 20


def test_a_batch_becomes_documents_where_its_contents_lie(spark):
    rows = [("file", 1, "a", "old", None), ("file", 3, "a", "new", None), ("file", 3, "a", "new", None), ("file", 4, "a", "refused", "dtd"),
            ("law", 9, "b", None, None), ("file", 5, "c", "only", None)]
    batch = spark.createDataFrame(rows, "source string, row_ref long, pid string, content string, refusal string").selectExpr(
        "*", "'r' as repo_label", "1 as dtd_id", "cast(null as map<string,string>) as info", "cast(null as map<string,string>) as kx")
    known = spark.createDataFrame([("b", 77)], "pid string, doc_id long")
    docs = inputs.batch_documents(inputs.stored_batch(batch, "made_up_batch"), None, known)
    assert "hashpartitioning" not in docs._jdf.queryExecution().toString()
    found = {r.pid: (r.row_ref, r.content) for r in docs.collect()}
    assert found == {"a": (3, "new"), "b": (9, None), "c": (5, "only")} and docs.count() == 3
    ids = {r.pid: r.doc_id for r in docs.collect()}
    assert ids["b"] == 77 and len(set(ids.values())) == 3
