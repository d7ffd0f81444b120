"""Texts that may be passed on, who publishes them, and what their references cite.  All names and texts are made up for the tests."""

import random
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from apertura.functions.xmlparse import author_names, cut_element, element_spans, reference_words
from apertura.operators.authorities import journals, public_bodies
from apertura.operators.references import _candidates, cited_documents
from apertura.plans import publishing
from apertura.sources.tables import read_latest
from tests.helpers import rows_of
from tests.small_inputs import write_small_inputs

HEADS = {
    "plain": "<permissions><license a='x>y'>é <b/> &amp; &#13;</license><license/></permissions><abstract><p>one</p></abstract>",
    "names": '<permissions xmlns:q="urn:&quot;q"><license q:a="1"/></permissions><abstract xmlns:x="urn:own" x:b="2" q="3"><x:p/></abstract>',
    "empty": "<abstract/><p>/></p><permissions/><permissions><license>late</license></permissions>",
    "nested": '<s xmlns="urn:other"><abstract>no</abstract><abstract xmlns="">yes<abstract>inner</abstract></abstract></s>',
    "deeper": "<permissions><p><license>not a child</license></p></permissions><![CDATA[<abstract>no</abstract>]]>",
    "none": "<!-- <abstract>no</abstract> -->",
}


def tree(element):
    return element.tag, element.attrib, element.text or "", [(tree(c), c.tail or "") for c in element]


def test_elements_are_cut_out_as_they_were_parsed(spark):
    documents = [(kind, f'<?xml version="1.0" encoding="latin-1"?>\n<article xmlns:x="urn:x"><abstract>ã</abstract><front>{head}</front></article>')
                 for kind, head in HEADS.items()]
    spans = [(kind, text, dict(element_spans(text))) for kind, text in documents]
    schema = "kind string, body string, elements map<string, struct<start: int, length: int, xmlns: string>>"
    cut = [cut_element(F.col("body"), k, F.col("elements")[k]).alias(k) for k in ("abstract", "license")]
    got = {r["kind"]: r for r in spark.createDataFrame(spans, schema).select("kind", *cut).collect()}
    for kind, text in documents:
        front = ET.fromstring(text).find("front")
        permissions = next(front.iter("permissions"), None)
        expected = {"abstract": next(front.iter("abstract"), None), "license": None if permissions is None else permissions.find("license")}
        for name, element in expected.items():
            found = got[kind][name]
            assert (found is None) == (element is None), (kind, name)
            if found is not None:
                assert tree(ET.fromstring(found)) == tree(element), (kind, name)


def test_authors_and_reference_words():
    text = (
        "<a><front><contrib contrib-type='author'><name><surname> Li </surname><given-names>A <i>B</i></given-names></name></contrib>"
        "<contrib contrib-type='editor'><surname>No</surname></contrib><contrib contrib-type='author'><surname> </surname></contrib></front>"
        "<back><ref>One<b>two</b>-3<!-- no -->4</ref><ref/></back></a>")
    assert author_names(text) == ["A B Li"]
    assert reference_words(text) == ["one two 3 4", ""]


def best(reference, own, docs):
    """The cited document by comparing a reference with every one."""
    spaced, fits = f" {reference} ", []
    for pid, doi, title, year in docs:
        if pid != own and doi and f" {doi} " in spaced:
            fits.append((0, -len(doi.split()), pid))
        if pid != own and title and year and len(title.split()) >= 5 and f" {title} " in spaced and f" {year} " in spaced:
            fits.append((1, -len(title.split()), pid))
    return min(fits)[2] if fits else None


def test_cited_documents_equal_a_comparison_with_each(spark):
    pick = random.Random(3)
    some = lambda low, high: " ".join(pick.choices("abc", k=pick.randint(low, high)))
    docs = [(f"p{i}", pick.choice([None, "", some(4, 6)]), pick.choice([None, some(3, 7)]), pick.choice([None, "a", "7"])) for i in range(40)]
    docs += [("q1", "x y", None, None), ("q2", "x y", None, None)]
    references = [(f"p{i % 45}", i, some(0, 14) + pick.choice(["", " 7"])) for i in range(150)] + [("q1", 0, "x y"), ("q2", 0, "x y"), ("p1", 999, "x y z")]
    got = cited_documents(
        spark.createDataFrame(references, "pid string, place int, text string"),
        spark.createDataFrame(docs, "pid string, doi string, title string, year string"))
    expected = sorted((pid, place, best(text, pid, docs)) for pid, place, text in references)
    assert sorted((r["pid"], r["place"], r["cited"]) for r in got.collect()) == expected
    assert sum(c is not None for *_, c in expected) > 20


def test_journals_chain_through_shared_issns(spark):
    articles = [("a", "b", "r1", 2), ("c", "b", "r2", 1), ("d", None, "r1", 4), (None, "e", "r1", 1), (None, None, "r1", 9), ("f", "f", "r3", 1)]
    defaults = [("a", "by/4.0"), ("c", None), ("d", "by/4.0"), ("e", "by/4.0"), ("f", None)]
    got = journals(spark.createDataFrame(articles, "printed string, electronic string, repo_label string, docs long"),
                   spark.createDataFrame(defaults, "issn string, default_licence string"))
    assert rows_of(got) == [
        ("sci", "a", ("a", "b", "c"), 3, ("r1", "r2"), "by/4.0"), ("sci", "d", ("d",), 4, ("r1",), "by/4.0"),
        ("sci", "e", ("e",), 1, ("r1",), "by/4.0"), ("sci", "f", ("f",), 1, ("r3",), None)]


def test_public_bodies(spark):
    laws = spark.createDataFrame([("x", " Federal:lei"), ("x", "federal:act:2"), ("x", "lei"), ("y", None)], "repo_label string, doc_type string")
    defaults = spark.createDataFrame([("x", "implied-x")], "repo_label string, default_licence string")
    assert rows_of(public_bodies(laws, defaults)) == [
        ("law", "x:", (), 1, ("x",), "implied-x"), ("law", "x:federal", (), 2, ("x",), "implied-x"), ("law", "y:", (), 1, ("y",), None)]


def test_release_holds_only_open_texts(spark, tmp_path):
    root = write_small_inputs(spark, str(tmp_path))
    judged = {r["pid"]: r["reason"] for r in publishing.open_corpus_release(spark, root, (5, 0, 5, 0, 0)).collect()}
    released = {r["pid"]: r for r in read_latest(spark, "open_release").collect()}
    withheld = {r["pid"]: r["reason"] for r in read_latest(spark, "open_release_withheld").collect()}
    assert judged == withheld | dict.fromkeys(released)
    assert judged == {"P1": None, "P2": "unknown", "P3": "closed"}  # the last fetch of P2 names no licence
    assert released["P1"]["content"].startswith("<article") and released["P1"]["licence"] == "by/4.0"


def test_references_and_authorities_of_the_small_catalogue(spark, tmp_path):
    root = write_small_inputs(spark, str(tmp_path))
    assert publishing.article_reference_openness(spark, root).collect() == []  # its articles have no references
    rows = {r["authority"]: r["docs"] for r in publishing.publishing_authorities(spark, root).collect()}
    assert rows == {"1111-1111": 2, "2222-2222": 1, "lex:xx:": 3, "lex:yy:": 1}


def test_references_meet_few_titles_of_the_same_words(spark):
    shuffled = random.Random(5)
    titles = [" ".join(shuffled.sample("abcdefghijkl", 9)) for _ in range(300)]  # made-up titles of twelve words
    runs = spark.createDataFrame([(t,) for t in titles], "run string")
    texts = spark.createDataFrame([(i, f"x {t} 1999") for i, t in enumerate(titles)], "mark bigint, text string")
    assert 300 <= _candidates(texts, runs).count() < 400
