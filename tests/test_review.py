"""Themes, gaps and identifiers on small made-up rows."""

import random

import pytest

from apertura.operators.themes import themes_of_cases
from apertura.operators.urns import urn_conflicts
from apertura.plans import review
from apertura.sources.tables import read_latest
from helpers import rows_of
from pyspark.sql import functions as F
from small_inputs import write_small_inputs


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_small_inputs(spark, str(tmp_path_factory.mktemp("review")))


def test_themes_equal_a_comparison_of_all_pairs(spark):
    random.seed(2)
    vocabulary = [f"w{i}" for i in range(14)]
    texts = [" ".join(random.choices(vocabulary[: random.choice([6, 14])], k=random.choice([1, 4, 5, 9, 10, 11]))) for _ in range(150)]
    texts += [None, "", "...", "W1, w2; W3 w4 w5!", "w5 w4 w3 w2", "É é É", "é"]
    sets = {i: frozenset((t or "").lower().replace("é", "é").translate(str.maketrans(",;!.", "    ")).split()) for i, t in enumerate(texts)}
    theme = {i: i for i, s in sets.items() if s}
    changed = True
    while changed:
        low = {i: min(theme[j] for j in theme if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])) for i in theme}
        changed, theme = low != theme, low
    found = themes_of_cases(spark.createDataFrame(list(enumerate(texts)), "line_no long, citation_texts string")).collect()
    assert {r.line_no: r.theme for r in found} == theme


def test_the_themes_table(spark, small):
    assert rows_of(review.cited_themes_load(spark, small)) == [
        (1, "a", 1, 1, ("xx",), 1), (2, "b", 1, 1, ("xx",), 0), (3, "c", 1, 1, ("xx",), 0), (4, "d", 1, 1, ("yy",), 0)]
    assert rows_of(read_latest(spark, "law_themes").where("theme < 3")) == [("xx", "law:1990:1", 1), ("xx", "law:1990:1", 2)]


def test_gaps_name_the_newest_file_and_its_fault(spark, small):
    assert rows_of(review.harvest_gaps(spark, small)) == [
        ("P4", "missing", 6, "s-b", "empty"), ("P5", "missing", 7, "zz", "repository"), ("P6", "missing", 8, "s-a", "dtd")]


def test_identifiers_are_read_from_both_ends(spark):
    rows = [
        (1, "BR ", "lei", "1998", "9610", "http://x/urn:LEX:br;sp:federal:lei:1998-02-19;9610"),
        (2, "br", "federal:lei", "1998", "9610", "http://x/urn:lex:br:federal:lei:1998-02-19;9610"),
        (3, None, "act", "2001", None, "lex:us:act:2002;a;7"),
        (4, "br", "lei", "1", "2", "lex:br:lei"),
        (5, "br", "lei", "1", "2", None),
    ]
    lines = spark.createDataFrame(rows, "line_no int, country string, doc_type string, doc_year string, doc_code string, url_html string")
    assert rows_of(urn_conflicts(lines, F.col("country"))) == [
        (1, "type", "lei", "federal:lei"), (3, "code", "", "7"), (3, "country", "", "us"), (3, "year", "2001", "2002;a")]
