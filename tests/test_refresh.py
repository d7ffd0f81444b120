"""Metadata after a change of rules."""

from apertura.functions.xmlparse import Rule
from apertura.operators import refresh
from apertura.operators.harvest import file_verdicts, harvest_metadata
from apertura.plans import catalog, inputs
from tests.helpers import rows_of
from tests.small_inputs import write_small_inputs


def test_changed_keys_follow_the_text_of_rules_not_their_lines():
    old = [Rule(1, "a", 2, "/x/a/text()", dtds=(1, 2)), Rule(2, "b", 2, "/x/b/text()", dtds=(1,))]
    moved = [Rule(5, "a", 2, "/x/a/text()", dtds=(2, 1)), Rule(9, "b", 2, "/x/b/text()", dtds=(1,))]
    assert refresh.changed_keys(refresh.rule_digests(old), moved) == {}
    assert refresh.changed_keys(refresh.rule_digests(old), moved[:1]) == {1: ["b"]}
    more = [*old, Rule(3, "a", 2, "/x/c/text()", dtds=(2,))]
    assert refresh.changed_keys(refresh.rule_digests(old), more) == {2: ["a"]}


def test_only_documents_of_changed_schemas_are_read(spark):
    """Made-up documents of two schemas; the files of the second aren't even given to the refresh."""
    dtds = spark.createDataFrame([(1, "one", None), (2, "two", None)], "dtd_id int, dtd_label string, dtd_doctype_string string")
    repositories = spark.createDataFrame([("r", "sci")], "repo_label string, source string")
    text = lambda i, dtd: f"<!DOCTYPE {dtd}><x><a>a{i}</a><b>b{i}</b><c>c{i}</c></x>"
    rows = [(i, f"/h/r/P{i}.xml", len(text(i, d)), text(i, d).encode()) for i, d in enumerate(["one", "two", "one", "two"])]
    files = spark.createDataFrame(rows, "file_id long, path string, length long, content binary").selectExpr("*", "current_timestamp() modified_at")
    rule = lambda line, key, path, *of: Rule(line, key, 2, path, dtds=of)
    old = [rule(1, "a", "/x/a/text()", 1, 2), rule(2, "b", "/x/b/text()", 1, 2), rule(3, "gone", "/x/a/text()", 1)]
    new = [rule(1, "a", "/x/c/text()", 1), rule(2, "b", "/x/b/text()", 1, 2), rule(4, "a", "/x/a/text()", 2), rule(5, "c", "count(/x/c)", 1)]
    full = lambda rules: harvest_metadata(file_verdicts(files, None, dtds, rules))
    got = refresh.refreshed_metadata(full(old), files.where("file_id % 2 = 0"), dtds, refresh.rule_digests(old), new)
    assert rows_of(got) == rows_of(full(new))


def test_rule_update_equals_a_full_extraction(spark, tmp_path):
    root = write_small_inputs(spark, str(tmp_path))
    _, _, rules = catalog.metadata_and_rules(spark, root, 1, 2)
    files = file_verdicts(inputs.table(spark, root, "article_files"), inputs.repositories(spark, root), inputs.table(spark, root, "dtd_registry"), rules)
    updated = catalog.metadata_rule_update(spark, root)
    assert rows_of(updated.select("pid", "kx")) == rows_of(harvest_metadata(files).select("pid", "kx"))
