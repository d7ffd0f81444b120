"""Every catalogue constraint, with rows made up to violate it."""

from apertura.operators.audit import constraint_audit


def test_every_rule_finds_its_violations_in_one_pass_over_the_documents(spark):
    repositories = [
        (1, "a", "A", "urn:a", "Q1"), (2, None, " ", "", "Q" * 17), (3, "a", "A", "urn:a", None), (4, "l" * 33, "B", "u" * 256, None), (5, "b", None, None, None)]
    families = [(1, "open"), (2, " "), (3, "open"), (4, None)]
    licences = [
        (1, "by", "1", "BY", "open"), (2, "by", "1", "Other", " "), (3, None, None, None, None), (4, "l" * 33, "v" * 33, "n" * 65, "closed"),
        (5, "by", "1", "BY", None), (6, "zero", "1", "Z", "open")]
    docs = [(1, "p", "a"), (2, None, "b"), (3, " ", None), (4, "p" * 256, "z")]
    frame = lambda source, rows, columns: spark.createDataFrame([(source, r[0], *r) for r in rows], f"source string, row_ref long, load_order long, {columns}")
    found = constraint_audit(
        frame("r", repositories, "label string, name string, url string, repo_wikidata_id string"),
        frame("f", families, "name string"),
        frame("l", licences, "id_label string, id_version string, name string, family string"),
        frame("d", docs, "pid string, repo_label string"))
    got = {tuple(r) for r in found.collect()}
    expected = {
        "repositories": {
            ("not_null", "label", 2, None), ("not_null", "name", 2, " "), ("not_null", "name", 5, None), ("not_null", "url", 2, ""),
            ("not_null", "url", 5, None), ("length", "label", 4, "l" * 33), ("length", "url", 4, "u" * 256),
            ("length", "repo_wikidata_id", 2, "Q" * 17), ("unique", "label", 3, "a"), ("unique", "name", 3, "A"), ("unique", "url", 3, "urn:a")},
        "license_families": {("not_null", "name", 2, " "), ("not_null", "name", 4, None), ("unique", "name", 3, "open")},
        "licenses": {
            ("not_null", "id_label", 3, None), ("not_null", "id_version", 3, None), ("not_null", "name", 3, None),
            ("length", "id_label", 4, "l" * 33), ("length", "id_version", 4, "v" * 33), ("length", "name", 4, "n" * 65),
            ("foreign_key", "family", 4, "closed"), ("unique", "id_label,id_version", 2, "by,1"), ("unique", "id_label,id_version", 5, "by,1")},
        "docs": {("not_null", "pid", 2, None), ("not_null", "pid", 3, " "), ("length", "pid", 4, "p" * 256), ("foreign_key", "repo_label", 4, "z")},
    }
    source = {"repositories": "r", "license_families": "f", "licenses": "l", "docs": "d"}
    assert got == {(t, kind, column, source[t], str(row), value) for t, rows in expected.items() for kind, column, row, value in rows}
