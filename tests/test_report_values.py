"""The rows of every report over the small inputs, worked out by hand."""

import pytest

from apertura.plans import catalog, inputs
from small_inputs import write_small_inputs

J1, J2, RA = "1111-1111", "2222-2222", "research-article"
BY, NC = "by/4.0", "by-nc/4.0"


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_small_inputs(spark, str(tmp_path_factory.mktemp("small")))


def test_deliveries_merge_into_the_published_catalogue(spark, small):
    laws, files = inputs.table(spark, small, "law_docs"), inputs.table(spark, small, "article_files")

    def deliver(run, late):
        side = lambda df, key, last: df.where(f"{key} > {last}" if late else f"{key} <= {last}")
        return catalog.apply_delivery(spark, small, side(laws, "line_no", 2), side(files, "file_id", 3), run, "deliveries")

    first = {r.pid: r for r in deliver(1, late=False).collect()}
    assert {p: r.repo_label for p, r in first.items()} == {"P1": "s-a", "P2": "s-a", "law:1990:1": "lex:xx", "law:1990:2": "lex:xx"}
    second = {r.pid: r for r in deliver(2, late=True).collect()}
    assert {p: (r.first_run, r.last_run) for p, r in second.items()} == {
        "P1": (1, 1), "P2": (1, 2), "P3": (2, 2), "law:1990:1": (1, 1), "law:1990:2": (1, 1), "law:1990:5": (2, 2), "act:2000:3": (2, 2),
    }
    assert second["P2"].repo_label == "s-b" and second["P2"].doc_id == first["P2"].doc_id
    assert second["P1"].info_modified == first["P1"].info_modified
    again = {r.pid: r for r in deliver(2, late=True).collect()}
    same = lambda r: (r.repo_label, r.kx, r.info, r.doc_id, r.first_run, r.last_run)
    assert {p: same(r) for p, r in again.items()} == {p: same(r) for p, r in second.items()}
