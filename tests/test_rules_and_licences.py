"""Rule loading, licence families, the licence fold and the equivalence graph, on rows written for the test."""

import random

import pytest

from apertura.operators import licences as L
from apertura.operators.rules import xpath_rules_load

RULES = "line_no bigint, jkey_group int, jkey string, transducer int, xpath_str string, dtds string, xpath_ns string"
DTD_SCHEMA = ("dtd_id int, dtd_domain string, dtd_label string, dtd_label_family string, dtd_label_vers string, "
              "dtd_doctype_string string, url_definition string")


def test_rule_reasons_follow_earlier_accepted_rules(spark):
    dtds = spark.createDataFrame([(i, "sci", f"d{i}", "f", "1", None, None) for i in (1, 2, 3)], DTD_SCHEMA)
    rows = [
        (1, 1, "a", 2, "/x/text()", "{1,2}", "{{p,urn:p}}"),
        (2, 1, "a", 2, "/y/text()", "{1, 2}", None),  # same key and list as line 1
        (3, 1, "b", 2, "/y/text()", "{1,2}", " NULL "),  # same path as line 2, which was refused
        (4, 1, "c", 2, "/z/text()", "{1,9}", ""),
        (5, 1, "d", 2, "/z/text()", "{1,1}", "{}"),
        (6, None, "e", 2, "/w/text()", None, None),
        (7, 1, "f", None, "/w/text()", None, None),
        (8, 1, "g", 9, "/w/text()", "  ", None),
        (9, 1, "a", 2, "/x/text()", "{2,1}", None),  # list order matters
    ]
    got = {r.line_no: r for r in xpath_rules_load(spark.createDataFrame(rows, RULES), dtds).collect()}
    assert {k: r.reason for k, r in got.items()} == {
        1: None, 2: "duplicate", 3: None, 4: "dtd", 5: "dtd", 6: "incomplete", 7: "incomplete", 8: None, 9: None,
    }
    assert got[1].xpath_ns == {"p": "urn:p"} and got[3].xpath_ns is None and got[8].dtds == [1]
    assert got[2].dtds == [1, 2]


FAM = "line_no bigint, name string, deg_access string, deg_attribution string, deg_commercial string, " \
      "deg_derivatives string, deg_sharealike string"
LINES = "line_no bigint, source_file string, id_label string, id_version string, name string, family string, " \
        "name_of_equiv string, url string, notes string"


def test_families_and_degrees(spark):
    fam = spark.createDataFrame([
        (1, "open", "5", " 4", "+3", "2", "1"), (2, "half", "5", "", "1", "1", "1"), (3, "odd", "5", "1", "n/a", "1", "1"),
        (4, "open", "1", "1", "1", "1", "1"), (5, " ", "1", "1", "1", "1", "1"), (6, "neg", "-1", "0", "0", "0", "0"),
    ], FAM)
    got = {r.line_no: (r.degrees, r.reason) for r in L.families_load(fam).collect()}
    assert got == {1: ([5, 4, 3, 2, 1], None), 2: (None, "degrees"), 3: (None, "degrees"),
                   4: ([1, 1, 1, 1, 1], "duplicate"), 5: ([1, 1, 1, 1, 1], "incomplete"), 6: ([-1, 0, 0, 0, 0], None)}


def test_licence_lines_apply_in_order(spark):
    fams = spark.createDataFrame([("cc", [5, 5, 5, 5, 5])], "fam_name string, degrees array<int>")
    lines = spark.createDataFrame([
        (1, "l", "by", "4.0", "CC BY 4.0", "cc", None, "u1", ""),
        (2, "r", "alias", "", "Alias A", "cc", "by-4.0", None, ""),  # label-version match
        (3, "r", "alias", "2", "Alias B", "cc", "Alias C", None, ""),  # only a later line creates Alias C
        (4, "r", "aliasc", "", "Alias C", "nope", None, None, ""),  # unknown family
        (5, "l", "by", "4.0", "Other", "cc", None, None, ""),  # label and version held by CC BY 4.0
        (6, "l", "by", "4.1", "CC BY 4.0", "", None, None, "moved"),  # update frees by/4.0
        (7, "l", "by", "4.0", "Other", " ", None, None, ""),
        (8, "r", "alias", "", "Alias A", "cc", "Other", None, "re-pointed"),
    ], LINES)
    out = {r.line_no: (r.action, r.reason, r.equiv_name) for r in L.licence_line_outcomes(lines, fams).collect()}
    assert out == {
        1: ("insert", None, None), 2: ("insert", None, "CC BY 4.0"), 3: ("reject", "equivalent", None),
        4: ("reject", "family", None), 5: ("reject", "label_version", None), 6: ("update", None, None),
        7: ("insert", None, None), 8: ("update", None, "Other"),
    }
    cat = {r.name: r for r in L.licence_catalog(L.licence_line_outcomes(lines, fams), fams).collect()}
    assert cat["CC BY 4.0"].id_version == "4.1" and cat["CC BY 4.0"].family is None
    assert cat["CC BY 4.0"].info == {"url": None, "notes": "moved"} and cat["CC BY 4.0"].last_line_no == 6
    assert cat["Alias A"].equiv_name == "Other" and cat["Alias A"].family_degrees == [5, 5, 5, 5, 5]


def _brute(edges):
    closure, cycles = {}, set()
    for start in edges:
        seen, node, hops = [], start, 0
        while edges.get(node) is not None and node not in seen:
            seen.append(node)
            node = edges[node]
            hops += 1
        if edges.get(node) is None:
            closure[start] = (node, hops, False)
        else:
            closure[start] = (None, None, True)
            cyc = seen[seen.index(node):]
            cycles.add(tuple(sorted(cyc)))
    return closure, cycles


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equivalence_closure_and_cycles_match_a_walk(spark, seed):
    rnd = random.Random(seed)
    names = [f"n{i:02d}" for i in range(40)]
    edges = {n: (rnd.choice(names) if rnd.random() < 0.7 else None) for n in names}
    cat = spark.createDataFrame(list(edges.items()), "name string, equiv_name string")
    closure, cycles = _brute(edges)
    got = {r.name: (r.canonical, r.hops, r.in_cycle) for r in L.equivalence_closure(cat).collect()}
    assert got == closure
    assert {tuple(r.members) for r in L.equivalence_cycles(cat).collect()} == cycles


def _accept_in_order(rows):
    seen, out = set(), {}
    for i, a, b in rows:
        keys = {(k, v) for k, v in (("a", a), ("b", b)) if v is not None}
        out[i] = not keys & seen
        if out[i]:
            seen |= keys
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_first_accepted_equals_a_walk_in_order(spark, seed):
    from apertura.operators.sequential import first_accepted

    rnd = random.Random(seed)
    value = lambda: rnd.choice([None, *"abcdefgh"])
    rows = [(i, value(), value()) for i in range(40)]
    df = spark.createDataFrame([(i, True, a, b) for i, a, b in rows], "i bigint, eligible boolean, a string, b string")
    assert {r.i: r.accepted for r in first_accepted(df, "i", ["a", "b"]).collect()} == _accept_in_order(rows)


def _apply_lines(lines):
    """Licence lines applied one by one to a dictionary: name -> (label, version, line)."""
    held, out = {}, {}
    for i, label, version, name, equiv in lines:
        target = None
        if equiv is not None:
            spelled = [(line, n) for n, (a, b, line) in held.items() if f"{a}-{b}" == equiv]
            target = equiv if equiv in held else max(spelled)[1] if spelled else None
        if equiv is not None and target is None:
            out[i] = ("reject", "equivalent", None)
        elif any((a, b) == (label, version) and n != name for n, (a, b, _) in held.items()):
            out[i] = ("reject", "label_version", target)
        else:
            out[i] = ("update" if name in held else "insert", None, target)
            held[name] = (label, version, i)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_licence_outcomes_equal_lines_applied_one_by_one(spark, seed):
    rnd = random.Random(seed)
    # "a-b" with version 1 and "a" with version "b-1" are spelled alike
    keys = [("a-b", "1"), ("a", "b-1"), ("a", "1"), ("c", "")]
    rows = [(i, *rnd.choice(keys), rnd.choice("KLMN"), rnd.choice([None, None, "K", "M", "a-b-1", "a-1", "c-"])) for i in range(1, 31)]
    lines = spark.createDataFrame([(i, "f", a, b, n, None, e, None, None) for i, a, b, n, e in rows], LINES)
    fams = spark.createDataFrame([], "fam_name string, degrees array<int>")
    got = {r.line_no: (r.action, r.reason, r.equiv_name) for r in L.licence_line_outcomes(lines, fams).collect()}
    assert got == _apply_lines(rows)
