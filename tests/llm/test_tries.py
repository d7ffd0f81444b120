"""Exact copies, the trie of conversation starts and spelling variants against plain loops over small made-up rows."""

import collections
import hashlib
import random

import pytest

from apertura.llm import exact_copies, prefix_trie, spelling


def test_exact_copies(spark):
    random.seed(3)
    long = "x" * 5000
    texts = [random.choice(["a", "b", "ab", "ba", "A", "é", "é", "", None, long, long + "y", "y" + long]) for _ in range(200)]
    rows = [(random.choice([i, i, i, None]), t, "mine") for i, t in enumerate(texts)] + [(500, "twice", ""), (500, "twice", ""), (501, "once", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(7)
    groups = collections.defaultdict(list)
    for doc, text, _ in rows:
        groups[text or ""].append(doc)
    last = {t: max((d for d in ids if d is not None), default=None) for t, ids in groups.items()}
    found = exact_copies.exact_copies(docs, docs.text.alias("own")).collect()
    assert sorted((r.own or "", r.keep_id or -1, r.group_size) for r in found) == sorted(
        (t, last[t] or -1, len(ids)) for t, ids in groups.items() for _ in ids)
    assert sorted(r.own or "" for r in found if r.kept) == sorted(groups)
    kept = exact_copies.drop_exact_copies(docs.where("doc_id < 500"))
    assert kept.columns == docs.columns and kept.count() == len({r[1] or "" for r in rows if r[0] is not None and r[0] < 500})
    assert exact_copies.exact_copies(docs.limit(0)).collect() == []


def test_only_texts_in_company_are_read_whole(spark):
    rows = spark.createDataFrame([(i,) for i in [1, 1, 2, 3, 5, 5, 5]], "k int")
    marked = exact_copies._marked(rows, exact_copies._shared(rows, "k"), "k").collect()
    assert {r.k: r.marked for r in marked} == {1: True, 2: False, 3: False, 5: True}


def _trie(conversations):
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    kids, leaves, saved = collections.Counter(k[:-1] for k in members if k), collections.Counter(), collections.Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
            leaves[node[:depth]] += not kids[node]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(ids), len(k), min(members[k[:-1]]) if k else -1, len(ids), kids[k], leaves[k], saved[k], digest(ends[k]))
                  for k, ids in members.items())


@pytest.mark.parametrize("run", [2, 5, 20_000])
def test_the_trie_of_conversation_starts(spark, monkeypatch, run):
    monkeypatch.setattr(prefix_trie, "RUN", run)
    monkeypatch.setattr(prefix_trie, "PIECE", 9)
    random.seed(run)
    options = [("user", "hi there"), ("user", ""), (None, None), ("", "user"), ("bot", "one two  three"), ("use", "rhi there")]
    rows = [(c, turn, *random.choice(options[: 2 + (turn or 0) % 5]), "extra")
            for c in range(-3, 90) for turn in [None, *range(random.randint(0, 6))][random.randint(0, 1):]]
    rows += [(200, t, "user", "again", "") for t in range(300)] + [(201, t, "user", "again", "") for t in range(280)] + [(None, 0, "user", "x", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    members = spark.createDataFrame([(c,) for c in [0, 0, 300, 301, None]], "conv_id long")
    want = {c: tuple((r or "", t or "") for d, _, r, t, _ in sorted(rows, key=lambda x: -1 if x[1] is None else x[1]) if d == c)
            for c in {r[0] for r in rows} | {0, 300, 301} if c is not None}
    found = prefix_trie.prefix_trie(turns, members).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, found)) == _trie(want)


def test_no_conversation_has_no_trie(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and (any(a == b[:i] + b[i + 1 :] for i in range(len(b))) if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1)


def test_spelling_variants(spark, monkeypatch):
    for name, value in (("LEAF", 3), ("VISITORS", 20), ("PAIRS", 50)):
        monkeypatch.setattr(spelling, name, value)
    random.seed(8)
    words = {"".join(random.choice("aeéx") for _ in range(random.randint(1, 5))): random.randint(3, 40) for _ in range(400)}
    for k in (31, 32, 33, 34, 300):  # at and beyond the width that is compared side by side
        words |= {"b" * k: 9, "b" * (k // 2) + "c" + "b" * (k // 2): 4, "b" * (k - 2) + "cc": 3, "b" * k + "a": 20}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    rows = spark.createDataFrame([*words.items(), (None, 3)], "word string, n long")
    found = {r.word: r for r in spelling.spelling_variants(rows).collect()}
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in found.items()} == {
        w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert spelling.spelling_variants(rows.limit(0)).collect() == []


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Größe größe-GRößE1größe", 1), (None, 2), ("", 3), ("ÀBCDE àbcde Àbcde ÀBCDE abc abc abc", 4)], "text string, n long")
    assert sorted(map(tuple, spelling.word_counts(docs).collect())) == [("größe", 4), ("Àbcde", 3)]
