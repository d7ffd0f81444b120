"""Operators on whole corpora against brute force on small rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from apertura.llm import hamming_search, mixture, near_duplicates, ngram, packing, quality, repeats
from apertura.operators.components import _towards_smallest, components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    words = ["".join(random.choice("abcdefgh") for _ in range(random.randint(2, 7))) for _ in range(400)]
    base = [" ".join(random.choice(words) for _ in range(random.randint(1, 160))) for _ in range(60)]
    texts = base + [t.replace(" a", " é", 1) for t in base[:30]] + base[:15] + [base[3][20:150] + b for b in base[40:]]
    texts += [None, "", "ab" * 300, "A " + base[0]]
    return [(i, t, "en", random.choice(["s1", "s2", "ü", None]), len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_repeats_are_cut_to_the_byte(docs, rows):
    seen, want = set(), {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(x for x, g in zip(data, gone) if not g)
        want[doc] = (len(data), len(data) - len(kept), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    found = repeats.cut_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want


def test_very_common_anchors_are_dealt_out(docs, rows, monkeypatch):
    want = sorted(repeats.cut_repeats(docs).select("doc_id", "kept_sha256").collect())
    monkeypatch.setattr(repeats, "MANY", 1)
    assert sorted(repeats.cut_repeats(docs).select("doc_id", "kept_sha256").collect()) == want


def test_near_duplicate_groups(docs, rows):
    codes = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        codes[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in codes}
    changed = True
    while changed:
        low = {a: min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 3) for a in codes}
        changed, group = low != group, low
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.code % 2**64, r.component_id) for r in found} == {d: (codes[d], group[d]) for d in codes}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_components_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 200)}, 501: 500}


def test_groups_of_near_duplicates_do_not_pass_through_the_driver(docs, spark):
    links = spark.range(5).selectExpr("id as a", "id + 1 as b")
    kept = near_duplicates.drop_near_duplicates(docs)
    for table in (near_duplicates.near_duplicate_groups(docs), kept, _towards_smallest(links, True), _towards_smallest(links, False)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_mixture_meets_its_targets(docs):
    found = mixture.mix_plan(docs).toPandas()
    by_source = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.taken - by_source.target) <= 1).all() and (found.taken <= 2 * found["size"]).all()
    assert math.isclose(by_source.target.sum(), 1.5 * found["size"].sum())
    mixed = mixture.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixture.word_count("text"))).first()[0] == found.taken.sum()


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, size long")
    found = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    # 315 in all: a stops at twice its size, and the others share 295 by two to one
    assert found == pytest.approx({"a": 20, "b": 295 * 2 / 3, None: 295 / 3})


def test_packing_places_every_word_once(docs, rows):
    found = packing.pack(docs, capacities=(16, 64, 100)).toPandas()
    total = found.groupby("doc_id").length.sum()
    assert total.to_dict() == {d: len((t or "").split()) for d, t, *_ in rows}
    full = found[found.length > 0]
    assert (full.groupby("bin").doc_id.nunique() == full.groupby("bin").size()).all()
    for _, pieces in full.groupby("bin"):
        pieces = pieces.sort_values("position")
        assert pieces.position.tolist() == [0, *np.cumsum(pieces.length)[:-1]] and pieces.length.sum() <= pieces.capacity.iloc[0]
    bins = full.groupby("bin").agg(n=("length", "sum"), capacity=("capacity", "first"))
    assert bins.n.sum() > 0.9 * bins.capacity.sum() and bins.capacity.nunique() > 1


def test_packing_costs_little_more_than_the_best_way():
    def best(rest, bins):
        if not rest:
            return sum(packing.cost(min(c for c in sizes if c >= b)) for b in bins)
        grown = [bins[:i] + [b + rest[0]] + bins[i + 1 :] for i, b in enumerate(bins) if b + rest[0] <= sizes[-1]]
        return min(best(rest[1:], g) for g in [*grown, [*bins, rest[0]]])

    sizes, random_lengths = packing.CAPACITIES, random.Random(6)
    paid = least = 0
    for _ in range(60):
        lengths = [random_lengths.choice([60, 200, 400, 500, 900, 1500, 3000]) for _ in range(7)]
        bins, capacity = packing.best_fit(np.array(lengths))
        paid += sum(packing.cost(c) for c in dict(zip(bins.tolist(), capacity.tolist())).values())
        least += best(lengths, [])
    assert paid <= 1.05 * least


def test_sequences_keep_the_order_and_part_copies(spark):
    rows = [(i // 2, 40, i) for i in range(6000)] + [(9000, None, 0), (None, 5, 1)]  # neighbours are copies of each other
    docs = spark.createDataFrame(rows, "doc_id long, length long, place long").repartition(6)
    found = packing.pack(docs, length=F.col("length"), order=[F.col("place")])
    assert [tuple(r) for r in found.where("doc_id = 9000").collect()] == [(9000, 0, 0, None, None, None)]
    full = found.where("length > 0 and doc_id is not null").orderBy("bin", "position").toPandas()
    assert not full.duplicated(["bin", "doc_id"]).any() and len(full) == 6000
    assert np.corrcoef(np.arange(6000), full.doc_id)[0, 1] > 0.95


def test_columns_named_like_the_operators_own(spark):
    names = ["_", "words", "size", "position", "of", "row", "key", "code", "place", "starts", "bin", "n", "part", "text_"]
    columns = [F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sequence("id", F.col("id") + 30)).alias("text"),
                                  F.lit("s").alias("source"), F.lit("en").alias("lang"), F.lit(1).cast("long").alias("n_chars"), *columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns[5:] == names and docs.where(F.col("position") != F.concat(F.lit("position "), "doc_id")).isEmpty() and docs.count()
    assert packing.pack(docs).count() >= docs.count()


def test_scores_equal_a_plain_model(docs, rows):
    split = {d: [w.lower() for w in (t or "").split()] + ["</s>"] for d, t, *_ in rows}
    pairs = collections.Counter(p for s in split.values() for p in zip(["<s>", *s], s))
    words = collections.Counter(w for s in split.values() for w in s)
    before, mass = collections.Counter(), collections.Counter()
    by_pair = ngram.discounts([list(pairs.values()).count(i) for i in range(1, 5)])
    for (a, _), n in pairs.items():
        before[a] += n
        mass[a] += by_pair[min(n, 3) - 1]
    after = collections.Counter(w for _, w in pairs)
    by_word = ngram.discounts([list(after.values()).count(i) for i in range(1, 5)])
    spare = sum(by_word[min(n, 3) - 1] for n in after.values())

    def chance(a, w):
        lower = (after[w] - by_word[min(after[w], 3) - 1] + spare / (len(words) + 1)) / len(pairs)
        return (pairs[a, w] - by_pair[min(pairs[a, w], 3) - 1] + mass[a] * lower) / before[a]

    model = ngram.train(docs)
    assert (model.tokens, model.types) == (sum(words.values()), len(words))
    found = {r.doc_id: r.score for r in ngram.score(docs, model).collect()}
    assert found == pytest.approx({d: sum(math.log10(chance(a, w)) for a, w in zip(["<s>", *s], s)) for d, s in split.items()})


@pytest.mark.parametrize("order", [3, 4])
def test_longer_contexts_equal_a_plain_model(docs, rows, order):
    split = {d: ["<s>", *(w.lower() for w in (t or "").split()), "</s>"] for d, t, *_ in rows}
    grams = {n: collections.Counter(tuple(s[i:i + n]) for s in split.values() for i in range(len(s) - n + 1)) for n in range(1, order + 1)}
    del grams[1]["<s>",]
    weights = {order: grams[order]}
    for n in range(1, order):
        distinct = collections.Counter(g[1:] for g in grams[n + 1])
        weights[n] = {g: c if g[0] == "<s>" else distinct[g] for g, c in grams[n].items()}
    by = {n: ngram.discounts([list(w.values()).count(i) for i in range(1, 5)]) for n, w in weights.items()}
    total, mass = collections.Counter(), collections.Counter()
    for n, found in weights.items():
        for g, c in found.items():
            total[g[:-1]] += c
            mass[g[:-1]] += by[n][min(c, 3) - 1]

    def chance(g):
        if not g:
            return 1 / (len(grams[1]) + 1)
        c = weights[len(g)][g]
        return (c - by[len(g)][min(c, 3) - 1] + mass[g[:-1]] * chance(g[1:])) / total[g[:-1]]

    found = {r.doc_id: r.score for r in ngram.score(docs, ngram.train(docs, order)).collect()}
    assert found == pytest.approx({d: sum(math.log10(chance(tuple(s[max(0, i - order + 1):i + 1]))) for i in range(1, len(s))) for d, s in split.items()})


def test_ngrams_are_looked_up_once(spark, monkeypatch):
    texts = ["a b c d " * 20, "d c b a " * 20, "b b"]
    model = ngram.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), order=3)
    sizes, look_up = [], ngram.Shards.look_up
    monkeypatch.setattr(ngram.Shards, "look_up", lambda self, keys, *names: sizes.append(keys.size) or look_up(self, keys, *names))
    text = ngram.tokens(pa.array(texts))
    model.log10_scores(text)
    assert sum(sizes) <= 3 * text.token.size + 1


def test_stored_hashes_are_found_wherever_they_lie(tmp_path):
    rng = np.random.default_rng(1)
    for bits, n in ((0, 1), (0, 5000), (2, 40_000)):
        shards = ngram.Shards(str(tmp_path / f"{bits}-{n}"), bits, {"count": np.uint32})
        crowded = np.arange(n // 10, dtype=np.uint64)  # neighbours, unlike well-mixed hashes
        keys = np.unique(np.r_[rng.integers(0, 2**64, n, dtype=np.uint64), crowded])
        for shard in np.unique(shards.of(keys)).tolist():
            own = keys[shards.of(keys) == shard]
            shards.write(shard, pa.table({"key": [ngram.packed_keys(own)], "count": [(own % np.uint64(1000) + np.uint64(1)).astype(np.uint32).tobytes()]}))
            shards.written |= 1 << shard
        asked = np.r_[keys[::-1], keys + np.uint64(1), keys[:2]]
        (found,) = shards.look_up(asked, "count")
        assert (found == np.where(np.isin(asked, keys), asked % np.uint64(1000) + np.uint64(1), 0)).all()


def test_scrambled_word_pairs_score_lower_with_longer_contexts(spark):
    # made-up texts; the last one has only known pairs, but no known run of three words
    texts = ["a b c", "x b d", "a b c", "x b d", "a b d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngram.train(docs.where("doc_id < 4"), order=3)
    score = {r.doc_id: r.score for r in ngram.score(docs, model).collect()}
    assert score[4] < score[0] - 0.1


def test_a_model_without_its_files_gives_no_scores(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = ngram.train(docs)
    model.grams[0].folder += "-elsewhere"
    with pytest.raises(Exception, match="No such file"):
        ngram.score(docs, model).collect()


def test_nearest_codes(spark):
    random.seed(4)
    codes = [(i, random.getrandbits(64) - 2**63) for i in range(300)] + [(300 + i, 5) for i in range(30)] + [(900, None), (None, 5)]
    found = collections.defaultdict(list)
    table = spark.createDataFrame(codes, "id long, code long")
    for r in hamming_search.nearest(table, table.where("id % 20 = 0"), k=4).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.distance, r.id))
    real = [(i, c) for i, c in codes if i is not None and c is not None]
    apart = lambda a, b: ((a ^ b) % 2**64).bit_count()
    assert found == {q: sorted((apart(c, d), i) for i, d in real if i != q)[:4] for q, c in real if q % 20 == 0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for result in (near_duplicates.near_duplicate_groups(none), repeats.cut_repeats(none), mixture.mix_plan(none), packing.pack(none),
                   quality.document_quality(none), ngram.score(none, ngram.train(none))):
        assert result.collect() == []


def test_the_pipeline_keeps_clean_documents(docs, spark, tmp_path):
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, "").checkpoint()
        assert current.columns == docs.columns and current.count() > 20, name
    current.write.parquet(path := str(tmp_path / "mixed"))
    packed = corpus_pipeline.STAGES[-1][1](spark, spark.read.parquet(path), "").where("length > 0")
    assert packed.groupBy("bin", "doc_id").count().where("count > 1").isEmpty() and packed.agg(F.count_distinct("doc_id")).first()[0] > 20
