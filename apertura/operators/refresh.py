"""Bring stored metadata up to date after a change of extraction rules, without reading documents that the change leaves alone."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.functions.xmlparse import Rule
from apertura.operators.dims import small
from apertura.operators.harvest import file_verdicts

DIGESTS = "dtd_id int, jkey string, digest string"


def rule_digests(rules: list[Rule]) -> list[tuple[int, str, str]]:
    """For each schema and key, a digest of the rules behind it in their order.  Stored beside metadata, it tells by which rules
    they were extracted; rules that only move to other lines keep it."""
    behind: dict[tuple[int, str], list] = {}
    for rule in sorted(rules, key=lambda r: r.line_no):
        for dtd in rule.dtd_set:
            behind.setdefault((dtd, rule.jkey), []).append([rule.transducer, rule.xpath_str, sorted(rule.namespaces.items())])
    return [(*of, hashlib.sha256(json.dumps(texts).encode()).hexdigest()) for of, texts in sorted(behind.items())]


def changed_keys(before: list[tuple[int, str, str]], rules: list[Rule]) -> dict[int, list[str]]:
    """Keys of each schema whose rules are not those that ``before`` tells of, keys without any rule now included."""
    changed: dict[int, set[str]] = {}
    for dtd, key, _ in set(map(tuple, before)) ^ set(rule_digests(rules)):
        changed.setdefault(dtd, set()).add(key)
    return {dtd: sorted(keys) for dtd, keys in sorted(changed.items())}


def affected_by(changed: dict[int, list[str]]) -> F.Column:
    return F.coalesce(F.col("dtd_id").isin(list(changed)), F.lit(False))


def refreshed_metadata(docs: DataFrame, files: DataFrame, dtds: DataFrame, before: list[tuple[int, str, str]], rules: list[Rule]) -> DataFrame:
    """``docs`` with ``kx`` as the accepted ``rules`` give it.

    ``docs``: (dtd_id, kx, last_file_id, ...), extracted by the rules whose digests are ``before``; ``files``: the harvested files.
    Only documents of schemas with a changed key are parsed, and only for such keys."""
    changed = changed_keys(before, rules)
    if not changed:
        return docs
    run = [Rule(r.line_no, r.jkey, r.transducer, r.xpath_str, r.namespaces, dtds=here) for r in rules
           if (here := tuple(d for d in r.dtds if r.jkey in changed.get(d, ())))]
    hit = affected_by(changed)
    wanted = small(docs.where(hit).select(F.col("last_file_id").alias("file_id")))
    parsed = file_verdicts(files.join(wanted, "file_id", "left_semi"), None, dtds, run)
    fresh = parsed.select(F.col("file_id").alias("last_file_id"), F.col("kx").alias("_fresh")).dropDuplicates(["last_file_id"])
    keys = F.from_json(F.lit(json.dumps(changed)), "map<string, array<string>>")[F.col("dtd_id").cast("string")]
    kept = F.map_filter("kx", lambda key, _: ~F.array_contains(keys, key))
    nothing = F.create_map().cast("map<string,string>")
    new = F.map_concat(F.coalesce(kept, nothing), F.coalesce("_fresh", nothing))
    has_rules = F.col("dtd_id").isin(sorted({d for r in rules for d in r.dtds}))
    joined = docs.join(fresh, "last_file_id", "left")
    return joined.withColumn("kx", F.when(~hit, F.col("kx")).when(has_rules, new)).select(docs.columns)
