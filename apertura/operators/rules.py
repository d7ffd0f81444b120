"""The extraction rule table: parsing, validation and lookup of the rules that apply to a document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apertura.functions.xmlparse import Rule
from apertura.operators.dims import small
from apertura.operators.sequential import first_accepted


def parse_dtd_list(col) -> F.Column:
    """``'{1,2,3}'`` to ``[1, 2, 3]`` keeping order and repeats; NULL, blank or ``{}`` means ``[1]``."""
    t = F.trim(col)
    inner = F.regexp_replace(t, r"^\{|\}$", "")
    items = F.transform(F.split(inner, ","), lambda x: F.trim(x).try_cast("int"))
    return F.when(col.isNull() | t.isin("", "{}"), F.array(F.lit(1))).otherwise(items)


def parse_namespaces(col) -> F.Column:
    """``'{{p,uri},...}'`` to a map prefix to URI; NULL, blank, ``{}`` or ``NULL`` in any case means NULL."""
    t = F.trim(col)
    pair = r"\{\s*([^{},\s]+)\s*,\s*([^{}]*?)\s*\}"
    prefixes = F.regexp_extract_all(t, F.lit(pair), 1)
    uris = F.regexp_extract_all(t, F.lit(pair), 2)
    empty = col.isNull() | t.isin("", "{}") | (F.lower(t) == "null")
    return F.when(~empty, F.map_from_arrays(prefixes, uris))


def rule_dtd_check(rules: DataFrame, dtds: DataFrame) -> DataFrame:
    """Per rule line: list size (repeats counted), distinct registered ids, and whether the two agree."""
    parsed = rules.select("line_no", parse_dtd_list(F.col("dtds")).alias("dtd_list"))
    registered = small(dtds.select(F.col("dtd_id").alias("id")).distinct())
    hits = (
        parsed.select("line_no", F.explode("dtd_list").alias("id"))
        .join(registered, "id", "left_semi")
        .groupBy("line_no")
        .agg(F.count_distinct("id").alias("registered_distinct"))
    )
    out = parsed.join(hits, "line_no", "left").select(
        "line_no",
        F.size("dtd_list").alias("list_size"),
        F.coalesce(F.col("registered_distinct"), F.lit(0)).cast("int").alias("registered_distinct"),
    )
    return out.withColumn("valid", F.col("list_size") == F.col("registered_distinct"))


def xpath_rules_load(rules: DataFrame, dtds: DataFrame) -> DataFrame:
    """Every rule line with parsed lists and a reason: 'incomplete', 'dtd', 'duplicate' or NULL (accepted).

    A duplicate repeats an earlier *accepted* rule on (group, key, DTD list) or (group, path, DTD list)."""
    check = rule_dtd_check(rules, dtds).select("line_no", "valid")
    parsed = rules.join(check, "line_no", "left").select(
        "line_no",
        "jkey_group",
        "jkey",
        "transducer",
        "xpath_str",
        parse_dtd_list(F.col("dtds")).alias("dtds"),
        parse_namespaces(F.col("xpath_ns")).alias("xpath_ns"),
        F.when(
            F.col("jkey_group").isNull()
            | F.col("jkey").isNull()
            | F.col("transducer").isNull()
            | F.col("xpath_str").isNull(),
            "incomplete",
        )
        .when(~F.col("valid"), "dtd")
        .alias("pre_reason"),
    )
    key_a = F.to_json(F.struct("jkey_group", "jkey", "dtds"))
    key_b = F.to_json(F.struct("jkey_group", "xpath_str", "dtds"))
    dup = first_accepted(
        parsed.select("line_no", F.col("pre_reason").isNull().alias("eligible"), key_a.alias("a"), key_b.alias("b")),
        order="line_no",
        keys=["a", "b"],
    )
    return parsed.join(dup, "line_no", "left").select(
        "line_no",
        "jkey_group",
        "jkey",
        "transducer",
        "xpath_str",
        "dtds",
        "xpath_ns",
        F.coalesce(
            F.col("pre_reason"), F.when(F.col("eligible") & ~F.col("accepted"), F.lit("duplicate"))
        ).alias("reason"),
    )


def accepted_rules(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("reason").isNull()).drop("reason")


def collect_rules(loaded: DataFrame, group: int | None) -> list[Rule]:
    """The accepted rules of one group (all groups when None) as evaluation objects.  Every rule becomes part of the
    extraction function that runs on each document, so the rules in force have to reach the driver."""
    acc = accepted_rules(loaded)
    if group is not None:
        acc = acc.where(F.col("jkey_group") == group)
    rows = acc.orderBy("line_no").collect()
    return [
        Rule(
            line_no=r["line_no"],
            jkey=r["jkey"],
            transducer=r["transducer"],
            xpath_str=r["xpath_str"],
            namespaces=dict(r["xpath_ns"] or {}),
            dtds=tuple(d for d in r["dtds"] if d is not None),
        )
        for r in rows
    ]


def rules_for_docs(docs: DataFrame, loaded: DataFrame, group: int) -> DataFrame:
    """(file, rule) pairs where the rule's group is ``group`` and its DTD list holds the file's DTD."""
    exploded = (
        accepted_rules(loaded)
        .where(F.col("jkey_group") == group)
        .select(F.col("line_no").alias("rule_line_no"), "jkey", F.explode(F.array_distinct("dtds")).alias("dtd_id"))
    )
    return docs.where(F.col("dtd_id").isNotNull()).join(small(exploded), "dtd_id").select(
        "file_id", "rule_line_no", "jkey"
    )
