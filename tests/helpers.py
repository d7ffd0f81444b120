"""Comparison helpers for the tests."""

import math
import os


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(root, sql, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in r) for r in out), key=repr)
