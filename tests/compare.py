"""Comparing a Spark result with rows computed another way (DuckDB SQL, plain Python)."""

from __future__ import annotations

import glob
import math
import os

import duckdb

TABLES = ("product_meta", "product_reviews", "product_qa", "raw_dump", "pair_examples",
          "scored_lines", "search_ids", "stop_words")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist(), digits)
    return v


def rows_of(values, digits=9):
    out = [tuple(_norm(v, digits) for v in row) for row in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None, digits=9):
    columns = columns or df.columns
    return rows_of([[r[c] for c in columns] for r in df.select(*columns).collect()], digits)


def duck_rows(base_dir, sql, columns=None, digits=9):
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return rows_of([[row[i] for i in idx] for row in data], digits)


def assert_same(a, b, label=""):
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{label}: first difference {x} != {y}"
