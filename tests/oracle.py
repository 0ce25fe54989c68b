"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ("listen_log", "song_catalog", "song_files", "log_lines", "log_jsonpaths")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)


def assert_same(got, expected, rel=1e-9):
    got, expected = rows(got), rows(expected)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
