"""Comparison helpers for query results."""

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, format(v, ".9g") if isinstance(v, float) else str(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(got, expected):
    """Multiset equality of row tuples, doubles compared with a small tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"


def duck(base_dir, names=("bank_transactions", "reviews", "review_labels", "raw_csv_lines")):
    import duckdb

    con = duckdb.connect()
    for n in names:
        con.sql(f"CREATE VIEW {n} AS SELECT * FROM '{base_dir}/{n}.parquet'")
    return con


__all__ = ["datetime", "duck", "same_rows"]
