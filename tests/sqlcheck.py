"""Compare the rows of a DataFrame with those of a DuckDB query."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql):
    got, want = rows_of(df), duck_rows(con, sql)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}"
    )
