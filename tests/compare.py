"""Row-set comparison between Spark results and reference SQL run in DuckDB.

Values are compared as Python objects, so NULL and NaN stay distinct.
Floating-point values are compared to nine significant digits, which
absorbs summation-order noise in means and deviations but not a wrong cent.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duck(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``table_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(table_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{table_dir}/{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(v, digits: int = 9):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(x, y) -> bool:
    if x[0] == 3 and y[0] == 3:
        return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _grouped(rows: list[tuple]) -> dict:
    """Rows keyed by their exact non-float fields (floats masked), each
    group's rows sorted by their float fields."""
    groups: dict = {}
    for r in rows:
        c = tuple(canon(v, 17) for v in r)
        exact = tuple(("f",) if x[0] == 3 and isinstance(v, float) else x for x, v in zip(c, r))
        groups.setdefault(exact, []).append(c)
    return {k: sorted(v) for k, v in groups.items()}


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Equal as multisets: non-float fields exactly, floats to a relative
    1e-9, NULL and NaN kept distinct."""
    ga, gb = _grouped(left), _grouped(right)
    if len(left) == len(right) and ga.keys() == gb.keys() and all(
        len(ga[k]) == len(gb[k])
        and all(all(_close(u, w) for u, w in zip(x, y)) for x, y in zip(ga[k], gb[k]))
        for k in ga
    ):
        return True, ""
    ca = sorted(tuple(canon(v) for v in r) for r in left)
    cb = sorted(tuple(canon(v) for v in r) for r in right)
    extra = [r for r in ca if r not in set(cb)][:5]
    missing = [r for r in cb if r not in set(ca)][:5]
    return False, f"{len(left)} vs {len(right)} rows; only in Spark: {extra}; only in SQL: {missing}"


def assert_matches_sql(df: DataFrame, table_dir: str, sql: str) -> None:
    names, expected = duck(table_dir, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    ok, why = same_rows(rows_of(df), expected)
    assert ok, why
