"""Compare a Spark result with a DuckDB statement over the same source tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ("country", "segment", "territory", "product", "product_cost", "promotion", "sales_person",
                 "sales_region", "sales_kpi", "sales_order", "sales_order_line", "events")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        if not os.path.exists(f"{source_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, dt.date):
        return ("dt", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _key(row):
    return tuple((x[0], repr(x[1]) if x[0] != "f" else "") for x in row)


def _same(a, b) -> bool:
    if a[0] == "f" or b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if {a[0], b[0]} <= {"d", "i"}:
        return decimal.Decimal(a[1]) == decimal.Decimal(b[1])
    return a == b


def compare(spark_rows: list[tuple], duck_rows: list[tuple]) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} duckdb {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} duckdb {b}")
            if len(problems) > 5:
                break
    return problems
