"""Comparing a Spark result with reference SQL run on an embedded engine."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("invoice_lines", "late_invoice_lines", "landing_files", "publish_runs",
          "curated_contract")


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for table in TABLES:
            con.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        cur = con.execute(sql)
        return [d[0] for d in cur.description], cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.001"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def same_result(df, sql: str, data_dir: str) -> tuple[bool, str]:
    """Same columns and the same multiset of rows."""
    cols, expected = run_sql(sql, data_dir)
    if df.columns != cols:
        return False, f"columns {df.columns} != {cols}"
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    if got != want:
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:3]
        return False, f"only in Spark: {extra}; only in SQL: {missing}"
    return True, ""
