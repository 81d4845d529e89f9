"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

LANDED_TABLES = ("exports", "export_rows", "cutoffs", "uploads")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 6) + 0.0
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalise(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns))
                   for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (floats to 6 decimals), with a diff summary."""
    cols, ref_rows = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} reference {cols}"
    got = Counter(tuple(_norm(v) for v in row) for row in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in ref_rows)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())} rows; "
                   f"only in spark: {extra}; only in reference: {missing}")
