"""Comparison of Spark results with DuckDB statements over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["readings", "consumption_facts", "tariff_rules", "cap_rules", "floor_rules", "sectors"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def canonical(value):
    if value is None:
        return "∅"
    if isinstance(value, float):
        if math.isnan(value):
            return "∅"
        return f"f{value:.9g}"
    if isinstance(value, Decimal):
        return f"f{float(value):.9g}" if value == value else "∅"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return f"f{float(value):.9g}"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return str(value)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(spark_df, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Rows present on one side only, as a multiset comparison; empty when equal."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, folder)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    from collections import Counter

    a = Counter(tuple(canonical(v) for v in r) for r in s_rows)
    b = Counter(tuple(canonical(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    if only_spark or only_duck:
        problems.append(f"{len(only_spark)} rows only in Spark, e.g. {sorted(only_spark)[:limit]}")
        problems.append(f"{len(only_duck)} rows only in DuckDB, e.g. {sorted(only_duck)[:limit]}")
    return problems
