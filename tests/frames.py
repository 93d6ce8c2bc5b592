"""Comparing Spark results with DuckDB or hand-written rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

MATCH_TABLES = ["jobs", "job_text", "experience", "job_views", "interests", "job_vectors",
                "applicant_vectors", "candidate_pairs"]


def canon(v, digits: int = 9):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return canon(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(canon(x, digits) for x in r) for r in df.collect())


def duck(data_dir, tables=MATCH_TABLES):
    """DuckDB with each table as a view, plus ``<table>_ordered`` views that add
    the row's position in its file (``file_row_number``)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        con.execute(f"CREATE VIEW {t}_ordered AS SELECT * FROM "
                    f"read_parquet('{data_dir}/{t}.parquet', file_row_number = true)")
    return con


def rows_of_sql(con, sql: str, digits: int = 9) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(canon(x, digits) for x in r) for r in rel.fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
