"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEEDS = (
    "user_basic_info", "user_order", "user_action", "user_comment_score", "forecast_submission", "action_arrival"
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
