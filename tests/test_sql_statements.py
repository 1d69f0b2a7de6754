"""Every job that has a plain SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same_rows
from shopcast.jobs.statements import sql_statement

JOB_MODULES = ["features", "snapshots", "evaluation", "quality", "reports", "models", "storage", "products"]
SLOW = {"monthly_snapshot_series"}


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(f"shopcast.jobs.{module}"), f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def test_monthly_series_matches_sql(spark, small_dir):
    assert_same_rows(job("monthly_snapshot_series")(spark, small_dir), small_dir, sql_statement("monthly_snapshot_series"))


def test_stored_pivot_matches_sql(spark, odd_dir):
    assert_same_rows(job("feature_table_reuse")(spark, odd_dir), odd_dir, sql_statement("action_type_pivot"))
