"""Feeds stored by month equal their exports, and storing them again changes nothing."""

from __future__ import annotations

import glob

from shopcast.sources.ingest import FEED_DAYS, ingest_feed, read_months, rows_by_month
from shopcast.sources.sinks import write_csv
from shopcast.sources.tables import read_table


def test_monthly_tables_equal_the_feeds(spark, odd_dir, tmp_path):
    out_dir = f"{tmp_path}/stored"
    for table in FEED_DAYS:
        write_csv(read_table(spark, odd_dir, table), f"{tmp_path}/{table}")
        ingest_feed(spark, f"{tmp_path}/{table}", table, out_dir)
    counts = rows_by_month(spark, out_dir)
    before = sorted(counts.collect(), key=str)
    for table in FEED_DAYS:
        original, stored = read_table(spark, odd_dir, table), read_months(spark, out_dir, table).drop("month")
        assert original.exceptAll(stored).count() == stored.exceptAll(original).count() == 0
        ingest_feed(spark, f"{tmp_path}/{table}", table, out_dir)
        assert all(len(glob.glob(f"{month}/*.parquet")) == 1 for month in glob.glob(f"{out_dir}/{table}/month=*"))
    assert sorted(rows_by_month(spark, out_dir).collect(), key=str) == before
