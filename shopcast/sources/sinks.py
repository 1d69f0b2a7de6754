"""Writing result tables as header CSV or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    sort_by: list[str] | None = None,
    columns: list[str] | None = None,
) -> None:
    """Replace `path` with `df` as header CSV (dates as yyyy-MM-dd, NULL as an empty field).

    Writes in parallel by default. single_file=True funnels the rows through one task and
    is meant for bounded outputs such as a forecast list. `columns` picks the written
    columns after sorting, so a list can be ordered by a column it does not write.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    if columns:
        out = out.select(*columns)
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace `path` with `df` as Parquet, optionally partitioned by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
