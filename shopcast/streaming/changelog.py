"""Keyed result tables kept up to date by streaming queries.

A stateful streaming aggregation in update mode emits, per micro-batch, the new values of
the keys that changed. `append_changes` stores each micro-batch's rows under its own batch
folder, replacing that folder if the batch is replayed after a failure, so every batch is
applied exactly once. `latest_rows` reads the table as it stands: for each key, the row of
the most recent batch. `compact` folds everything up to the newest batch into one base, after
which readers skip the older batch folders by partition pruning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopcast.runtime import path_exists

BATCH = "_batch"
COMPACTED = "_compacted"
# Compact once this many micro-batches have been stored since the last compaction.
COMPACT_EVERY = 10


def batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCH}={batch_id}"


def append_changes(table_path: str) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that stores a micro-batch's changed rows idempotently."""

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(batch_path(table_path, batch_id))

    return write


def write_base(df: DataFrame, table_path: str) -> None:
    """Store starting rows (batch -1), e.g. every key with its initial value."""
    df.write.mode("overwrite").parquet(batch_path(table_path, -1))


def _compacted_through(spark: SparkSession, table_path: str) -> int | None:
    """The newest batch folded into the compacted base, if any (read from its marker)."""
    marker = f"{table_path.rstrip('/')}/{COMPACTED}/through"
    if not path_exists(spark, marker):
        return None
    rows = spark.read.text(marker).collect()
    return int(rows[0][0]) if rows else None


def _stored(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    with_batch = StructType([*schema.fields, StructField(BATCH, LongType())])
    stored = spark.read.schema(with_batch).parquet(table_path)
    through = _compacted_through(spark, table_path)
    if through is None:
        return stored
    base = spark.read.schema(schema).parquet(f"{table_path.rstrip('/')}/{COMPACTED}/{BATCH}={through}")
    return base.withColumn(BATCH, F.lit(through).cast("long")).unionByName(stored.where(F.col(BATCH) > through))


def latest_rows(spark: SparkSession, table_path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current table: for each key (NULL keys included), its row from the latest batch."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    stored = _stored(spark, table_path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    if not values:
        return stored.select(*keys).distinct()
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH)).alias("_row")
    )
    return latest.select(*[F.col(f.name) if f.name in keys else F.col(f"_row.{f.name}") for f in schema.fields])


def compact(spark: SparkSession, table_path: str, schema: StructType, keys: list[str], every: int = COMPACT_EVERY) -> bool:
    """Fold the table into a new compacted base when `every` batches arrived since the last.

    Run between streaming runs (not while a query writes). Returns True when it compacted.
    """
    if not path_exists(spark, table_path):
        return False
    newest = spark.read.schema(StructType([StructField(BATCH, LongType())])).parquet(table_path).agg(F.max(BATCH)).first()[0]
    through = _compacted_through(spark, table_path)
    if newest is None or (through is not None and newest - through < every) or (through is None and newest + 1 < every):
        return False
    folded = latest_rows(spark, table_path, schema, keys)
    root = f"{table_path.rstrip('/')}/{COMPACTED}"
    folded.write.mode("overwrite").parquet(f"{root}/{BATCH}={newest}")
    spark.createDataFrame([(str(newest),)], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/through")
    return True


def start_continuous(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    every: str = "1 minute",
    output_mode: str = "update",
    name: str | None = None,
):
    """Keep the table current from now on, one micro-batch per `every`; returns the running
    StreamingQuery. Readers use `latest_rows`; `compact` may run between queries' lives."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(append_changes(table_path))
        .trigger(processingTime=every)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_caught_up(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    output_mode: str = "update",
    name: str | None = None,
    store: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process everything available now into the table, then stop.

    Progress lives in `checkpoint_path`: a later run resumes after the last committed
    micro-batch, so no input row is counted twice or missed. `store`, if given, turns a
    micro-batch into changes of the table itself.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(store or append_changes(table_path))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

