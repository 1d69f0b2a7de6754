"""Where jobs keep durable intermediate and output data.

Jobs write only under the shared folder the cluster names in `spark.checkpoint.dir`, never
under a machine-local temporary folder, so lost executors and restarted drivers find the
same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "shopcast"

#: Rows in a partition that is dealt out by keys.
ROWS_PER_PARTITION = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. for a job's output tables."""
    return "/".join([checkpoint_root(spark), PACKAGE_FOLDER, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder for one run."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Use before a result is read by several actions or numbered in a way that must not
    change if a stage is recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_by(df: DataFrame, *keys: str, rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """`df` with equal keys in one partition, and about `rows` rows in each however many there are.

    Use before rows are grouped by keys that few of them share: adding up within each scan first
    would save little, and take memory for all the groups in a file.
    """
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
    return df.repartition(partitions, *keys)


def stored_copy(
    df: DataFrame, name: str, compression: str = "snappy", partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write `df` as a Parquet table in a new folder under the shared folder and read it back.

    Cuts lineage like `materialize`, but stores compressed columns, so later reads prune
    columns and adaptive execution sees the real table size. Use it for wide intermediate
    tables whose row order does not matter. Texts take a third less room with `zstd`. With
    `partition_by`, a reader that filters these columns opens only the folders it needs.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stored", name)
    df.write.mode("overwrite").parquet(path, partitionBy=list(partition_by), compression=compression)
    if not partition_by:
        return spark.read.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem holding `path`, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def recommended_settings(cores: int) -> dict[str, str]:
    """Session settings these jobs are designed for, given the cluster's total cores.

    Adaptive execution re-plans joins from measured sizes (broadcasting only small sides),
    coalesces small shuffle partitions and splits skewed ones; shuffle partitions start at a
    few per core; the UI stays off for batch runs; timestamps have no zone.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 3 * cores)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
