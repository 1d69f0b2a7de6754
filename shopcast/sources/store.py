"""Reusable stored tables, and writes that survive a stop and restart.

A stored table lives at a location derived from the operator, its parameters and the
version of its inputs. Spark writes the `_SUCCESS` marker only after the job has committed
every file, so a table is reused only when that marker exists; a write that was stopped
part-way is simply written again (Spark's overwrite clears the partial files).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopcast.runtime import hadoop_fs, path_exists

SUCCESS_MARKER = "_SUCCESS"


def input_version(df: DataFrame) -> str:
    """A fingerprint of the files a DataFrame reads: their paths, sizes and change times.

    Each folder is listed once, so the cost is one listing per folder rather than one
    metadata call per file.
    """
    spark = df.sparkSession
    wanted: dict[str, set[str]] = {}
    for path in df.inputFiles():
        parent, _, _ = path.rpartition("/")
        wanted.setdefault(parent, set()).add(path)
    digest = hashlib.sha256()
    for parent in sorted(wanted):
        fs, hpath = hadoop_fs(spark, parent)
        stamps = {}
        for status in fs.listStatus(hpath):
            name = status.getPath().toString()
            stamps[name] = f"{status.getLen()}|{status.getModificationTime()}"
        for path in sorted(wanted[parent]):
            stamp = stamps.get(path)
            if stamp is None:
                status = fs.getFileStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))
                stamp = f"{status.getLen()}|{status.getModificationTime()}"
            digest.update(f"{path}|{stamp}\n".encode())
    return digest.hexdigest()[:24]


def store_key(operator: str, params: dict, version: str) -> str:
    text = json.dumps({"operator": operator, "params": params, "input": version}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


class IncompleteTable(RuntimeError):
    """Raised when a table's writer has not committed it (no commit marker)."""


def read_completed_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a header CSV table only if its write committed, so readers never see the part
    files of a write that was stopped half-way."""
    if not is_complete(spark, path):
        raise IncompleteTable(f"{path} has no {SUCCESS_MARKER}; its write did not finish")
    return spark.read.schema(schema).option("header", "true").csv(path)


def reuse_or_compute(
    spark: SparkSession,
    root: str,
    operator: str,
    params: dict,
    version: str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Read the stored table for (operator, params, version) if a completed one exists;
    otherwise compute it, store it as Parquet and read the stored copy."""
    path = f"{root.rstrip('/')}/{operator}/{store_key(operator, params, version)}"
    if not is_complete(spark, path):
        compute().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def version_path(path: str, key: str) -> str:
    """Where the version `key` of the table at `path` lies."""
    return f"{path.rstrip('/')}/{key}"


def write_once(spark: SparkSession, path: str, key: str, write: Callable[[str], None]) -> str:
    """Run `write(folder)` unless the version `key` of the table is complete, and return its folder.

    Each key has a folder of its own under `path`, which counts only once its write has
    committed. So a stopped write is never taken for a table, nor one key's table for another's,
    and earlier versions stay readable while a new one is written.
    """
    folder = version_path(path, key)
    if not is_complete(spark, folder):
        write(folder)
    return folder
