"""Typed reads of header CSV exports.

Columns are matched by header name and cast to a declared schema with `try_cast`, so no
pass is spent inferring types, a reordered export still lands in the right columns, and a
field that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

# Charsets every JVM supports; others (such as GBK) need Spark's legacy charset switch.
STANDARD_CHARSETS = {"UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32"}

PARSE_FAILED = "_parse_failed"


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    if encoding.upper() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Every field as a string, named by the header row; empty fields are NULL."""
    _allow_charset(spark, encoding)
    return (
        spark.read.option("header", "true")
        .option("encoding", encoding)
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        # Files whose headers differ raise an error instead of mixing up their columns.
        .option("enforceSchema", "false")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A header CSV with column types inferred from the data (an extra pass over the files).

    Prefer `read_csv_typed` with a declared schema for production feeds: inference costs a
    full read and can pick different types for different exports of the same feed.
    """
    _allow_charset(spark, encoding)
    return spark.read.option("header", "true").option("encoding", encoding).option("inferSchema", "true").csv(path)


def _typed(raw: DataFrame, schema: StructType) -> tuple[list[Column], Column]:
    columns, failures = [], []
    present = set(raw.columns)
    for field in schema.fields:
        if field.name in present:
            text = F.col(f"`{field.name}`")
            value = F.trim(text).try_cast(field.dataType)
            if isinstance(field.dataType, DateType):  # a cast alone would take '2017' for a day
                value = F.when(F.trim(text).rlike(r"^\d{4}-\d{2}-\d{2}$"), value)
            failures.append(text.isNotNull() & (F.trim(text) != "") & value.isNull())
        else:
            value = F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    failed = F.lit(False)
    for cond in failures:
        failed = failed | cond
    return columns, failed


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8", flag_failures: bool = False
) -> DataFrame:
    """Rows of a header CSV export cast to `schema` by column name.

    A field that does not parse as its type becomes NULL and the row is kept. With
    flag_failures=True a boolean column `_parse_failed` marks rows that lost a field so.
    """
    raw = read_csv_text(spark, path, encoding)
    columns, failed = _typed(raw, schema)
    if flag_failures:
        columns.append(failed.alias(PARSE_FAILED))
    return raw.select(*columns)


def parse_failure_count(flagged: DataFrame) -> DataFrame:
    """One row: number of rows with at least one field that failed to parse."""
    return flagged.agg(F.count(F.when(F.col(PARSE_FAILED), F.lit(1))).alias("rows_with_parse_failures"))
