"""Data-quality jobs over the raw feeds and the submitted forecast lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators.validation import raw_input_validation, submission_validation
from shopcast.functions.dates import DateRange
from shopcast.sources.tables import ShopData, read_table

# Predicted dates of a May 2017 forecast must fall within May.
MAY_2017 = DateRange("2017-05-01", "2017-05-31")


def raw_input_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts per check for each raw feed."""
    data = ShopData.from_folder(spark, data_dir)
    return raw_input_validation(data.users, data.orders, data.actions, data.comments)


def submission_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated users, missing or out-of-month dates, unknown users and rank gaps per list."""
    return submission_validation(
        read_table(spark, data_dir, "forecast_submission"), read_table(spark, data_dir, "user_basic_info"), MAY_2017
    )

