"""Declared schemas of the shop's raw feeds and derived tables.

Reads always declare these instead of inferring types, which saves a pass over the data
and keeps types stable when a file happens to hold only NULLs in a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("user_id", LongType()),
    ("age", IntegerType()),
    ("sex", IntegerType()),
    ("user_lv_cd", IntegerType()),
)

ORDERS = _schema(
    ("user_id", LongType()),
    ("sku_id", LongType()),
    ("o_id", LongType()),
    ("o_date", DateType()),
    ("o_area", IntegerType()),
    ("o_sku_num", IntegerType()),
)

ACTIONS = _schema(
    ("user_id", LongType()),
    ("sku_id", LongType()),
    ("a_date", DateType()),
    ("a_num", IntegerType()),
    ("a_type", IntegerType()),
)

# The action feed as delivered, with the day of arrival.
ACTION_ARRIVALS = _schema(
    ("user_id", LongType()),
    ("arrived_on", DateType()),
    ("a_date", DateType()),
    ("a_num", IntegerType()),
    ("a_type", IntegerType()),
)

COMMENTS = _schema(
    ("user_id", LongType()),
    ("comment_create_tm", TimestampNTZType()),
    ("o_id", LongType()),
    ("score_level", IntegerType()),
)

SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("rank", IntegerType()),
    ("user_id", LongType()),
    ("pred_date", DateType()),
)

# Label table of a snapshot, as written.
LABELS_CSV = _schema(
    ("user_id", LongType()),
    ("earliest_date", DateType()),
    ("bought", IntegerType()),
)

# Feed name -> schema. The names are the table names of the shop's exports.
TABLE_SCHEMAS = {
    "user_basic_info": USERS,
    "user_order": ORDERS,
    "user_action": ACTIONS,
    "action_arrival": ACTION_ARRIVALS,
    "user_comment_score": COMMENTS,
    "forecast_submission": SUBMISSIONS,
}
