"""Categorical encodings of shopper profiles as plain column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age buckets: a NULL age is -1; exactly 1 is 0; then upper bounds 16, 26, 36, 46 and 56
# give buckets 1 to 5, and 56 or more is 6.
AGE_BUCKET_BOUNDS = (16, 26, 36, 46, 56)
AGE_BUCKETS = (-1, 0, 1, 2, 3, 4, 5, 6)
SEX_CODES = (0, 1, 2)
LEVEL_CODES = (1, 2, 3, 4, 5)


def age_bucket(age: Column | str) -> Column:
    """Bucket an age; the first matching rule wins, so ages 0 and -1 land in bucket 1."""
    age = F.col(age) if isinstance(age, str) else age
    missing = age.isNull() | F.isnan(age.cast("double"))
    expr = F.when(missing, F.lit(-1)).when(age == 1, F.lit(0))
    for bucket, bound in enumerate(AGE_BUCKET_BOUNDS, start=1):
        expr = expr.when(age < bound, F.lit(bucket))
    return expr.otherwise(F.lit(len(AGE_BUCKET_BOUNDS) + 1)).cast("int")


def value_suffix(value: int | str) -> str:
    """Column-name suffix for a category value: negatives are spelled `neg<n>`."""
    if isinstance(value, int) and value < 0:
        return f"neg{-value}"
    return str(value)


def indicators(column: Column | str, values: Iterable[int | str], prefix: str) -> list[Column]:
    """One INT 0/1 column `<prefix>_<value>` per listed value; NULL or unlisted gives all 0."""
    column = F.col(column) if isinstance(column, str) else column
    return [
        F.when(column == F.lit(v), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(f"{prefix}_{value_suffix(v)}")
        for v in values
    ]
