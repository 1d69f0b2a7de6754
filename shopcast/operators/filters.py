"""Row filters and per-row projections over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange
from shopcast.functions.encoding import indicators

# Comment score levels given their own indicator column: -1 (no comment), 0, and the
# real scores 1 good, 2 medium, 3 bad.
COMMENT_LEVELS = (-1, 0, 1, 2, 3)


def rows_in_range(df: DataFrame, day_column: str, period: DateRange) -> DataFrame:
    """Rows whose DATE column lies in `period`, columns unchanged; NULL days are dropped."""
    return df.where(period.contains(day_column))


def positive_scores(comments: DataFrame) -> DataFrame:
    """Comments that carry a real score (level above zero); NULL, 0 and -1 go."""
    return comments.where(F.col("score_level") > 0)


def comment_indicators(
    comments: DataFrame, period: DateRange, levels: tuple[int, ...] = COMMENT_LEVELS
) -> DataFrame:
    """One row per comment whose time falls in `period`, with a 0/1 column per level.

    No score filter applies; a NULL or unlisted level gives 0 in every indicator.
    """
    return comments.where(period.contains_timestamp("comment_create_tm")).select(
        "user_id", "comment_create_tm", *indicators("score_level", levels, "score_level")
    )
