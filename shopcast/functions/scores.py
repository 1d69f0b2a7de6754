"""Scoring formulas for ranked purchase forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_weight(rank: Column | str) -> Column:
    """Weight of list position i: 1 / (1 + ln i), so position 1 weighs 1."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    return F.lit(1.0) / (F.lit(1.0) + F.log(rank.cast("double")))


def date_error_score(day_error: Column | str) -> Column:
    """Score a day error d as 10 / (10 + d^2), computed in doubles."""
    d = F.col(day_error) if isinstance(day_error, str) else day_error
    d = d.cast("double")
    return F.lit(10.0) / (F.lit(10.0) + d * d)


# Blend of the two list scores: 0.4 for the rank-weighted hit score, 0.6 for date accuracy.
USER_SCORE_WEIGHT = 0.4
DATE_SCORE_WEIGHT = 0.6


def blended_score(user_score: Column | str, date_score: Column | str) -> Column:
    user_score = F.col(user_score) if isinstance(user_score, str) else user_score
    date_score = F.col(date_score) if isinstance(date_score, str) else date_score
    return F.lit(USER_SCORE_WEIGHT) * user_score + F.lit(DATE_SCORE_WEIGHT) * date_score
