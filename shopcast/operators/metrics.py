"""Scores of ranked purchase forecasts against what was really bought.

Forecast rows are joined to the truth (at most one row per user) on user_id and then
aggregated per list, so every score is one distributed join and one aggregate. Adaptive
execution splits a skewed user partition if one user appears in many lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.scores import blended_score, date_error_score, rank_weight
from shopcast.operators.joins import attach_truth
from shopcast.operators.ranking import numbered


def _scored_rows(forecasts: DataFrame, truth: DataFrame, match: str = "member") -> DataFrame:
    """Forecast rows with true_date (NULL for non-buyers), weight, hit and day score.

    match='member': a row hits when its user is in the truth. match='position': the truth is
    itself ranked (a `rank` column) and a row hits when the truth names the same user at the
    same rank.
    """
    if match == "member":
        joined = attach_truth(forecasts, truth.select("user_id", "true_date"))
    elif match == "position":
        joined = forecasts.join(truth.select("rank", "user_id", "true_date"), ["rank", "user_id"], "left")
    else:
        raise ValueError(f"match must be 'member' or 'position', not {match!r}")
    hit = F.col("true_date").isNotNull()
    matched = hit & F.col("pred_date").isNotNull()
    return joined.select(
        "*",
        rank_weight("rank").alias("w"),
        hit.cast("int").alias("hit"),
        matched.alias("matched"),
        F.when(matched, date_error_score(F.datediff("pred_date", "true_date"))).alias("day_score"),
    )


def _list_scores(forecasts: DataFrame, truth: DataFrame, list_key: str, match: str = "member") -> DataFrame:
    return (
        _scored_rows(forecasts, truth, match)
        .groupBy(list_key)
        .agg(
            F.try_divide(F.sum(F.col("w") * F.col("hit")), F.sum("w")).alias("user_score"),
            F.sum("hit").cast("bigint").alias("hits"),
            F.avg("day_score").alias("date_score"),
            F.count(F.when(F.col("matched"), F.lit(1))).alias("matched"),
        )
    )


def user_rank_score(
    forecasts: DataFrame, truth: DataFrame, list_key: str = "submission_id", match: str = "member"
) -> DataFrame:
    """Per list: sum of w*hit over sum of w with w = 1 / (1 + ln rank), and the hit count.

    By default a hit is a row naming a user who really bought; repeated users count at each
    row. match='position' counts a hit only where a ranked truth has the same user at the
    same rank.
    """
    return _list_scores(forecasts, truth, list_key, match).select(list_key, "user_score", "hits")


def user_rank_score_by_position(forecasts: DataFrame, truth: DataFrame, list_key: str = "submission_id") -> DataFrame:
    """Per list the rank-weighted share of rows that name a buyer at its true rank, and their number.

    Buyers are ranked by their first day. Those of one day share all the ranks that they fill
    together, which are counted per day and not per buyer. Rows with a rank below 1 are ignored.
    """
    days = truth.groupBy("true_date").agg(F.count("*").alias("_buyers"))
    last = F.sum("_buyers").over(Window.orderBy("true_date"))  # one row for each day of the month
    ranks = days.select("true_date", (last - F.col("_buyers") + 1).alias("_first"), last.alias("_last"))
    placed = forecasts.where(F.col("rank") >= 1).join(truth.join(ranks, "true_date"), "user_id", "left")
    hit = F.coalesce(F.col("rank").between(F.col("_first"), F.col("_last")), F.lit(False)).cast("int")
    weight = rank_weight("rank")
    return placed.groupBy(list_key).agg((F.sum(weight * hit) / F.sum(weight)).alias("user_score"), F.sum(hit).alias("hits"))


def buyers_by_tenth(scored: DataFrame, truth: DataFrame) -> DataFrame:
    """How many buyers each tenth of a ranking by `prob` holds, ties in the order of user_id.

    Columns: tenth, users, buyers, mean_prob, and captured, the share of all buyers that this and
    the earlier tenths hold.
    """
    ranked = numbered(scored.select("user_id", "prob"), [F.col("prob").desc(), F.col("user_id").asc()])
    n = max(1, ranked.count())
    tenths = (
        ranked.join(truth.select("user_id", F.lit(1).alias("_bought")), "user_id", "left")
        .groupBy(F.expr(f"CAST((10L * rank + {n - 1}) DIV {n} AS INT)").alias("tenth"))
        .agg(F.count("*").alias("users"), F.count("_bought").alias("buyers"), F.avg("prob").alias("mean_prob"))
    )
    so_far = F.sum("buyers").over(Window.orderBy("tenth"))  # ten rows at most
    return tenths.withColumn("captured", F.try_divide(so_far, F.sum("buyers").over(Window.partitionBy())))


def date_accuracy_score(forecasts: DataFrame, truth: DataFrame, list_key: str = "submission_id") -> DataFrame:
    """Per list: mean of 10 / (10 + d^2) over rows naming a buyer with a predicted date,
    d being predicted minus true day; NULL when no row matches."""
    return _list_scores(forecasts, truth, list_key).select(list_key, "date_score", "matched")


def forecast_evaluation(forecasts: DataFrame, truth: DataFrame, list_key: str = "submission_id") -> DataFrame:
    """Per list: user_score, date_score and score = 0.4 * user_score + 0.6 * date_score."""
    return _list_scores(forecasts, truth, list_key).select(
        list_key, "user_score", "date_score", blended_score("user_score", "date_score").alias("score")
    )


def forecast_date_errors(forecasts: DataFrame, truth: DataFrame) -> DataFrame:
    """Each forecast row naming a buyer with a predicted date, with its signed day error and
    day score."""
    day_error = F.datediff("pred_date", "true_date")
    return (
        forecasts.where(F.col("pred_date").isNotNull())
        .join(truth.select("user_id", "true_date"), "user_id", "inner")
        .select(
            "submission_id",
            "rank",
            "user_id",
            "pred_date",
            "true_date",
            day_error.cast("int").alias("day_error"),
            date_error_score(day_error).alias("score"),
        )
    )
