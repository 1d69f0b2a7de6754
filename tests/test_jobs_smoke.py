"""Jobs without a SQL statement run on the odd tables and return their documented columns."""

from __future__ import annotations

import pytest

from shopcast.jobs import models, reports, storage

EXPECTED = {
    (reports.approx_heavy_hitter_users_job, ("user_id", "est_rows")),
    (reports.approx_active_users_per_day_job, ("a_date", "est_users")),
    (reports.approx_order_quantity_quantiles_job, ("p", "value")),
    (reports.approx_distinct_skus_per_area_job, ("o_area", "est_skus")),
    (models.logistic_classifier_job, ("term", "coefficient")),
    (models.ridge_regression_job, ("term", "coefficient")),
    (models.lasso_regression_job, ("term", "coefficient")),
}


@pytest.mark.parametrize("job, columns", sorted(EXPECTED, key=lambda e: e[0].__name__), ids=lambda v: getattr(v, "__name__", ""))
def test_job_runs(spark, odd_dir, job, columns):
    df = job(spark, odd_dir)
    assert tuple(df.columns) == columns
    assert df.count() > 0


def test_merge_has_one_row_per_profile(spark, odd_dir):
    merged = storage.profile_feature_merge_job(spark, odd_dir)
    profiles = spark.read.parquet(f"{odd_dir}/user_basic_info.parquet").count()
    assert merged.count() == profiles
    assert merged.select("user_id").distinct().count() == profiles
