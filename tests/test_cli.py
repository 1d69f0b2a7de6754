"""The command-line runner finds every job."""

from __future__ import annotations

from shopcast.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    jobs = available_jobs()
    assert {"training_snapshot", "purchase_forecast", "forecast_evaluation", "feature_table_reuse"} <= set(jobs)
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "training_snapshot\t" in out


def test_runs_a_job(spark, small_dir, tmp_path):
    out = tmp_path / "labels"
    assert main(["run", "purchase_label", small_dir, str(out)]) == 0
    assert spark.read.parquet(str(out)).columns == ["user_id", "earliest_date", "bought"]
