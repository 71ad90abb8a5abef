"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import pytest

from tillsight.__main__ import available_jobs, main, parse_params


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"sales_report", "export_report", "sales_summary_stream"} <= set(jobs)


def test_parameters():
    assert parse_params(["as_of=2024-07-01 00:00:00", "store_ids=1,2"]) == {
        "as_of": "2024-07-01 00:00:00",
        "store_ids": (1, 2),
    }
    with pytest.raises(ValueError):
        parse_params(["as_of"])


def test_runs_a_job(spark, data_dir, scratch):
    out = f"{scratch}/report"
    assert main(["sales_summary", f"{data_dir}/sf0.001", out, "store_ids=1,2"]) == 0
    stored = spark.read.parquet(out)
    assert stored.count() > 0
    assert {r["store_id"] for r in stored.select("store_id").distinct().collect()} <= {1, 2}
