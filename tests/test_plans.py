"""The physical plans have the shape wanted at scale: one scan of the order
lines, filters in the Parquet scan, no Cartesian product, no Python
evaluation in the batch jobs, partial aggregation before every shuffle."""

from __future__ import annotations

from datetime import date

import pytest

from tillsight import jobs
from tillsight.sources import ingest, snapshots
from tillsight.sources.tables import load_tables


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "job",
    [
        "sales_report",
        "seller_velocity_report",
        "report_by_month",
        "trailing_history_daily",
        "drilldown",
        "late_line_arrivals",
        "store_daily_sales",
    ],
)
def test_batch_plan_shape(spark, location, job):
    plan = plan_text(getattr(jobs, job)(spark, location))
    assert plan.count("order_lines.parquet") == 1, "the order lines are scanned once"
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "partial_max_by" in plan, "line versions are pre-aggregated before their shuffle"


@pytest.mark.parametrize("job", ["trailing_averages", "sales_report_filtered", "summary_date_range", "reorder_candidates"])
def test_short_periods_prune_lines_before_the_shuffle(spark, location, job):
    plan = plan_text(getattr(jobs, job)(spark, location))
    scans = [line for line in plan.splitlines() if "order_lines.parquet" in line]
    assert len(scans) == 2
    assert sum("ReadSchema: struct<id:bigint,order_id:bigint>" in line for line in scans) == 1, "ids alone choose the lines"
    # Plans are printed from the result down to the scans.
    reduced = plan[plan.index("partial_max_by") :]
    assert "BroadcastHashJoin" in reduced[: reduced.index("order_lines.parquet")]


def test_daily_history_spreads_in_place(spark, location):
    plan = plan_text(jobs.trailing_history_daily(spark, location))
    assert "Exchange" not in plan[: plan.index("Generate explode")], "spread rows are not shuffled"


def test_daily_history_spreads_finished_rows(spark, location):
    plan = plan_text(jobs.trailing_history_daily(spark, location))
    assert "Aggregate" not in plan[: plan.index("Generate explode")], "spread rows are not grouped again"


def test_snapshots_spread_finished_rows(spark, location):
    rows = snapshots.snapshot_report(load_tables(spark, location), [date(2024, 1, 31), date(2024, 2, 29)])
    plan = plan_text(rows)
    after = plan[: plan.index("Generate explode")]
    assert not any(step in after for step in ("Exchange", "Sort", "Window", "Join")), "spread rows are only written"


def test_merged_lines_are_shuffled_once(spark, location):
    plan = plan_text(ingest.latest_by_file(load_tables(spark, location).order_lines, 1000))
    assert plan.count("Exchange") == 1


def test_date_filters_reach_the_scan(spark, location):
    plan = plan_text(jobs.sales_report_filtered(spark, location))
    scans = [line for line in plan.splitlines() if "sales_orders.parquet" in line]
    for scan in scans:
        assert "GreaterThanOrEqual(date_order" in scan and "LessThanOrEqual(date_order" in scan
    schemas = {scan[scan.index("ReadSchema: ") :].split()[1] for scan in scans}
    assert schemas == {
        "struct<id:bigint,date_order:timestamp_ntz>",
        "struct<id:bigint,date_order:timestamp_ntz,session_id:bigint,user_id:bigint>",
    }


def test_columns_are_pruned(spark, location):
    plan = plan_text(jobs.sales_summary(spark, location))
    lines = next(line for line in plan.splitlines() if "order_lines.parquet" in line)
    assert "create_date" not in lines
