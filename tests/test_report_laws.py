"""Laws the report keeps on real-shaped data: unique keys, subtotals that add
up, averages that filters never change, and lines either reported or
explained."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillsight import jobs
from tillsight.operators import browse
from tillsight.operators.fact import dropped_lines, sales_fact
from tillsight.operators.lines import current_lines
from tillsight.operators.summary import trailing_averages
from tillsight.params import ReportParams
from tillsight.plans.history import trailing_history_daily
from tillsight.plans.report import build_report, report_output
from tillsight.sources.tables import load_tables

KEY = ["seller_id", "store_id", "template_id"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_dir, request):
    return load_tables(spark, f"{data_dir}/{request.param}")


@pytest.fixture(scope="module")
def report(tables):
    return build_report(tables, ReportParams.of("2025-01-01 00:00:00")).cache()


def test_keys_are_unique(report):
    assert report.count() == report.select(*KEY).distinct().count()


@pytest.mark.parametrize("by", ["store_id", "seller_id", "template_id", "category_id"])
def test_subtotals_add_up(report, by):
    totals = browse.report_totals(report).first()
    groups = browse.group_report(report, by).agg(
        *[F.sum(c).alias(c) for c in ("report_rows", "gross_sales", "units", "discounts", "net_sales")]
    ).first()
    for c in ("report_rows", "gross_sales", "units", "discounts", "net_sales"):
        assert groups[c] == pytest.approx(totals[c], rel=1e-9, abs=1e-6)


def test_drilldown_levels_add_up(report):
    rows = browse.drilldown(report).collect()
    grand = [r for r in rows if r["level"] == 3]
    stores = [r for r in rows if r["level"] == 1]
    assert len(grand) == 1
    assert sum(r["report_rows"] for r in stores) == grand[0]["report_rows"]
    assert sum(r["gross_sales"] for r in stores) == pytest.approx(grand[0]["gross_sales"])


def test_filters_never_change_averages(tables, report):
    base = {tuple(r[k] for k in KEY): (r["avg_daily_sales"], r["avg_daily_units"]) for r in report_output(report).collect()}
    filtered = build_report(tables, ReportParams.of("2025-01-01 00:00:00", date_begin="2024-12-20", seller_ids=[2, 3, 5, 8, 13]))
    for r in report_output(filtered).collect():
        assert (r["avg_daily_sales"], r["avg_daily_units"]) == base[tuple(r[k] for k in KEY)]


def test_seller_averages_add_up_to_store_averages(tables, report):
    own = build_report(tables, ReportParams.of("2025-01-01 00:00:00"), trailing="seller")
    per_store = own.groupBy("store_id", "template_id").agg(F.sum("trail_gross").alias("s"))
    shared = report.select("store_id", "template_id", "trail_gross").distinct()
    for r in per_store.join(shared, ["store_id", "template_id"]).collect():
        if r["trail_gross"] is not None:
            assert r["s"] == r["trail_gross"]


def test_lines_are_reported_or_explained(tables):
    fact_ids = {r[0] for r in sales_fact(tables).select("line_id").collect()}
    dropped_ids = {r[0] for r in dropped_lines(tables).select("line_id").collect()}
    current_ids = {r[0] for r in current_lines(tables.order_lines).select("id").collect()}
    assert fact_ids.isdisjoint(dropped_ids)
    assert fact_ids | dropped_ids == current_ids


def test_daily_history_equals_trailing_as_of_that_day(tables):
    fact = sales_fact(tables)
    history = trailing_history_daily(fact, "2024-11-01", "2024-12-31")
    for day in ("2024-11-01", "2024-12-15", "2024-12-31"):
        got = {(r[0], r[1]): (r[2], r[3]) for r in history.where(F.col("as_of_date") == day).drop("as_of_date").collect()}
        want = {
            (r[0], r[1]): (r[2], r[3])
            for r in trailing_averages(fact, ReportParams.of(f"{day} 23:59:59")).collect()
        }
        assert got.keys() == want.keys()
        for key in want:
            assert got[key] == pytest.approx(want[key]) if want[key][0] is not None else got[key] == want[key]


def test_month_report_equals_report_of_that_month(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    month = jobs.report_by_month(spark, location).where(F.col("month") == "2024-02-01").drop("month")
    direct = jobs.trailing_with_filters(
        spark, location, as_of="2024-02-29 23:59:59", date_begin="2024-02-01 00:00:00", seller_ids=()
    )
    assert sorted(month.collect()) == sorted(direct.collect())


def test_only_plain_digits_are_an_id(tables, report):
    for term in ("²", "５", "٣"):
        names = {r.product_name for r in browse.search_report(report, tables, products=[term]).collect()}
        assert all(term in name for name in names)


def test_search_ignores_case(spark, tables, report):
    lower = browse.search_report(report, tables, ["central", "5"], ["café", "té"])
    upper = browse.search_report(report, tables, ["CENTRAL", "5"], ["CAFÉ", "TÉ"])
    assert lower.count() > 0
    assert sorted(lower.collect()) == sorted(upper.collect())


def test_totals_of_an_empty_report(tables):
    empty = build_report(tables, ReportParams.of("2025-01-01 00:00:00", store_ids=[-1]))
    row = browse.report_totals(empty).first()
    assert row["report_rows"] == 0
    assert row["gross_sales"] == 0.0
    assert browse.group_report(empty, "store_id").count() == 0
