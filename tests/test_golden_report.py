"""The report on the hand-checked fixture: every edge case with its expected value."""

from __future__ import annotations

import pytest

from tests.conftest import build_tables
from tests.golden import AS_OF, fixture_rows
from tillsight.operators import browse
from tillsight.params import ReportParams
from tillsight.plans.report import build_report, report_output

KEY = ("seller_id", "store_id", "template_id")


@pytest.fixture(scope="module")
def tables(spark):
    return build_tables(spark, fixture_rows())


def rows(report):
    return {tuple(r[k] for k in KEY): r.asDict() for r in report_output(report).collect()}


def approx(v):
    return None if v is None else pytest.approx(v)


def test_default_report(tables):
    got = rows(build_report(tables, ReportParams.of(AS_OF)))
    expected = {
        (7, 1, 100): (44, 4, 2, 42, 56 / 30, 6 / 30, 24, 16),
        (7, 2, 200): (20, 5, 20, 0, None, None, 25, -5),
        (8, 1, 100): (36, 4, 18, 18, 56 / 30, 6 / 30, 24, 16),
        (8, 2, 100): (15, 1.5, None, None, 15 / 30, 1.5 / 30, 9, 6),
    }
    assert set(got) == set(expected)
    names = ["gross_sales", "units", "discounts", "net_sales", "avg_daily_sales", "avg_daily_units", "total_cost", "list_margin"]
    for key, values in expected.items():
        for name, value in zip(names, values):
            assert got[key][name] == approx(value), (key, name)
    assert got[(7, 2, 200)]["barcode"] == "7702001"
    assert got[(7, 1, 100)]["barcode"] is None
    assert got[(7, 1, 100)]["on_hand"] == 40 and got[(7, 2, 200)]["on_hand"] is None
    assert got[(7, 1, 100)]["category_id"] == 1


def test_footer_totals(tables):
    totals = browse.report_totals(build_report(tables, ReportParams.of(AS_OF))).first().asDict()
    assert totals["report_rows"] == 4
    for name, value in {
        "gross_sales": 115,
        "units": 14.5,
        "discounts": 40,
        "net_sales": 60,
        "total_cost": 82,
        "list_margin": 33,
        "unit_cost": 23,
        "on_hand": 120,
        "mean_daily_sales": 127 / 120,
        "mean_daily_units": 0.1125,
    }.items():
        assert totals[name] == pytest.approx(value), name


def test_seller_averages(tables):
    got = rows(build_report(tables, ReportParams.of(AS_OF), trailing="seller"))
    assert got[(7, 1, 100)]["avg_daily_sales"] == pytest.approx(20 / 30)
    assert got[(7, 1, 100)]["avg_daily_units"] == pytest.approx(2 / 30)
    assert got[(8, 1, 100)]["avg_daily_sales"] == pytest.approx(36 / 30)
    assert got[(8, 2, 100)]["avg_daily_sales"] == pytest.approx(15 / 30)
    assert got[(7, 2, 200)]["avg_daily_sales"] is None


def test_seller_filter_keeps_averages(tables):
    got = rows(build_report(tables, ReportParams.of(AS_OF, seller_ids=[8])))
    assert set(got) == {(8, 1, 100), (8, 2, 100)}
    assert got[(8, 1, 100)]["avg_daily_sales"] == pytest.approx(56 / 30)


def test_start_date_keeps_averages(tables):
    got = rows(build_report(tables, ReportParams.of(AS_OF, date_begin="2024-03-26 00:00:00")))
    assert set(got) == {(8, 1, 100)}
    assert got[(8, 1, 100)]["avg_daily_sales"] == pytest.approx(56 / 30)


def test_end_long_before_now_empties_window(tables):
    got = rows(build_report(tables, ReportParams.of(AS_OF, date_end="2024-02-01 00:00:00")))
    assert set(got) == {(7, 2, 200)}
    assert got[(7, 2, 200)]["avg_daily_sales"] is None


def test_end_after_now_lengthens_window(tables):
    got = rows(build_report(tables, ReportParams.of(AS_OF, date_end="2024-04-30 00:00:00")))
    assert got[(8, 1, 100)]["gross_sales"] == pytest.approx(1036)
    for key in ((7, 1, 100), (8, 1, 100)):
        assert got[key]["avg_daily_sales"] == pytest.approx(1056 / 30)
        assert got[key]["avg_daily_units"] == pytest.approx(106 / 30)


def test_store_filter(tables):
    got = rows(build_report(tables, ReportParams.of(AS_OF, store_ids=[1])))
    assert set(got) == {(7, 1, 100), (8, 1, 100)}
    assert got[(7, 1, 100)]["avg_daily_sales"] == pytest.approx(56 / 30)


def test_legacy_store_filter_picks_session_ids(tables):
    got = rows(build_report(tables, ReportParams.of(AS_OF, store_ids=[1]), store_filter="legacy"))
    assert set(got) == {(7, 2, 200), (8, 2, 100)}


@pytest.mark.parametrize("store_filter", ["store_id", "legacy"])
def test_store_without_sessions(tables, store_filter):
    report = build_report(tables, ReportParams.of(AS_OF, store_ids=[3]), store_filter=store_filter)
    assert report.count() == 0


def test_history_rows_change_nothing(spark, tables):
    plain = build_tables(spark, fixture_rows(with_history=False))
    with_history = rows(build_report(tables, ReportParams.of(AS_OF)))
    without = rows(build_report(plain, ReportParams.of(AS_OF)))
    assert with_history == without


def test_left_join_trailing_form_agrees(tables):
    from tillsight.operators.fact import sales_fact
    from tillsight.operators.summary import report_measures, with_trailing

    p = ReportParams.of(AS_OF, seller_ids=[7])
    fact = sales_fact(tables)
    joined = with_trailing(report_measures(fact, p, trailing=None), fact, p)
    one_scan = build_report(tables, p)
    got = {tuple(r[k] for k in KEY): r["avg_daily_sales"] for r in joined.collect()}
    want = {tuple(r[k] for k in KEY): r["avg_daily_sales"] for r in one_scan.collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == approx(want[key])


def test_reorder_lookup(tables):
    from tillsight.operators.enrich import with_reorder
    from tillsight.operators.summary import report_measures
    from tillsight.operators.fact import sales_fact

    rows = with_reorder(report_measures(sales_fact(tables), ReportParams.of(AS_OF), trailing=None), tables.product_stock)
    got = {tuple(r[k] for k in KEY): (r["reorder_rules"], r["reorder_min"], r["reorder_max"]) for r in rows.collect()}
    assert got[(7, 1, 100)] == (1, 10, 60)
    assert got[(7, 2, 200)] == (None, None, None)
