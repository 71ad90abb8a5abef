"""Operational reports and lookups on the hand-checked fixture, with values worked out
by hand from its eight orders."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.conftest import build_tables
from tests.golden import AS_OF, fixture_rows
from tillsight.operators import enrich
from tillsight.operators.fact import sales_fact
from tillsight.operators.filters import sessions_of_stores
from tillsight.params import ReportParams
from tillsight.plans import audits
from tillsight.plans import report as plans

P = ReportParams.of(AS_OF)
FRIDAY, SUNDAY, MONDAY = date(2024, 3, 1), date(2024, 3, 31), date(2024, 3, 25)
JANUARY, TENTH = date(2024, 1, 15), date(2024, 3, 10)


@pytest.fixture(scope="module")
def tables(spark):
    rows = fixture_rows()
    rows["product_stock"][0]["on_hand"] = D("10")
    rows["templates"][1]["barcode"] = " 7702001"
    january = next(line for line in rows["order_lines"] if line["id"] == 5)
    january["create_date"] = datetime(2024, 1, 17, 9)
    return build_tables(spark, rows)


@pytest.fixture(scope="module")
def fact(tables):
    return sales_fact(tables).cache()


def check(result, keys: str, values: str, expected: dict) -> None:
    """``expected`` maps the values of ``keys`` to those of ``values`` in every row."""
    pick = lambda row, names: tuple(row[n] for n in names.split())
    found = {pick(r, keys): pick(r, values) for r in result.collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert [None if v is None else float(v) for v in found[key]] == pytest.approx(list(row)), key


def test_daily_sales_and_baskets(fact):
    check(audits.store_daily_sales(fact), "store_id sale_date", "lines gross_sales units discounts net_sales", {
        (1, FRIDAY): (2, 54, 5, 3, 51),
        (1, SUNDAY): (2, 1036, 104, 18, 1018),
        (1, MONDAY): (1, -10, -1, -1, -9),
        (2, JANUARY): (1, 20, 5, 20, 0),
        (2, TENTH): (1, 15, 1.5, None, None),
    })
    check(audits.basket_stats_by_store(fact), "store_id sale_date", "tickets lines lines_per_ticket avg_ticket", {
        (1, FRIDAY): (2, 2, 1, 27),
        (1, SUNDAY): (2, 2, 1, 518),
        (1, MONDAY): (1, 1, 1, -10),
        (2, JANUARY): (1, 1, 1, 20),
        (2, TENTH): (1, 1, 1, 15),
    })


def test_sales_by_weekday_and_hour(fact):
    check(audits.hourly_sales_profile(fact), "store_id weekday hour", "tickets lines units gross_sales", {
        (1, 5, 11): (1, 1, 2, 24),
        (1, 5, 12): (1, 1, 3, 30),
        (1, 7, 12): (2, 2, 104, 1036),
        (1, 1, 10): (1, 1, -1, -10),
        (2, 1, 9): (1, 1, 5, 20),
        (2, 7, 10): (1, 1, 1.5, 15),
    })


def test_sellers(fact):
    check(audits.refunds_by_store_seller(fact), "store_id seller_id", "refund_lines refund_units refund_gross", {(1, 7): (1, 1, 10)})
    check(audits.discount_by_seller(fact, P), "seller_id", "gross_sales discounts discount_rate discounted_lines", {
        (7,): (64, 22, 22 / 64, 3),
        (8,): (51, 18, 18 / 51, 1),
    })
    march = date(2024, 3, 1)
    check(audits.seller_ranking_by_store(fact, P), "store_id month seller_id", "net_sales rank share", {
        (1, march, 7): (42, 1, 0.7),
        (1, march, 8): (18, 2, 0.3),
        (2, date(2024, 1, 1), 7): (0, 1, None),
        (2, march, 8): (None, 1, None),
    })


def test_till_sessions(tables):
    check(audits.session_close_report(tables), "session_id store_id cashier_id", "tickets lines units gross_sales discounts net_sales", {
        (2, 1, 7): (3, 3, 102, 1020, 2, 1018),
        (10, 1, 7): (2, 2, 6, 60, 18, 42),
        (11, 2, 8): (2, 2, 6.5, 35, 20, 15),
    })
    assert {r[0] for r in sessions_of_stores(tables.sessions, [1]).collect()} == {2, 10}


def test_late_and_changed_lines(tables):
    check(audits.late_line_arrivals(tables), "store_id sale_date", "lines late_lines max_delay_seconds", {
        (1, FRIDAY): (2, 0, 0),
        (1, SUNDAY): (2, 0, 0),
        (1, MONDAY): (1, 0, 0),
        (2, JANUARY): (1, 1, 2 * 24 * 3600),
        (2, TENTH): (1, 0, 0),
    })
    check(audits.order_line_versions(tables.order_lines), "id", "versions raw_rows qty_changed discount_changed", {(1,): (2, 2, 1, 0)})


def test_stock(tables):
    check(plans.reorder_candidates(tables, P), "template_id", "on_hand reorder_min trailing_units avg_daily_units", {(100,): (10, 10, 7.5, 0.25)})
    check(plans.stock_cover_days(tables, P), "template_id", "avg_daily_units cover_days below_minimum", {(100,): (0.25, 40, 1)})


def test_products(tables):
    check(plans.below_cost_sales(plans.build_report(tables, P)), "seller_id store_id template_id", "units list_price unit_cost list_margin", {
        (7, 2, 200): (5, 4, 5, -5),
    })
    assert dict(map(tuple, enrich.variant_barcodes(tables).collect())) == {100: "", 200: "7702001", 300: ""}
    mismatch = audits.template_barcode_mismatches(tables).collect()
    assert [(r["template_id"], r["template_barcode"], r["variant_barcode"]) for r in mismatch] == [(200, " 7702001", "7702001")]
    names = {tuple(r)[:3]: tuple(r)[3:] for r in plans.report_names(tables, P).collect()}
    assert {"North", "Seller A", "Coffee", "Drinks"} <= set(names[7, 1, 100])
    assert {"South", "Seller B", "Coffee", "Drinks"} <= set(names[8, 2, 100])


def test_integrity(tables):
    failing = {tuple(r)[:3]: r["failing_rows"] for r in audits.source_integrity_checks(tables).collect() if r["failing_rows"]}
    # Line 1 has two versions and line 2 an exact repeat; order 6 has no seller; both categories are roots.
    assert failing == {
        ("duplicate_key", "order_lines", "id"): 4,
        ("null_reference", "sales_orders", "user_id"): 1,
        ("null_reference", "categories", "parent_id"): 2,
    }
