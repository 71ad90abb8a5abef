"""Prices over time, restated months, forecasts and baskets on rows whose results are
worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.conftest import build_tables
from tillsight import jobs
from tillsight.operators.fact import sales_fact
from tillsight.params import ReportParams
from tillsight.plans.baskets import products_bought_together
from tillsight.plans.forecast import demand_forecast
from tillsight.plans.margins import margin_at_sale_prices
from tillsight.plans.restatements import closed_month_changes
from tillsight.sources.prices import read_stored_prices, update_price_history
from tillsight.sources.schemas import PRICE_HISTORY_SCHEMA

NOW = datetime(2025, 1, 1)


def shop(spark, orders: dict[int, datetime], lines: list[dict], templates=(1, 2, 3)):
    """One store and seller; ``lines`` name their template as the product."""
    return build_tables(spark, {
        "stores": [{"id": 1}],
        "categories": [{"id": 1, "name": "all"}],
        "partners": [{"id": 1}],
        "users": [{"id": 1, "partner_id": 1}],
        "sessions": [{"id": 1, "config_id": 1}],
        "templates": [{"id": i, "categ_id": 1} for i in templates],
        "variants": [{"id": i, "product_tmpl_id": i} for i in templates],
        "sales_orders": [{"id": i, "date_order": d, "session_id": 1, "user_id": 1} for i, d in orders.items()],
        "order_lines": [
            {"id": n, "write_date": datetime(2023, 1, 1), "price_unit": Decimal(1), "discount": Decimal(0)}
            | line | {"qty": None if line.get("qty", 1) is None else Decimal(line.get("qty", 1))}
            for n, line in enumerate(lines)
        ],
    })


def history(spark, *rows):
    """Periods as (id, template, list price, cost, from, to)."""
    dec = lambda v: None if v is None else Decimal(v)
    return spark.createDataFrame([(i, t, dec(p), dec(c), a, b) for i, t, p, c, a, b in rows], PRICE_HISTORY_SCHEMA)


def test_sales_take_the_price_of_their_time(spark):
    day = lambda d: datetime(2024, 3, d)
    t = shop(spark, {1: day(1), 2: day(10), 3: day(20)}, [
        {"order_id": 1, "product_id": 1, "qty": 2},  # before any price
        {"order_id": 2, "product_id": 1, "qty": 3},  # on the first instant of two periods
        {"order_id": 3, "product_id": 1, "qty": 5},  # on the instant the later ones end
        {"order_id": 3, "product_id": 2, "qty": 1},  # a price row without a cost
    ])
    prices = history(
        spark,
        (1, 1, 10, 4, day(2), None),
        (2, 1, 20, 5, day(10), day(20)),
        (3, 1, 30, 6, day(10), day(20)),
        (4, 1, 99, 9, day(12), day(12)),
        (5, 2, 7, None, datetime(1999, 1, 1), None),
    )
    rows = margin_at_sale_prices(sales_fact(t), prices, t.sales_orders, ReportParams.of(NOW)).collect()
    found = {r["template_id"]: tuple(r)[3:] for r in rows}
    assert found == {1: (10.0, 3 * 6 + 5 * 4, 3 * 24 + 5 * 6, 1), 2: (1.0, None, None, 0)}


def test_margins_without_prices_or_sales(spark):
    t = shop(spark, {1: NOW}, [{"order_id": 1, "product_id": 1}])
    assert margin_at_sale_prices(sales_fact(t), history(spark), t.sales_orders, ReportParams.of(NOW)).collect()[0][3:] == (1.0, None, None, 1)
    t = shop(spark, {}, [])
    assert margin_at_sale_prices(sales_fact(t), history(spark), t.sales_orders, ReportParams.of(NOW)).count() == 0


def test_price_history_follows_the_templates(spark, scratch):
    old, later = datetime(2024, 1, 1), datetime(2025, 6, 1)
    templates = build_tables(spark, {"templates": [
        {"id": 1, "list_price": Decimal(2), "standard_price": None},  # as recorded
        {"id": 2, "list_price": Decimal(9), "standard_price": Decimal(1)},  # changed; two open periods
        {"id": 3, "list_price": None, "standard_price": None},  # never recorded
    ]}).templates
    given = history(spark, (5, 1, 2, None, old, None), (6, 2, 3, 1, old, None), (7, 2, 9, 1, datetime(2023, 1, 1), later),
                    (8, 2, 9, 1, later, None), (9, 44, 1, 1, old, None))
    update_price_history(given, templates, NOW, f"{scratch}/prices")
    stored = read_stored_prices(spark, f"{scratch}/prices").collect()
    assert len({r["id"] for r in stored}) == len(stored) == 7
    assert {(r["template_id"], r["valid_from"], r["valid_to"]) for r in stored} == {
        (1, old, None), (2, old, NOW), (2, datetime(2023, 1, 1), NOW), (2, later, None), (44, old, None),
        (2, NOW, None), (3, NOW, None),
    }
    update_price_history(given, templates, NOW, f"{scratch}/prices")
    assert sorted(read_stored_prices(spark, f"{scratch}/prices").collect(), key=str) == sorted(stored, key=str)


def test_changes_after_a_month_was_closed(spark):
    january, february, close = datetime(2024, 1, 31, 23), datetime(2024, 2, 1), datetime(2024, 2, 1)
    before = close - timedelta(seconds=1)
    line = lambda i, written, order=1, product=1, qty=1: {
        "id": i, "write_date": written, "order_id": order, "product_id": product, "qty": qty}
    t = shop(spark, {1: january, 2: february}, [
        line(1, before), line(1, before),  # repeated, never changed
        line(2, before), line(2, close, qty=4),  # corrected at the close
        line(3, close, qty=None),  # late
        line(4, before, product=2), line(4, close, product=3),  # moved to another product
        line(5, before, qty=7), line(5, close, order=2, qty=7),  # moved to February
        line(6, before - timedelta(days=1), product=2, qty=9), line(6, before, product=2, qty=2),  # corrected in time
    ])
    rows = {(r["month"].month, r["template_id"]): tuple(r)[4:11] for r in closed_month_changes(t, "2024-01", "2024-02").collect()}
    assert rows == {
        (1, 1): (1, 1, 1, 9.0, 5.0, 9.0, 5.0),
        (1, 2): (0, 1, 0, 3.0, 2.0, 3.0, 2.0),
        (1, 3): (1, 0, 0, 0.0, 1.0, 0.0, 1.0),
    }


def test_baskets_count_a_product_once_per_ticket(spark):
    lines = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (4, 3)]
    t = shop(spark, dict.fromkeys(range(1, 6), NOW), [
        *({"order_id": o, "product_id": p} for o, p in lines),
        {"order_id": 5, "product_id": 1, "qty": -1}, {"order_id": 5, "product_id": 2, "qty": None},
    ])
    found = lambda one_in: {tuple(r) for r in products_bought_together(sales_fact(t), one_in).collect()}
    assert found(2) == {(1, 2, 2, 3, 2, 2 * 4 / 6)}
    assert found(4) == found(2) | {(1, 3, 1, 3, 2, 4 / 6), (2, 3, 1, 2, 2, 1.0)}
    assert products_bought_together(sales_fact(shop(spark, {}, []))).count() == 0


def test_forecast_ignores_later_sales(spark):
    first = date(2024, 12, 2)
    start = datetime(2024, 12, 2)
    orders = {n: start - timedelta(days=30 * n) for n in range(1, 9)} | {20: start, 21: start + timedelta(days=30)}
    past = [{"order_id": n, "product_id": 1, "qty": 500 if n == 1 else 10} for n in range(1, 9)]
    past += [{"order_id": 2, "product_id": 2, "qty": -3}, {"order_id": 1, "product_id": 3, "qty": None}]
    run = lambda lines: {r[0]: tuple(r)[1:] for r in demand_forecast(sales_fact(shop(spark, orders, lines)), first).collect()}
    alone = run(past)
    assert alone == {1: (10.0, 0.0, 500.0), 2: (0.0, 0.0, 0.0), 3: (0.0, 0.0, 0.0)}
    later = run(past + [{"order_id": 20, "product_id": 1, "qty": 70}, {"order_id": 21, "product_id": 1, "qty": 900}])
    assert later[1] == (10.0, 70.0, 500.0)
    assert run([]) == {}


@pytest.mark.parametrize("scale, allowed", [("sf0.001", 1.5), ("sf0.01", 1.5), ("sf0.1", 1.0)])
def test_forecast_beats_carrying_the_last_month_forward(spark, data_dir, scale, allowed):
    found = jobs.demand_forecast(spark, f"{data_dir}/{scale}").toPandas()
    error = lambda column: (found[column] - found["actual_units"]).abs().median()
    assert error("forecast_units") <= allowed * error("baseline_units")
    assert (found["forecast_units"] >= 0).all()
