"""Reports that stores act on, on rows whose results are worked out by hand, and laws."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_price_and_demand import NOW, history, shop
from tillsight import jobs
from tillsight.operators.fact import sales_fact
from tillsight.params import ReportParams
from tillsight.plans.forecast import demand_forecast, forecast_by_store
from tillsight.plans.period_stats import daily_summaries, period_stats
from tillsight.plans.price_changes import bundle_price_effect, price_change_effect, price_changes
from tillsight.plans.retail import assortment_classes, at_least, replenishment_plan, sales_gaps, unusual_refunds
from tillsight.sources.schemas import TABLE_SCHEMAS

FIRST, END = datetime(2023, 1, 1), datetime(2025, 1, 1)


def test_a_price_changes_only_between_known_values(spark):
    day = lambda d: datetime(2024, 3, d)
    prices = history(
        spark,
        (1, 1, 10, 1, day(1), day(20)),
        (2, 1, 12, 1, day(5), day(9)),  # on top of the first, which comes back
        (3, 1, None, 1, day(11), day(12)),  # without a value the last one goes on
        (4, 1, 15, 1, day(14), day(14)),  # never in force
        (5, 1, 10, 7, day(16), None),  # only the cost changes
        (6, 2, 5, 1, day(2), day(3)),
        (7, 2, 5, 1, day(8), None),  # back after a gap at the same price
        (8, 3, 1, 1, day(4), None), (9, 3, 2, 1, day(4), None),  # of two beginnings the higher id
    )
    assert {tuple(r) for r in price_changes(prices).collect()} == {
        (1, day(5), Decimal(10), Decimal(12)), (1, day(9), Decimal(12), Decimal(10))}
    assert price_changes(history(spark)).count() == 0


def test_units_around_a_price_change(spark):
    change = datetime(2024, 3, 10, 12)
    at = {1: change - timedelta(days=30), 2: change - timedelta(days=30, seconds=1), 3: change - timedelta(seconds=1), 4: change,
          5: change + timedelta(days=30, seconds=-1), 6: change + timedelta(days=30), 7: datetime(2024, 3, 1, 5)}
    lines = [{"order_id": o, "product_id": 1, "qty": 3 * 10**o} for o in at]
    lines += [{"order_id": 3, "product_id": 2, "qty": 60}, {"order_id": 4, "product_id": 3, "qty": -30}, {"order_id": 7, "product_id": 1, "qty": None}]
    t = shop(spark, at, lines)
    begin = datetime(2022, 1, 1)
    prices = history(spark, (1, 1, 5, 1, begin, change), (2, 1, 6, 1, change, None), (3, 2, 1, 1, begin, change + timedelta(days=29)),
                     (4, 2, 2, 1, change + timedelta(days=29), change + timedelta(days=59)), (5, 2, 3, 1, change + timedelta(days=59), None))
    found = {(r.template_id, r.new_price): tuple(r)[4:] for r in price_change_effect(sales_fact(t), prices, FIRST, END).collect()}
    assert found[1, 6] == ((10**1 + 10**3 + 10**7) / 10, (10**4 + 10**5) / 10, 2.0, -1.0, 0)
    assert found[2, 2][-1] == found[2, 3][-1] == 0  # exactly 30 days apart
    narrow = price_change_effect(sales_fact(t), prices, change - timedelta(days=29), change + timedelta(days=30)).collect()
    assert [tuple(r)[4:8:3] for r in narrow if r.template_id == 1] == [(None, -1.0)]
    assert price_change_effect(sales_fact(shop(spark, {}, [])), prices, FIRST, END).select("units_before").distinct().collect() == [(0.0,)]


def test_partners_of_a_product_whose_price_changed(spark):
    change, month = datetime(2024, 3, 10, 12), timedelta(days=30)
    at = {1: change - month, 2: change - timedelta(seconds=1), 3: change, 4: change + month, 5: change - month - timedelta(seconds=1)}
    lines = [{"order_id": o, "product_id": 1} for o in (1, 2, 3)] + [{"order_id": o, "product_id": 2, "qty": 3 * 10**o} for o in at]
    lines += [{"order_id": 3, "product_id": 2, "qty": -30}, {"order_id": 4, "product_id": 3}]
    t, begin = shop(spark, at, lines), datetime(2022, 1, 1)
    prices = history(spark, (1, 1, 5, 1, begin, change), (2, 1, 6, 1, change, None),
                     (3, 2, 1, 1, begin, change - month), (4, 2, 2, 1, change - month, change + month), (5, 2, 3, 1, change + month, None))
    run = lambda first, end, one_in=2: {
        (r.template_id, r.new_price, r.partner_id): tuple(r)[5:] for r in bundle_price_effect(sales_fact(t), prices, first, end, one_in).collect()}
    found = run(FIRST, END)
    assert found[1, 6, 2] == (1.0, (10 + 100) / 10, (1000 - 10) / 10, 1)  # a change 30 days later no longer counts
    assert set(found) == {(1, 6, 2), (2, 2, 1), (2, 3, 1)}
    assert found[2, 3, 1] == (1.0, 1 / 30, 0.0, 1)
    assert set(run(FIRST, END, one_in=5)) == set(found) | {(2, 2, 3), (2, 3, 3)}
    assert run(change, change + month)[1, 6, 2] == (1.0, None, 99.0, 1)
    assert bundle_price_effect(sales_fact(shop(spark, {}, [])), prices, FIRST, END).collect() == []


def two_stores(spark, orders, lines, templates=(1, 2, 3)):
    """``shop`` with a second store and seller, who have the orders from 100 on."""
    t = shop(spark, orders, lines, templates)
    second = lambda column: F.when(F.col("id") >= 100, 2).otherwise(F.col(column)).cast("long").alias(column)
    rows = lambda name, *data: spark.createDataFrame([tuple(d.get(f.name) for f in TABLE_SCHEMAS[name].fields) for d in data], TABLE_SCHEMAS[name])
    return t.__class__(**(vars(t) | {
        "stores": rows("stores", {"id": 1}, {"id": 2}),
        "sessions": rows("sessions", {"id": 1, "config_id": 1}, {"id": 2, "config_id": 2}),
        "users": rows("users", {"id": 1, "partner_id": 1}, {"id": 2, "partner_id": 1}),
        "sales_orders": t.sales_orders.withColumns({c: second(c) for c in ("session_id", "user_id")}),
    }))


def test_forecasts_of_stores_add_up(spark):
    first, start = date(2024, 12, 2), datetime(2024, 12, 2)
    orders = {s + n: start - timedelta(days=30 * n) for n in range(1, 9) for s in (0, 100)} | {99: start}
    lines = [{"order_id": s + n, "product_id": 1, "qty": q} for n in range(1, 9) for s, q in ((0, 6), (100, 3))]
    lines += [{"order_id": 1, "product_id": 2, "qty": -3}, {"order_id": 101, "product_id": 2, "qty": None}, {"order_id": 99, "product_id": 3, "qty": 5}]
    t = two_stores(spark, orders, lines)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in forecast_by_store(sales_fact(t), first).collect()}
    assert found == {(1, 1): (pytest.approx(6), 0, 6), (2, 1): (pytest.approx(3), 0, 3), (1, 2): (0, 0, -3), (2, 2): (0, 0, 0)}
    assert forecast_by_store(sales_fact(shop(spark, {}, [])), first).count() == 0


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 1.1), ("sf0.1", 1.0)])
def test_store_forecasts_beat_the_last_month(spark, data_dir, scale, allowed):
    found = jobs.forecast_by_store(spark, f"{data_dir}/{scale}").toPandas()
    error = lambda c: np.sqrt(((found[c] - found["actual_units"]) ** 2).mean())
    assert error("forecast_units") <= allowed * error("baseline_units") and (found["forecast_units"] >= 0).all()
    whole = jobs.demand_forecast(spark, f"{data_dir}/{scale}").toPandas().set_index("template_id")["forecast_units"]
    assert np.allclose(found.groupby("template_id")["forecast_units"].sum(), whole.sort_index())


def test_orders_are_split_without_a_rest(spark):
    t = two_stores(spark, {1: NOW, 101: NOW, 2: NOW - timedelta(days=31)}, [
        {"order_id": 1, "product_id": 1, "qty": 1}, {"order_id": 101, "product_id": 1, "qty": 1},
        {"order_id": 1, "product_id": 2, "qty": 2}, {"order_id": 101, "product_id": 2, "qty": -1}, {"order_id": 2, "product_id": 3, "qty": 9}])
    row = lambda i, rules, forecast, low, high: {"template_id": i, "reorder_rules": rules, "forecast_qty": forecast, "reorder_min": low, "reorder_max": high}
    plan = lambda *stock: {tuple(r) for r in replenishment_plan(sales_fact(t), spark.createDataFrame(
        [tuple(Decimal(s[f.name]) if "DEC" in f.dataType.simpleString().upper() and s.get(f.name) is not None else s.get(f.name)
               for f in TABLE_SCHEMAS["product_stock"].fields) for s in stock], TABLE_SCHEMAS["product_stock"]), ReportParams.of(NOW)).collect()}
    assert plan(row(1, 1, "0.5", 1, 5), row(2, 2, -3, 0, 4), row(3, 1, 0, 1, 2)) == {(1, 1, 5, 1.0, 3), (1, 2, 5, 1.0, 2), (2, 1, 7, 2.0, 7)}
    assert plan(row(1, 0, 0, 1, 5), row(2, 1, None, 1, 5)) == plan(row(1, 1, 5, 5, 5)) == set()


def test_classes_by_share_of_sales(spark):
    amounts = {1: 80, 2: 15, 3: 5, 4: 0, 5: -7}
    t = shop(spark, {1: NOW}, [{"order_id": 1, "product_id": i, "qty": q} for i, q in amounts.items()] +
             [{"order_id": 1, "product_id": 1, "qty": None}], templates=tuple(amounts))
    found = [tuple(r)[1:] for r in assortment_classes(sales_fact(t)).orderBy("sales_rank").collect()]
    assert found == [(1, 80.0, 0.8, 1, "A"), (2, 15.0, 0.15, 2, "B"), (3, 5.0, 0.05, 3, "C"), (4, 0.0, 0.0, 4, "C"), (5, -7.0, -0.07, 5, "C")]
    refunds = assortment_classes(sales_fact(shop(spark, {1: NOW}, [{"order_id": 1, "product_id": 1, "qty": -1}]))).first()
    assert (refunds.share, refunds.abc_class) == (None, "C")


def test_gaps_count_open_days_only(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=2 * n)  # closed every other day
    orders = {n + 1: day(n) for n in range(40)}
    lines = [{"order_id": n + 1, "product_id": 2, "qty": 1} for n in range(40)]
    lines += [{"order_id": n + 1, "product_id": 1, "qty": 2} for n in range(40) if not 20 <= n < 30 and n < 38]
    lines += [{"order_id": 25, "product_id": 1, "qty": -1}]  # a return is no sale
    found = [tuple(r) for r in sales_gaps(sales_fact(shop(spark, orders, lines))).collect()]
    assert found == [(1, 1, day(20).date(), day(29).date(), 10, 28 / 40, 10 * 56 / 40, False)]
    open_end = sales_gaps(sales_fact(shop(spark, orders, lines)), chance=0.1).where("still_open").first()
    assert (open_end.gap_start, open_end.gap_days) == (day(38).date(), 2)


def test_refunds_against_all_other_sellers(spark):
    orders = {n: NOW for n in [*range(1, 21), *range(101, 201)]}
    lines = [{"order_id": o, "product_id": 1, "qty": -1 if o <= 9 or o == 101 else 1} for o in orders]
    t = two_stores(spark, orders, lines + [{"order_id": 1, "product_id": 2, "qty": -1}, {"order_id": 20, "product_id": 1, "qty": None}])
    found = {r.seller_id: tuple(r)[1:] for r in unusual_refunds(sales_fact(t)).collect()}
    assert found[1][:3] == (20, 9, 0.2) and found[1][4] is True
    assert found[2][:3] == (100, 1, 45.0) and found[2][3] == pytest.approx(1.0) and found[2][4] is False
    alone = unusual_refunds(sales_fact(shop(spark, {1: NOW}, [{"order_id": 1, "product_id": 1, "qty": -1}]))).first()
    assert tuple(alone)[1:] == (1, 1, None, None, False)


def test_poisson_tail():
    assert at_least(0, 3) == 1 and at_least(4, 0) == 0
    assert at_least(1, 2) == pytest.approx(1 - np.exp(-2)) and at_least(3, 2) == pytest.approx(1 - 5 * np.exp(-2))
    assert at_least(40, 1) == pytest.approx(np.exp(-1) / 8.15915283247898e47 * (1 + 1 / 41 + 1 / 41 / 42 + 1 / 41 / 42 / 43), rel=1e-6)
    assert at_least(1_000_000, 1_000_000) == pytest.approx(0.5, abs=1e-3)


def test_any_period_is_answered_from_daily_summaries(spark, data_dir, scratch):
    location = f"{data_dir}/sf0.01"
    fact = jobs.sales_fact(spark, location).cache()
    tickets = fact.groupBy("store_id", F.trunc("date_order", "month").alias("month"), "order_id").agg(F.sum("line_gross").alias("value"))
    values = tickets.toPandas().groupby(["store_id", "month"])["value"]
    exact = fact.groupBy("store_id", F.trunc("date_order", "month").alias("month")).agg(F.count_distinct("template_id").alias("n")).toPandas()
    exact = exact.set_index(["store_id", "month"])["n"]
    found = jobs.store_period_stats(spark, location, f"{scratch}/stats").toPandas().set_index(["store_id", "month"])
    assert len(found) == len(exact)
    for key, group in values:
        row, known = found.loc[key], np.sort(group.dropna())
        assert row.tickets == len(group) and abs(row.products - exact[key]) <= np.ceil(0.05 * exact[key])
        for value, rank in ((row.median_ticket, 0.5), (row.p95_ticket, 0.95)):
            assert (known < value).mean() <= rank + 0.02 and (known <= value).mean() >= rank - 0.02
    whole = period_stats(spark.read.parquet(f"{scratch}/stats/versions/*"), F.lit(1).alias("all")).toPandas()
    assert whole["tickets"].sum() == fact.select("order_id").distinct().count()
    unpriced = shop(spark, {1: NOW}, [{"order_id": 1, "product_id": 1, "qty": None}])
    assert tuple(period_stats(daily_summaries(sales_fact(unpriced)), F.col("day")).first())[2:] == (1, 1, None, None)
