"""Changes in the level of daily sales: hand-made series, and a plain search day by day."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.test_price_and_demand import shop
from tillsight import jobs
from tillsight.operators.fact import sales_fact
from tillsight.plans.level_shifts import level_shifts

DAY = datetime(2024, 1, 1)


def sold_daily(spark, *products, every=1):
    """One order on each trading day, ``every`` so many days, with the units of each product."""
    orders = {n + 1: DAY + timedelta(days=every * n) for n in range(len(products[0]))}
    lines = [{"order_id": n + 1, "product_id": i + 1, "qty": q} for i, units in enumerate(products) for n, q in enumerate(units) if q]
    return sales_fact(shop(spark, orders, lines))


@pytest.mark.parametrize("every", [1, 3])
def test_each_lasting_change_is_found(spark, every):
    steady = [1, 2] * 45
    twice = [2, 4] * 15 + [8, 10] * 15 + [0] * 30  # rises, then is sold no more
    once_large = [1, 2] * 22 + [90] + [2] + [1, 2] * 22
    found = [tuple(r) for r in level_shifts(sold_daily(spark, steady, twice, once_large, every=every)).orderBy("since").collect()]
    day = lambda n: (DAY + timedelta(days=every * n)).date()
    assert found == [(1, 2, day(30), 3.0, 9.0), (1, 2, day(60), 9.0, 0.0)]


def test_returns_and_empty_tables(spark):
    returned = [2] * 20 + [-2] * 20
    assert [tuple(r) for r in level_shifts(sold_daily(spark, returned)).collect()] == [(1, 1, (DAY + timedelta(days=20)).date(), 2.0, 0.0)]
    assert level_shifts(sales_fact(shop(spark, {}, []))).collect() == []


def cuts(units, first, chance):
    """Days in ``units`` (thousandths) at which the level changes, searched one by one."""
    days, total = len(units), sum(units)
    size, at = max(((abs(sum(units[:n]) * days - total * n), -n) for n in range(days)), default=(0, 0))
    spread = days * (sum(u * u for u in units) * days - total**2)
    if size == 0 or size * size <= math.log(2 / chance) / 2 * spread:
        return []
    return cuts(units[:-at], first, chance) + [first - at] + cuts(units[-at:], first - at, chance)


def test_equals_a_search_of_every_day(spark, data_dir):
    location, chance = f"{data_dir}/sf0.001", 0.7
    lines = jobs.sales_fact(spark, location).select("store_id", "template_id", "date_order", "qty").toPandas()
    lines["day"] = lines["date_order"].dt.date
    expected = {}
    for store, of_store in lines.groupby("store_id"):
        days = np.sort(of_store["day"].unique())
        place = {d: n for n, d in enumerate(days)}
        sales = of_store[of_store["qty"].astype(float) > 0]
        for template, rows in sales.groupby("template_id"):
            units = [0] * len(days)
            for d, q in zip(rows["day"], rows["qty"]):
                units[place[d]] += int(q * 1000)
            first = place[rows["day"].min()]
            bounds = [first, *cuts(units[first:], first, chance), len(days)]
            level = [sum(units[a:b]) / 1000 / (b - a) for a, b in zip(bounds, bounds[1:])]
            for n, before, after in zip(bounds[1:-1], level, level[1:]):
                expected[store, template, days[n]] = (pytest.approx(before), pytest.approx(after))
    found = level_shifts(jobs.sales_fact(spark, location), chance).collect()
    assert len(expected) > 20 and {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
