"""Results limited to a period, with values worked out by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from tests.conftest import build_tables
from tests.golden import fixture_rows
from tillsight.operators import periods
from tillsight.operators.fact import dropped_lines, sales_fact
from tillsight.plans.history import trailing_history_daily

MARCH = datetime(2024, 3, 1), datetime(2024, 3, 31, 23, 59, 59)


@pytest.mark.parametrize("ranges", [1, 3, 20_000])
def test_moved_lines_count_where_their_newest_version_is(spark, monkeypatch, ranges):
    monkeypatch.setattr(periods, "RANGES", ranges)
    rows = fixture_rows()
    line = {x["id"]: x for x in rows["order_lines"]}
    later = datetime(2024, 5, 1)
    rows["order_lines"] += [
        dict(line[8], order_id=5, write_date=later),  # out of March, to an order of January
        dict(line[5], order_id=7, write_date=later),  # into March
        dict(line[3], id=None, write_date=later),  # a line without an id is kept too
    ]
    tables = build_tables(spark, rows)
    found = sales_fact(tables, period=MARCH).collect()
    assert sorted((r.line_id or 0, r.order_id) for r in found) == [(0, 3), (1, 1), (2, 2), (3, 3), (4, 4), (5, 7), (7, 7)]
    whole = sales_fact(tables).where("date_order between '2024-03-01' and '2024-03-31 23:59:59'").collect()
    assert sorted(map(str, found)) == sorted(map(str, whole))


def test_gaps_between_ids_do_not_widen_the_ranges(spark):
    blocks = [block * 10**12 + i for block in range(3) for i in range(100)]  # each block covers the same 100 days
    orders = [{"id": i, "date_order": datetime(2024, 1, 1) + timedelta(days=i % 10**12)} for i in blocks]
    tables = build_tables(spark, {"sales_orders": orders, "order_lines": [{"id": i, "order_id": i} for i in blocks]})
    found = periods.lines_of_period(tables, datetime(2024, 1, 11), datetime(2024, 1, 20))
    assert sorted(r.id for r in found.collect()) == [i for i in blocks if 10 <= i % 10**12 < 20]


def test_many_blocks_of_ids_are_pruned_as_well_as_few(spark):
    ids = spark.range(200_000).selectExpr("id div 10 * 1000 + id % 10 as id", "id % 10 as day")  # 20,000 blocks of ten days
    orders = ids.selectExpr("id", "timestamp_ntz'2024-01-01' + make_dt_interval(cast(day as int)) as date_order")
    tables = replace(build_tables(spark, {}), sales_orders=orders, order_lines=ids.selectExpr("id", "id as order_id"))
    assert periods.lines_of_period(tables, datetime(2024, 1, 3), datetime(2024, 1, 3)).count() == 20_000


def test_periods_without_orders_and_empty_tables(spark):
    assert sales_fact(build_tables(spark, fixture_rows()), period=(datetime(2030, 1, 1), datetime(2030, 2, 1))).count() == 0
    assert sales_fact(build_tables(spark, {}), period=MARCH).count() == 0


def test_a_sale_in_the_last_second_of_a_day_counts_a_day_longer(spark):
    rows = fixture_rows()
    stamps = {1: "2024-03-01 23:59:59", 2: "2024-03-01 23:59:58"}
    rows["sales_orders"] = [dict(o, date_order=datetime.fromisoformat(stamps[o["id"]])) for o in rows["sales_orders"] if o["id"] in stamps]
    history = trailing_history_daily(sales_fact(build_tables(spark, rows)), "2024-03-29", "2024-04-02")
    got = {r.as_of_date.isoformat(): (r.avg_daily_sales, r.avg_daily_units) for r in history.collect()}
    both, last = (54 / 30, 5 / 30), (30 / 30, 3 / 30)
    assert got == {"2024-03-29": pytest.approx(both), "2024-03-30": pytest.approx(both), "2024-03-31": pytest.approx(last)}


def test_the_first_missing_link_is_named(spark):
    rows = fixture_rows()
    order = dict(rows["sales_orders"][0])
    rows["users"].append({"id": 9, "partner_id": 99})
    rows["sessions"].append({"id": 12, "config_id": 77})
    rows["templates"].append({"id": 400, "categ_id": 9})
    rows["variants"] += [{"id": 4001, "product_tmpl_id": 400}, {"id": 5001, "product_tmpl_id": 500}]
    rows["sales_orders"] += [
        dict(order, id=20, session_id=99, user_id=None),
        dict(order, id=21, session_id=12),
        dict(order, id=22, user_id=55),
        dict(order, id=23, user_id=9),
    ]
    wanted = {
        (50, 404, 9999): "missing_order",
        (51, 20, 1001): "missing_session",
        (52, 21, 1001): "missing_store",
        (53, 22, 1001): "missing_seller",
        (54, 23, 9999): "missing_partner",
        (55, 1, 9999): "missing_variant",
        (56, 1, 5001): "missing_template",
        (57, 1, 4001): "missing_category",
        (58, None, 1001): "missing_order",
    }
    written = datetime(2024, 5, 1)
    rows["order_lines"] += [{"id": i, "order_id": o, "product_id": v, "qty": D(1), "write_date": written} for i, o, v in wanted]
    got = {(r.line_id, r.order_id, r.product_id): r.reason for r in dropped_lines(build_tables(spark, rows)).collect()}
    assert got == wanted | {(6, 6, 1001): "null_seller"}
