"""Column functions and distributed numbering against direct computations."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.functions.columns import money_text
from tillsight.operators.numbering import number_rows


@pytest.mark.parametrize(
    "amount, text",
    [
        ("1234.5", "$1,234.50"),
        ("-0.004", "$0.00"),
        ("-1234567.895", "-$1,234,567.90"),
        ("0", "$0.00"),
        ("0.005", "$0.01"),
        ("-0.005", "-$0.01"),
        ("999999.995", "$1,000,000.00"),
        ("12345678901234.125", "$12,345,678,901,234.13"),
    ],
)
def test_money_text(spark, amount, text):
    df = spark.createDataFrame([(D(amount),)], "amount decimal(38,11)")
    assert df.select(money_text("amount")).first()[0] == text


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1_000_000), 2000)
    rows = [(k % 13, k, rng.choice([None, "x", "y"])) for k in keys]
    df = spark.createDataFrame(rows, "grp long, k long, tag string")
    got = {(r["grp"], r["k"]): r["line_no"] for r in number_rows(df, ["grp", "k"], partitions=7).collect()}
    expected = {key: i + 1 for i, key in enumerate(sorted((g, k) for g, k, _ in rows))}
    assert got == expected


def test_number_rows_restarts_per_group(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(5), k) for k in rng.sample(range(100_000), 500)]
    df = spark.createDataFrame(rows, "grp long, k long")
    got = {(r["grp"], r["k"]): r["n"] for r in number_rows(df, ["k"], name="n", restart_by=["grp"], partitions=6).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        for i, k in enumerate(sorted(k for gg, k in rows if gg == g)):
            expected[(g, k)] = i + 1
    assert got == expected


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, ["k"]).count() == 0


def test_net_keeps_scale(spark):
    from tillsight.functions.columns import net_amount

    df = spark.createDataFrame([(D("0.0000001"), D("0.00000000001"))], "g decimal(37,7), d decimal(38,11)")
    assert df.select(net_amount("g", "d")).first()[0] == D("0.00000009999")
    assert df.select(F.lit(1)).count() == 1


def test_fill_defaults_and_export_order(spark):
    from tillsight.operators.browse import fill_defaults, order_for_export

    df = spark.createDataFrame(
        [(2, 1, 1, None, None, None), (1, 5, 3, "77", D("1.5"), 2)],
        "store_id long, template_id long, seller_id long, barcode string, units decimal(12,3), reorder_rules int",
    )
    rows = order_for_export(fill_defaults(df)).collect()
    assert [r["store_id"] for r in rows] == [1, 2]
    assert rows[1]["barcode"] == "" and rows[1]["units"] == 0.0 and rows[1]["reorder_rules"] == 0
    assert rows[0]["units"] == 1.5


@settings(max_examples=40, deadline=None)
@given(st.decimals(min_value=-10**12, max_value=10**12, places=11, allow_nan=False, allow_infinity=False))
def test_money_text_matches_decimal_formatting(spark, amount):
    cents = amount.quantize(D("0.01"), rounding=ROUND_HALF_UP)
    expected = ("-" if cents < 0 else "") + "$" + f"{abs(cents):,.2f}"
    df = spark.createDataFrame([(amount,)], "amount decimal(38,11)")
    assert df.select(money_text("amount")).first()[0] == expected
