"""Reports that stores act on: what to order, what to keep on the shelf, where products
ran out, and which sellers refund suspiciously often."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import net_amount
from tillsight.operators.filters import in_trailing_window
from tillsight.params import ReportParams
from tillsight.plans.selling_days import PAIR, selling_days


def replenishment_plan(fact: DataFrame, product_stock: DataFrame, p: ReportParams) -> DataFrame:
    """How many units of every product due for reordering each store gets.

    Due are templates with a reorder rule whose forecast stock is at or below the minimum;
    they are filled up to the maximum. The whole units go to the stores in proportion to
    their sales in the trailing window, what rounding leaves over to the largest
    remainders. Shares are exact: quantities are counted in thousandths.
    """
    due = product_stock.where("reorder_rules >= 1 and forecast_qty <= reorder_min and forecast_qty < reorder_max")
    due = due.select("template_id", F.ceil(F.col("reorder_max") - F.col("forecast_qty")).cast("decimal(18,0)").alias("order_total"))
    sold = fact.where(in_trailing_window(p)).groupBy(*PAIR).agg(F.sum("qty").alias("sold")).where("sold > 0")
    of_template = Window.partitionBy("template_id")
    thousandths = (F.col("sold") * 1000).cast("decimal(20,0)")
    shares = (
        sold.join(due, "template_id")
        .withColumn("part", thousandths)
        .withColumn("whole", F.sum("part").over(of_template).cast("decimal(20,0)"))
        .withColumn("remainder", (F.col("order_total") * F.col("part")) % F.col("whole"))
        .withColumn("share", F.expr("(order_total * part) div whole"))
        .withColumn("left_over", F.col("order_total") - F.sum("share").over(of_template))
    )
    place = F.row_number().over(of_template.orderBy(F.desc("remainder"), "store_id"))
    return shares.select(
        "template_id",
        "store_id",
        F.col("order_total").cast("long").alias("order_total"),
        F.col("sold").cast("double").alias("trailing_units"),
        (F.col("share") + F.when(place <= F.col("left_over"), 1).otherwise(0)).cast("long").alias("order_units"),
    )


def assortment_classes(fact: DataFrame) -> DataFrame:
    """Products of every store ranked by net sales and classed: A carry the first 80 % of
    the store's sales, B the next 15 %, C the rest and all that sold for nothing or less."""
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0))
    net = fact.groupBy(*PAIR).agg(net_amount(zero("line_gross"), zero("line_discount")).cast("decimal(34,11)").alias("net"))
    store = Window.partitionBy("store_id")
    ranked = store.orderBy(F.desc("net"), "template_id")
    exact = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(34,11)")
    classed = net.select(
        "*",
        exact(F.sum(F.greatest("net", F.lit(0))).over(store)).alias("total"),
        exact(F.sum("net").over(ranked.rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
        F.row_number().over(ranked).cast("long").alias("sales_rank"),
    )
    under = lambda percent: F.col("before") * 100 < F.col("total") * percent
    return classed.select(
        *PAIR,
        F.col("net").cast("double").alias("net_sales"),
        F.when(F.col("total") > 0, F.col("net").cast("double") / F.col("total").cast("double")).alias("share"),
        "sales_rank",
        F.when(F.col("net") <= 0, "C").when(under(80), "A").when(under(95), "B").otherwise("C").alias("abc_class"),
    )


def sales_gaps(fact: DataFrame, chance: float = 0.001) -> DataFrame:
    """Spells in which a product that sells steadily in a store sold nothing there, too
    long to be chance: likely empty shelves.

    Days are counted among those on which the store sold anything, so closed days never
    matter. A gap is what lies between two days with a sale, or after the last one.
    """
    open_days, sold = selling_days(fact)
    pair = Window.partitionBy(*PAIR)
    spells = (
        sold.withColumn("next_n", F.coalesce(F.lead("n").over(pair.orderBy("n")), F.col("last_n") + 1))
        .withColumn("span", F.col("last_n") - F.min("n").over(pair) + 1)
        .withColumn("sell_rate", F.count("*").over(pair) / F.col("span"))
        .withColumn("sold", F.sum("units").over(pair).cast("double"))
        .withColumn("gap_days", (F.col("next_n") - F.col("n") - 1).cast("long"))
        .where((F.col("gap_days") > 0) & (F.pow(1 - F.col("sell_rate"), "gap_days") < chance))
    )
    dated = lambda name, n: open_days.select("store_id", F.col("day").alias(name), n.alias(name[4:] + "_n"))
    return (
        spells.withColumn("start_n", F.col("n") + 1)
        .withColumn("end_n", F.col("next_n") - 1)
        .join(dated("gap_start", F.col("n")), ["store_id", "start_n"])
        .join(dated("gap_end", F.col("n")), ["store_id", "end_n"])
        .select(
            *PAIR,
            "gap_start",
            "gap_end",
            "gap_days",
            "sell_rate",
            (F.col("gap_days") * F.col("sold") / F.col("span")).alias("missed_units"),
            (F.col("end_n") == F.col("last_n")).alias("still_open"),
        )
    )


def at_least(count: int, mean: float) -> float:
    """The probability that a Poisson variable with this mean is at least ``count``.

    Terms are added from the nearest one outwards, so a tiny probability keeps its digits:
    those from ``count`` upwards if it is above the mean, else those below it.
    """
    if count <= 0:
        return 1.0
    if mean <= 0:
        return 0.0
    upwards = count > mean
    at = count if upwards else count - 1
    term = math.exp(at * math.log(mean) - mean - math.lgamma(at + 1))
    total = 0.0
    while at >= 0 and term > total * 1e-17:
        total += term
        at += 1 if upwards else -1
        term *= mean / at if upwards else (at + 1) / mean
    return total if upwards else 1 - total


def unusual_refunds(fact: DataFrame, alarm: float = 0.01) -> DataFrame:
    """Refund tickets per seller beside those expected from the rate of all other sellers,
    the chance of so many, and whether that is too small to be chance among all sellers.

    A ticket counts once, however many lines were given back. Only one row per seller is
    left when they are compared.
    """
    tickets = fact.groupBy("order_id", "seller_id").agg(F.max(F.coalesce(F.col("qty") < 0, F.lit(False))).alias("refund"))
    sellers = tickets.groupBy("seller_id").agg(F.count("*").alias("tickets"), F.count_if("refund").alias("refund_tickets"))
    everyone = Window.partitionBy(F.lit(0))
    others = lambda c: F.sum(c).over(everyone) - F.col(c)
    compared = sellers.select(
        "*",
        F.when(others("tickets") > 0, F.col("tickets") * others("refund_tickets") / others("tickets")).alias("expected_refunds"),
        F.count("*").over(everyone).alias("rows"),
    )

    @F.pandas_udf("double")
    def chance_of(found: pd.Series, expected: pd.Series) -> pd.Series:
        return pd.Series([None if np.isnan(mean) else at_least(int(n), mean) for n, mean in zip(found, expected)], dtype=float)

    chance = F.when(F.col("expected_refunds").isNotNull(), chance_of("refund_tickets", "expected_refunds"))
    return compared.withColumn("chance", chance).select(
        "seller_id", "tickets", "refund_tickets", "expected_refunds", "chance",
        F.coalesce(F.col("chance") * F.col("rows") < alarm, F.lit(False)).alias("unusual"),
    )
