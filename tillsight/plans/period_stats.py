"""Typical tickets and different products sold, for any period, from daily summaries.

Medians and distinct counts of days do not add up to those of a month, but sketches of
them merge: a KLL sketch of the ticket values and a HyperLogLog sketch of the products.
One small row per store and day is stored once; any run of days is then answered from
these rows alone, without the order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KLL_SIZE = 800  # ranks within about half a percentage point
HLL_BITS = 14  # counts within about two percent


def daily_summaries(fact: DataFrame) -> DataFrame:
    """``store_id, day, tickets`` and the sketches ``ticket_values`` and ``products``. A
    ticket without any amount counts as a ticket but has no value."""
    by_day = ["store_id", F.to_date("date_order").alias("day")]
    tickets = fact.groupBy(*by_day, "order_id").agg(F.sum("line_gross").cast("double").alias("value"))
    values = tickets.groupBy("store_id", "day").agg(
        F.count("*").alias("tickets"),
        F.count("value").alias("valued"),
        F.kll_sketch_agg_double("value", KLL_SIZE).alias("ticket_values"),
    )
    # Products repeat on most tickets: distinct ones are found before they are sketched.
    products = fact.select(*by_day, "template_id").distinct().groupBy("store_id", "day")
    return values.join(products.agg(F.hll_sketch_agg("template_id", HLL_BITS).alias("products")), ["store_id", "day"])


def period_stats(summaries: DataFrame, period: Column) -> DataFrame:
    """Per store and ``period`` (of ``day``): tickets, their median value and 95th
    percentile, and the number of different products."""
    merged = summaries.groupBy("store_id", period).agg(
        F.sum("tickets").alias("tickets"),
        F.sum("valued").alias("valued"),
        F.kll_merge_agg_double("ticket_values", KLL_SIZE).alias("ticket_values"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products"),
    )
    at = lambda rank: F.when(F.col("valued") > 0, F.kll_sketch_get_quantile_double("ticket_values", F.lit(rank)))
    return merged.withColumn("median_ticket", at(0.5)).withColumn("p95_ticket", at(0.95)).drop("valued", "ticket_values")
