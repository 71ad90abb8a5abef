"""Cost and margin at the prices in force when each sale happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import list_margin, total_cost
from tillsight.operators.filters import until
from tillsight.params import ReportParams, ntz
from tillsight.sources.prices import in_force
from tillsight.sources.schemas import KEY


def monthly_prices(price_history: DataFrame, first, last) -> DataFrame:
    """``template_id, month, prices``: the periods that touch each month between the
    times ``first`` and ``last``, in an array.

    A sale then meets one row, whatever periods overlap, and neither the sales nor the
    periods of a product with very many of them come together in one task.
    """
    since, end = ntz(first), F.coalesce(F.least("valid_to", ntz(last)), ntz(last))
    month = lambda time: F.trunc(F.to_date(time), "month")
    periods = price_history.where((F.col("valid_from") <= ntz(last)) & (end >= since) & (end >= F.col("valid_from")))
    months = F.sequence(month(F.greatest("valid_from", since)), month(end), F.expr("INTERVAL 1 MONTH"))
    return periods.withColumn("month", F.explode(months)).groupBy("template_id", "month").agg(
        F.collect_list(F.struct("valid_from", "id", "valid_to", "list_price", "standard_price")).alias("prices")
    )


def margin_at_sale_prices(fact: DataFrame, price_history: DataFrame, sales_orders: DataFrame, p: ReportParams) -> DataFrame:
    """Units, cost and list margin per seller, store and template, each line at the
    prices of its time, and the number of lines for which no price was in force."""
    first = sales_orders.agg(F.min("date_order")).first()[0] or p.cutoff
    prices = monthly_prices(price_history, min(first, p.cutoff), p.cutoff)
    lines = until(fact, p).withColumn("month", F.trunc(F.to_date("date_order"), "month"))
    of_its_time = F.filter("prices", lambda x: in_force(F.col("date_order"), x["valid_from"], x["valid_to"]))
    # Periods compare by their start, then by id.
    priced = lines.join(prices, ["template_id", "month"], "left").withColumn("price", F.array_max(of_its_time))
    standard, listed = F.col("price.standard_price"), F.col("price.list_price")
    return priced.groupBy(*KEY).agg(
        F.sum("qty").cast("double").alias("units"),
        F.sum(total_cost("qty", standard)).cast("double").alias("total_cost"),
        F.sum(list_margin("qty", listed, standard)).cast("double").alias("list_margin"),
        F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
    )
