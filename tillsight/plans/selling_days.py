"""What each product sold in each store per day, on the store's own calendar.

Days are counted among those on which the store sold anything, so closed days never
matter. Both tables are small beside the order lines, which are read once for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.locations import written

PAIR = ["store_id", "template_id"]


def selling_days(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``store_id, day, n, last_n``: every trading day with its number in its store and
    that of the store's last; and ``store_id, template_id, day, n, last_n, units``: the
    days on which a product was sold there. Returns are no sales."""
    sold = F.sum(F.when(F.col("qty") > 0, F.col("qty")))
    by_day = written(fact.groupBy(*PAIR, F.to_date("date_order").alias("day")).agg(sold.alias("units")), "selling-days")
    store = Window.partitionBy("store_id")
    trading_days = by_day.select("store_id", "day").distinct().select(
        "*", F.row_number().over(store.orderBy("day")).alias("n"), F.count("*").over(store).cast("int").alias("last_n")
    )
    return trading_days, by_day.where("units is not null").join(trading_days, ["store_id", "day"])
