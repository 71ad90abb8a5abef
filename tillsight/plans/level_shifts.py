"""When the daily sales of a product in a store changed their level, and stayed there.

Cumulative sums find the days: while the level holds, the running total keeps an even
pace; where it strays furthest from that pace, the level most likely changed. How far
chance alone takes it is known (the Kolmogorov distribution). A series is cut at such a
day, and both parts are searched in the same way until no part holds a change.

The running total strays furthest right before or right after a day with a sale, so days
without one need no rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.plans.selling_days import PAIR, selling_days
from tillsight.sources.locations import written


def point(n: Column, sold: Column) -> Column:
    """The start of trading day ``n``, before which ``sold`` thousandths were sold."""
    return F.struct(n.cast("long").alias("n"), sold.cast("long").alias("sold"))


def series(sold_days: DataFrame) -> DataFrame:
    """Every day with a sale as ``units`` (thousandths) between the points ``before`` and
    ``after`` it, in a part that goes from ``begin``, the first sale, to ``end``, the
    store's last trading day."""
    pair = Window.partitionBy(*PAIR)
    days = sold_days.withColumn("units", (F.col("units") * 1000).cast("long"))
    days = days.withColumn("total", F.sum("units").over(pair.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)))
    return days.select(
        *PAIR,
        "units",
        point(F.col("n"), F.col("total") - F.col("units")).alias("before"),
        point(F.col("n") + 1, F.col("total")).alias("after"),
        point(F.min("n").over(pair), F.lit(0)).alias("begin"),
        point(F.col("last_n") + 1, F.sum("units").over(pair)).alias("end"),
    )


def changes(parts: DataFrame, chance: float) -> DataFrame:
    """The point ``at`` which the level of a part most likely changed, the first of several
    alike, for all parts where chance alone would rarely stray that far."""
    days = F.col("end.n") - F.col("begin.n")
    sold = F.col("end.sold") - F.col("begin.sold")

    def straying(at: str) -> Column:
        off_pace = (F.col(f"{at}.sold") - F.col("begin.sold")) * days - sold * (F.col(f"{at}.n") - F.col("begin.n"))
        return F.struct(F.abs(off_pace).alias("size"), (-F.col(f"{at}.n")).alias("earliest"), F.col(at).alias("at"))

    furthest = parts.groupBy(*PAIR, "begin", "end").agg(
        F.max(F.greatest(straying("before"), straying("after"))).alias("furthest"),
        F.sum(F.pow("units", F.lit(2))).alias("squares"),
    )
    size = F.col("furthest.size").cast("double")
    spread = days * (F.col("squares") * days - F.pow(sold, F.lit(2)))
    rare = (size > 0) & (size * size > math.log(2 / chance) / 2 * spread)
    return furthest.where(rare).select(*PAIR, "begin", F.col("furthest.at").alias("at"))


def level_shifts(fact: DataFrame, chance: float = 0.001) -> DataFrame:
    """``store_id, template_id, since``, the first trading day of a new level, and the
    units sold per trading day from the change before to this one and from there to the
    next. ``chance`` is that of finding a change in a series that has none."""
    trading_days, sold_days = selling_days(fact)
    whole = parts = written(series(sold_days), "daily-series")
    found = []
    while not found or not found[-1].isEmpty():
        found.append(written(changes(parts, chance), "level-changes"))
        later = F.col("before.n") >= F.col("at.n")
        # Parts without a change are done; only those just cut are searched again.
        parts = parts.join(found[-1], [*PAIR, "begin"]).select(
            *PAIR, "units", "before", "after",
            F.when(later, F.col("at")).otherwise(F.col("begin")).alias("begin"),
            F.when(later, F.col("end")).otherwise(F.col("at")).alias("end"),
        )
        parts = written(parts, "cut-series")
    points = reduce(DataFrame.unionByName, [f.select(*PAIR, "at") for f in found])
    in_order = Window.partitionBy(*PAIR).orderBy("at.n")
    around = points.join(whole.select(*PAIR, "begin", "end").distinct(), PAIR).select(
        *PAIR,
        "at",
        F.coalesce(F.lag("at").over(in_order), "begin").alias("last"),
        F.coalesce(F.lead("at").over(in_order), "end").alias("next"),
    )
    level = lambda a, b: (F.col(f"{b}.sold") - F.col(f"{a}.sold")) / 1000 / (F.col(f"{b}.n") - F.col(f"{a}.n"))
    dates = trading_days.select("store_id", F.col("n").cast("long").alias("n"), F.col("day").alias("since"))
    return (
        around.withColumn("n", F.col("at.n"))
        .join(dates, ["store_id", "n"])
        .select(*PAIR, "since", level("last", "at").alias("units_before"), level("at", "next").alias("units_after"))
    )
