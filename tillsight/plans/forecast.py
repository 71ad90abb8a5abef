"""Demand of each product in the next 30 days, forecast from its sales history.

History is summed in periods of 30 days, counted back from the first day of the
forecast. The forecast is the median of a product's last periods: single large sales
and refunds, which upset the last period's sum, hardly move it. How many periods to
look back is learned: each choice forecasts the latest past periods from those before
them, and the one with the smallest median error is taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.params import TRAILING_DAYS
from tillsight.sources.locations import written

LOOK_BACK = (3, 6, 12, 24)  # periods
TRIALS = 6  # past periods that are forecast to choose between them
HISTORY = max(LOOK_BACK) + TRIALS


def period_sums(fact: DataFrame, first_day: date, by: Sequence[str]) -> DataFrame:
    """``by``, ``period`` and the exact ``units`` sold in it: period 0 is the last before
    ``first_day``, -1 the one from then. All older periods share the place after the last."""
    period = F.floor((F.datediff(F.lit(first_day), F.to_date("date_order")) - 1) / F.lit(TRAILING_DAYS))
    return (
        fact.where(F.col("date_order") < F.date_add(F.lit(first_day), TRAILING_DAYS).cast("timestamp_ntz"))
        .groupBy(*by, F.least(period, F.lit(HISTORY)).cast("int").alias("period"))
        .agg(F.sum("qty").alias("units"))
    )


def histories(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per ``by`` sold before the first day: ``actual_units`` of the 30 days from then,
    ``units`` of each period before (latest first), and ``age``, the periods since its
    first sale."""
    totals = F.struct("period", F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("units"))
    units_of = lambda period: F.coalesce(F.try_element_at("by_period", period), F.lit(0.0))
    return (
        sums.groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(totals)).alias("by_period"), (F.max("period") + 1).alias("age"))
        .where("age > 0")
        .select(
            *by,
            units_of(F.lit(-1)).alias("actual_units"),
            F.transform(F.sequence(F.lit(0), F.lit(HISTORY - 1)), units_of).alias("units"),
            "age",
        )
    )


def forecast(look_back: int, skip: Column) -> Column:
    """Median of the ``look_back`` periods after the first ``skip``, or of fewer for a
    product first sold later; never negative."""
    n = F.least(F.lit(look_back), F.col("age") - skip, F.lit(HISTORY) - skip)
    ordered = F.array_sort(F.slice("units", skip + 1, n))
    middle = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    return F.greatest(middle, F.lit(0.0))


def best_look_back(sums: DataFrame) -> int:
    """The number of periods that would have forecast the latest past periods best."""
    trials = sums.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(TRIALS)))).where("age > trial")
    happened = F.get("units", F.col("trial") - 1)
    errors = trials.agg(
        *[F.percentile_approx(F.abs(forecast(n, F.col("trial")) - happened), 0.5, 10_000) for n in LOOK_BACK]
    ).first()
    return max(LOOK_BACK) if errors[0] is None else min(zip(errors, LOOK_BACK))[1]


def demand_forecast(fact: DataFrame, first_day: date) -> DataFrame:
    """Forecast units per template for the 30 days from ``first_day``, beside the units
    sold then, as far as known, and those of the 30 days before (the baseline)."""
    by = ["template_id"]
    return forecast_of(written(histories(period_sums(fact, first_day, by), by), "period-sums"))


def forecast_of(sums: DataFrame) -> DataFrame:
    """The forecast of every template with a history."""
    return sums.select(
        "template_id",
        forecast(best_look_back(sums), F.lit(0)).alias("forecast_units"),
        "actual_units",
        F.get("units", F.lit(0)).alias("baseline_units"),
    )


def forecast_by_store(fact: DataFrame, first_day: date) -> DataFrame:
    """The forecast of every template dealt out to the stores that ever sold it, so that
    stores add up to :func:`demand_forecast`.

    One store sells few pieces of a product a month, too few to forecast by themselves.
    Its share of what all stores sold over the whole history is far steadier, and the
    template's forecast brings it up to date. Where returns leave no store with sales,
    all get the same share.
    """
    pair = ["store_id", "template_id"]
    sums = written(period_sums(fact, first_day, pair), "store-period-sums")
    of_template = sums.groupBy("template_id", "period").agg(F.sum("units").alias("units"))
    totals = forecast_of(written(histories(of_template, ["template_id"]), "period-sums"))
    sold = F.greatest(F.aggregate("units", F.lit(0.0), lambda total, units: total + units), F.lit(0.0))
    stores = histories(sums, pair).withColumn("sold", sold)
    of_all = Window.partitionBy("template_id")
    share = F.when(F.sum("sold").over(of_all) > 0, F.col("sold") / F.sum("sold").over(of_all)).otherwise(1 / F.count("*").over(of_all))
    return (
        stores.withColumn("share", share)
        .join(totals.select("template_id", F.col("forecast_units").alias("total")), "template_id")
        .select(*pair, (F.col("total") * F.col("share")).alias("forecast_units"), "actual_units", F.get("units", F.lit(0)).alias("baseline_units"))
    )
