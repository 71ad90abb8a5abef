"""What price changes did to demand: an interrupted time series per product.

For each change of a template's list price, the units sold a day in the 30 days before
and after it, with all other products over the same days as comparison: what both have in
common, such as a holiday, is not the new price's doing.

Units are wanted from any second to any other. They are differences of running totals,
and a running total needs single seconds only on days in which a window begins or ends;
all other days count as a whole. No partition of a window function holds more rows than
a day has seconds or the data has days, however many lines a product has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.params import TRAILING_DAYS, ntz
from tillsight.plans.baskets import products_bought_together
from tillsight.plans.margins import monthly_prices
from tillsight.sources.locations import written
from tillsight.sources.prices import in_force


def seconds(at: str) -> Column:
    """Seconds of a time since 1970, whatever the session's time zone."""
    return (F.col(at) - ntz("1970-01-01")).cast("interval second").cast("long")


def price_changes(price_history: DataFrame) -> DataFrame:
    """``template_id, changed_at, old_price, new_price`` for every time at which the list
    price in force changes. While none is in force, or it has no value, the last known
    price goes on; a first known price changes nothing."""
    ends = price_history.select("template_id", F.explode(F.array("valid_from", "valid_to")).alias("at"))
    times = ends.where("at is not null").distinct()
    first, last = times.agg(F.min("at"), F.max("at")).first()
    first, last = first or datetime(1970, 1, 1), last or datetime(1970, 1, 1)
    prices = monthly_prices(price_history, first, last)
    of_then = F.array_max(F.filter("prices", lambda x: in_force(F.col("at"), x["valid_from"], x["valid_to"])))
    in_order = Window.partitionBy("template_id").orderBy("at")
    known = (
        times.withColumn("month", F.trunc(F.to_date("at"), "month"))
        .join(prices, ["template_id", "month"], "left")
        .select("template_id", "at", of_then["list_price"].alias("price"))
        .withColumn("new_price", F.last("price", ignorenulls=True).over(in_order))
        .withColumn("old_price", F.lag("new_price").over(in_order))
    )
    return known.where("old_price <> new_price").select("template_id", F.col("at").alias("changed_at"), "old_price", "new_price")


def sold_before(sales: DataFrame, asked: DataFrame, by: Sequence[str]) -> DataFrame:
    """``asked`` (``by`` and ``at``, without repeats) with ``units``: those of ``sales``
    (``by``, ``at``, ``qty``) at any earlier time."""
    marks = sales.groupBy(*by, "at").agg(F.sum("qty").alias("qty"), F.lit(False).alias("asked"))
    marks = marks.unionByName(asked.select(*by, "at", F.lit(None).cast("decimal(38,3)").alias("qty"), F.lit(True).alias("asked")))
    earlier = Window.partitionBy(*by).orderBy(seconds("at")).rangeBetween(Window.unboundedPreceding, -1)
    totals = marks.withColumn("units", F.coalesce(F.sum("qty").over(earlier), F.lit(0)))
    return totals.where("asked").select(*by, "at", "units")


def sold_until(sales: DataFrame, asked: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`sold_before` for very many sales: those of all earlier days, added up by day,
    and those of the same day until then."""
    day = F.to_date("at").cast("timestamp_ntz")
    times = asked.withColumn("day", day)
    edge_days = times.select(*by, "day").distinct()
    that_day = sold_before(sales.withColumn("day", day).join(edge_days, [*by, "day"], "left_semi"), times, [*by, "day"])
    days = sales.groupBy(*by, day.alias("at")).agg(F.sum("qty").alias("qty"))
    until_day = sold_before(days, edge_days.withColumnRenamed("day", "at"), by).withColumnsRenamed({"at": "day", "units": "earlier"})
    return that_day.join(until_day, [*by, "day"]).select(*by, "at", (F.col("units") + F.col("earlier")).alias("units"))


def price_change_effect(fact: DataFrame, price_history: DataFrame, first: datetime, end: datetime) -> DataFrame:
    """Every price change with units a day of the template and of all others, before and
    after it. They are null where the 30 days are not within ``first`` to ``end``, the
    time that the sales cover. ``other_changes`` counts the template's other changes
    within less than 30 days, which blur the effect."""
    span = F.expr(f"INTERVAL {TRAILING_DAYS} DAYS")
    near = Window.partitionBy("template_id").orderBy(seconds("changed_at"))
    reach = TRAILING_DAYS * 86_400 - 1
    others = (F.count("*").over(near.rangeBetween(-reach, reach)) - 1).alias("other_changes")
    changes = written(price_changes(price_history).select("*", others), "price-changes")
    sales = written(fact.select("template_id", F.col("date_order").alias("at"), "qty"), "sales-by-second")

    edges = F.array(F.col("changed_at") - span, "changed_at", F.col("changed_at") + span)
    asked = changes.select("template_id", F.explode(edges).alias("at")).distinct()
    own = sold_until(sales, asked, ["template_id"])
    everyone = sold_until(sales, asked.select("at").distinct(), []).withColumnRenamed("units", "total")
    totals = own.join(everyone, "at").select("template_id", "at", "units", (F.col("total") - F.col("units")).alias("others"))

    found = changes
    for name, at in (("begin", F.col("changed_at") - span), ("middle", F.col("changed_at")), ("end", F.col("changed_at") + span)):
        found = found.withColumn("at", at).join(totals.select("template_id", "at", F.struct("units", "others").alias(name)), ["template_id", "at"])
    covered = (F.col("changed_at") >= ntz(first)) & (F.col("changed_at") <= ntz(end))
    before = covered & (F.col("changed_at") - span >= ntz(first))
    after = covered & (F.col("changed_at") + span <= ntz(end))
    a_day = lambda until, since, part: (F.col(f"{until}.{part}") - F.col(f"{since}.{part}")).cast("double") / TRAILING_DAYS
    return found.select(
        "template_id",
        "changed_at",
        "old_price",
        "new_price",
        F.when(before, a_day("middle", "begin", "units")).alias("units_before"),
        F.when(after, a_day("end", "middle", "units")).alias("units_after"),
        F.when(before, a_day("middle", "begin", "others")).alias("others_before"),
        F.when(after, a_day("end", "middle", "others")).alias("others_after"),
        "other_changes",
    )


def bundle_price_effect(fact: DataFrame, price_history: DataFrame, first: datetime, end: datetime, one_in: int = 1000) -> DataFrame:
    """What a price change of one product did to those often bought with it: for every
    change and every partner of the template (on at least one ticket in ``one_in``
    together), the partner's units a day in the 30 days before and after the change.

    ``lift`` tells how much more often than by chance the two are bought together.
    ``partner_changes`` counts the partner's own price changes in those 60 days, which blur
    the effect. Units are null where their 30 days are not within ``first`` to ``end``.
    Only products with a good share of all tickets have partners, so the result grows with
    the number of price changes, not with that of the products squared.
    """
    span = F.expr(f"INTERVAL {TRAILING_DAYS} DAYS")
    lines = written(fact.select("order_id", "template_id", F.col("date_order").alias("at"), "qty"), "sold-lines")
    pairs = products_bought_together(lines, one_in)
    side = lambda one, other: pairs.select(F.col(f"template_{one}").alias("template_id"), F.col(f"template_{other}").alias("partner_id"), "lift")
    partners = written(side("a", "b").unionByName(side("b", "a")), "partners")
    changes = written(price_changes(price_history), "price-changes")
    found = changes.join(partners, "template_id")

    edges = F.array(F.col("changed_at") - span, "changed_at", F.col("changed_at") + span)
    edged = found.select("*", F.posexplode(edges).alias("edge", "at")).withColumnsRenamed({"template_id": "changed_id", "partner_id": "template_id"})
    asked = edged.select("template_id", "at").distinct()
    own_changes = changes.select("template_id", F.col("changed_at").alias("at"), F.lit(1).alias("qty"))
    until = sold_until(lines, asked, ["template_id"]).join(
        sold_before(own_changes, asked, ["template_id"]).withColumnRenamed("units", "changes"), ["template_id", "at"]
    )
    # Running totals at the three edges; what lies between two of them is their difference.
    between = lambda c, since, until: F.sum(F.when(F.col("edge") == until, F.col(c)).when(F.col("edge") == since, -F.col(c)))
    a_day = lambda since, until: between("units", since, until).cast("double") / TRAILING_DAYS
    inside = lambda since, until: (since >= ntz(first)) & (until <= ntz(end))
    changed_at = F.col("changed_at")
    return (
        edged.join(until, ["template_id", "at"])
        .groupBy(F.col("changed_id"), "changed_at", "old_price", "new_price", "template_id", "lift")
        .agg(a_day(0, 1).alias("before"), a_day(1, 2).alias("after"), between("changes", 0, 2).cast("long").alias("partner_changes"))
        .select(
            F.col("changed_id").alias("template_id"),
            "changed_at",
            "old_price",
            "new_price",
            F.col("template_id").alias("partner_id"),
            "lift",
            F.when(inside(changed_at - span, changed_at), F.col("before")).alias("partner_before"),
            F.when(inside(changed_at, changed_at + span), F.col("after")).alias("partner_after"),
            "partner_changes",
        )
    )
