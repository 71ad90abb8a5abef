"""History of the report: per calendar month, per day of trailing averages,
and cumulative month-end snapshots.

Each history is computed in one pass over the sales fact. A line is tagged
with the few periods it counts in (its own month, and the next month's
trailing window; the 30 or 31 days whose trailing window holds it), the
tagged lines are pre-aggregated, and only then grouped per period. Nothing
loops over periods on the driver.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillsight.functions.columns import net_amount, per_day
from tillsight.operators.summary import contributions, measure_groups
from tillsight.params import TRAILING_DAYS
from tillsight.sources.schemas import KEY


def _date_lit(value: str | date) -> Column:
    text = value.isoformat() if isinstance(value, (date, datetime)) else str(value)
    return F.lit(text[:10]).cast("date")


def _month_end(month: Column) -> Column:
    """Last second of the month starting at DATE ``month``."""
    return F.add_months(month, 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")


def _dated(fact: DataFrame, first: Column, following: Column) -> DataFrame:
    """Lines from the day ``first`` until before the day ``following``; as plain bounds
    of the order date these reach the scan of the orders."""
    when = F.col("date_order")
    return fact.where((when >= first.cast("timestamp_ntz")) & (when < following.cast("timestamp_ntz")))


def report_by_month(fact: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """The core report of every calendar month in ``[first_month, last_month]``.

    Month M's rows are its own lines; its averages cover all sellers' lines in
    ``[end(M) - 30 days, end(M)]``, ``end(M)`` being the month's last second.
    That window reaches at most into the previous month, so each line counts
    towards its own month and, for the trailing sums only, possibly the next.
    """
    lo, hi = _date_lit(first_month), _date_lit(last_month)
    own = F.trunc(F.to_date("date_order"), "month")
    nxt = F.add_months(own, 1)
    ts = F.col("date_order")

    def in_window(month: Column) -> Column:
        end = _month_end(month)
        return ts.between(end - F.expr(f"INTERVAL {TRAILING_DAYS} DAYS"), end)

    tagged = _dated(fact, F.date_sub(lo, TRAILING_DAYS), F.add_months(hi, 1)).withColumn(
        "_tag",
        F.explode(
            F.array(
                F.struct(own.alias("month"), F.lit(True).alias("in_report"), in_window(own).alias("in_window")),
                F.struct(nxt.alias("month"), F.lit(False).alias("in_report"), in_window(nxt).alias("in_window")),
            )
        ),
    ).select("*", "_tag.*").drop("_tag")
    tagged = tagged.where(F.col("month").between(lo, hi))
    contribs = contributions(tagged, F.col("in_report"), F.col("in_window"))
    measures = measure_groups(contribs, ["month", *KEY], ["month", "store_id", "template_id"])
    return measures.select(
        "month",
        *KEY,
        "category_id",
        *[F.col(c).cast("double").alias(c) for c in ("gross_sales", "units", "discounts", "net_sales")],
        per_day("trail_gross").alias("avg_daily_sales"),
        per_day("trail_units").alias("avg_daily_units"),
    )


def trailing_history_daily(fact: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Trailing 30-day daily averages per store and template as of the end of every
    day D in ``[first_day, last_day]``: window ``[D 23:59:59 - 30 days, D 23:59:59]``.

    A line on day X counts for D in ``[X, X + 29]``, and also for ``X + 30``
    when it is stamped exactly 23:59:59. Lines are first summed per store,
    template, day and that flag. Each daily sum then enters the window on its day
    and leaves it 30 or 31 days later, so running totals over these two changes give
    the window's exact sums, which hold until the next change. Only finished rows are
    spread over days; they are neither shuffled nor grouped again.
    """
    lo, hi = _date_lit(first_day), _date_lit(last_day)
    day = F.to_date("date_order")
    last_second = F.col("date_order") == F.date_add(day, 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
    daily = _dated(fact, F.date_sub(lo, TRAILING_DAYS), F.date_add(hi, 1)).groupBy(
        "store_id", "template_id", day.alias("sale_day"), last_second.alias("last_second")
    ).agg(
        F.sum("line_gross").alias("gross"),
        F.sum("qty").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count("line_gross").alias("n_gross"),
        F.count("qty").alias("n_units"),
    )
    sums = ["gross", "units", "lines", "n_gross", "n_units"]
    left = F.date_add("sale_day", F.when(F.col("last_second"), TRAILING_DAYS + 1).otherwise(TRAILING_DAYS))
    enters = F.struct(F.col("sale_day").alias("day"), *sums)
    leaves = F.struct(left.alias("day"), *[(-F.col(c)).alias(c) for c in sums])
    changes = daily.repartition("store_id", "template_id").select(
        "store_id", "template_id", F.inline(F.array(enters, leaves))
    ).groupBy("store_id", "template_id", "day").agg(*[F.sum(c).alias(c) for c in sums])
    by_day = Window.partitionBy("store_id", "template_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select(
        "store_id",
        "template_id",
        F.greatest("day", lo).alias("first"),
        F.least(F.date_sub(F.lead("day").over(by_day), 1), hi).alias("last"),
        *[F.sum(c).over(so_far).alias(c) for c in sums],
    ).where((F.col("lines") > 0) & (F.col("first") <= F.col("last")))
    return spans.select(
        F.explode(F.sequence("first", "last")).alias("as_of_date"),
        "store_id",
        "template_id",
        per_day(F.when(F.col("n_gross") > 0, F.col("gross"))).alias("avg_daily_sales"),
        per_day(F.when(F.col("n_units") > 0, F.col("units"))).alias("avg_daily_units"),
    )


def month_starts(first_month: str, last_month: str) -> list[date]:
    """First days of the months from ``first_month`` to ``last_month`` inclusive."""
    y, m = int(first_month[:4]), int(first_month[5:7])
    y2, m2 = int(last_month[:4]), int(last_month[5:7])
    out = []
    while (y, m) <= (y2, m2):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_ends(first_month: str, last_month: str) -> list[date]:
    """Last days of the months from ``first_month`` to ``last_month`` inclusive."""
    ends = []
    for start in month_starts(first_month, last_month):
        following = date(start.year + start.month // 12, start.month % 12 + 1, 1)
        ends.append(date.fromordinal(following.toordinal() - 1))
    return ends


def _snapshots(snapshot_dates: list[date]) -> Column:
    if not snapshot_dates:
        raise ValueError("no snapshot dates")
    return F.array(*[_date_lit(d) for d in sorted(snapshot_dates)])


def snapshot_sums(fact: DataFrame) -> DataFrame:
    """What each month adds to the month-end snapshots, per report key.

    The snapshot of month M has ``as_of`` = the first instant of the next
    month: it covers every line with ``date_order <= as_of`` and averages the
    30 days before ``as_of``. In one pass over the fact each line counts in the row of
    the first snapshot that includes it, ``snap``; ``own_*`` and ``next_*`` sum those lines
    that the trailing window of this snapshot and of the following month's holds.
    """
    ts = F.col("date_order")
    month = F.trunc(F.to_date(ts), "month")
    # the first month-start instant at or after the line: the next month's start,
    # unless the line is stamped exactly at its own month's first instant
    first_as_of = F.when(ts == month.cast("timestamp_ntz"), month).otherwise(F.add_months(month, 1))
    trailing = []
    for name, as_of in (("own", F.col("_as_of")), ("next", F.add_months("_as_of", 1))):
        in_window = as_of.cast("timestamp_ntz") <= ts + F.expr(f"INTERVAL {TRAILING_DAYS} DAYS")
        trailing += [F.sum(F.when(in_window, F.col(c))).alias(f"{name}_{alias}") for c, alias in (("line_gross", "gross"), ("qty", "units"))]
    return fact.withColumn("_as_of", first_as_of).groupBy(F.date_sub("_as_of", 1).alias("snap"), *KEY, "category_id").agg(
        F.sum("line_gross").alias("gross"),
        F.sum("qty").alias("units"),
        F.sum("line_discount").alias("disc"),
        *trailing,
    )


def snapshot_measures(sums: DataFrame, snapshot_dates: list[date]) -> DataFrame:
    """Cumulative report measures at the month ends in ``snapshot_dates``, from the
    :func:`snapshot_sums`.

    Running sums give each report key's cumulative measures, which hold from one of its
    changes to the next. Such a span is one row: ``snapshots`` lists its month ends and
    ``trailing`` has the trailing daily averages of the store and template by month end.
    :func:`spread_snapshots` makes the rows of each snapshot from it.
    """
    snaps = _snapshots(snapshot_dates)
    # Everything is grouped by store and template or more keys, so each side is shuffled
    # once. A hot store and template holds at most sellers x snapshots rows here. The
    # partition count is fixed so that adaptive execution does not merge these
    # small partitions: the rows multiply by up to the snapshot count in the end.
    parts = int(sums.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["store_id", "template_id"]
    own = F.struct("snap", F.col("own_gross").alias("gross"), F.col("own_units").alias("units"))
    following_month = F.last_day(F.date_add("snap", 1)).alias("snap")
    upcoming = F.struct(following_month, F.col("next_gross").alias("gross"), F.col("next_units").alias("units"))
    trailing = (
        sums.select(*place, F.inline(F.array(own, upcoming)))
        .where(F.col("snap").isin(snapshot_dates) & (F.col("gross").isNotNull() | F.col("units").isNotNull()))
        .repartition(parts, *place)
        .groupBy(*place, "snap")
        .agg(per_day(F.sum("gross")).alias("avg_daily_sales"), per_day(F.sum("units")).alias("avg_daily_units"))
        .groupBy(*place)
        .agg(F.map_from_entries(F.collect_list(F.struct("snap", F.struct("avg_daily_sales", "avg_daily_units")))).alias("trailing"))
    )
    changes = Window.partitionBy(*place, "seller_id").orderBy("snap")
    running = changes.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    snaps_before = lambda day: sum((_date_lit(d) < day).cast("int") for d in sorted(snapshot_dates))
    following = F.coalesce(snaps_before(F.lead("snap").over(changes)), F.lit(len(snapshot_dates)))
    spans = (
        sums.where(F.col("snap") <= _date_lit(max(snapshot_dates)))
        .repartition(parts, *place)
        .select(
            *KEY,
            "category_id",
            snaps_before(F.col("snap")).alias("first"),
            following.alias("following"),
            F.sum("gross").over(running).alias("gross_sales"),
            F.sum("units").over(running).cast("decimal(22,3)").alias("units"),
            F.sum("disc").over(running).alias("discounts"),
        )
        .where(F.col("first") < F.col("following"))
    )
    return spans.join(trailing, place, "left").select(
        F.slice(snaps, F.col("first") + 1, F.col("following") - F.col("first")).alias("snapshots"),
        "trailing",
        *KEY,
        "category_id",
        "gross_sales",
        "units",
        "discounts",
        net_amount("gross_sales", "discounts").alias("net_sales"),
    )


def spread_snapshots(spans: DataFrame) -> DataFrame:
    """One row per snapshot from spans as :func:`snapshot_measures` gives them. Amounts
    become DOUBLE before the rows multiply."""
    amounts = [f.name for f in spans.schema if isinstance(f.dataType, DecimalType)]
    rows = spans.withColumns({c: F.col(c).cast("double") for c in amounts}).withColumn("snapshot_date", F.explode("snapshots"))
    averages = F.col("trailing")[F.col("snapshot_date")]
    return rows.select("*", *[averages[c].alias(c) for c in ("avg_daily_sales", "avg_daily_units")]).drop("snapshots", "trailing")
