"""Report measures in one scan of the sales fact.

The report groups lines by seller, store and product template. Its trailing
daily averages are the sums of a 30-day window per store and template over
*all* sellers, divided by 30. Rather than scanning the fact once for the
report and again for the window, both are computed from one scan:

1. Each line gets conditional contributions: to the report (when it passes
   the start date and seller filters) and to the trailing window (when its
   date is in the window). Lines in neither are filtered out early.
2. Lines are grouped at report grain with partial (map-side) aggregation,
   so the shuffle carries at most one row per group and input task.
3. The trailing partials are summed over an unordered window partitioned by
   store and template. Each window partition holds at most one row per
   seller, so a hot store or template never brings raw lines to one task.
4. Only then are groups without report lines dropped; dropping them before
   step 3 would lose other sellers' share of the averages.

All sums are exact DECIMALs; sums skip nulls and are null when every value
is null, which is also the result when a window holds no line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import net_amount, per_day
from tillsight.operators.filters import (
    for_stores,
    for_stores_legacy,
    in_trailing_window,
    member_predicate,
    since_predicate,
    until,
)
from tillsight.params import ReportParams
from tillsight.sources.schemas import KEY

MEASURES = ["gross_sales", "units", "discounts", "net_sales"]


def contributions(lines: DataFrame, in_report: Column, in_window: Column | None) -> DataFrame:
    """Mask each line's amounts by the scope they count in.

    ``r_*`` columns count towards report rows, ``t_*`` towards the trailing
    window; a masked-out contribution is null and adds nothing.
    """
    cols = [
        F.when(in_report, F.lit(1)).alias("r_lines"),
        F.when(in_report, F.col("line_gross")).alias("r_gross"),
        F.when(in_report, F.col("qty")).alias("r_units"),
        F.when(in_report, F.col("line_discount")).alias("r_disc"),
    ]
    if in_window is not None:
        cols += [
            F.when(in_window, F.col("line_gross")).alias("t_gross"),
            F.when(in_window, F.col("qty")).alias("t_units"),
        ]
    keep = in_report if in_window is None else (in_report | in_window)
    passthrough = [c for c in lines.columns if c not in ("line_gross", "qty", "line_discount")]
    return lines.where(keep).select(*passthrough, *cols)


def measure_groups(
    contribs: DataFrame,
    keys: Sequence[str],
    trailing_keys: Sequence[str] | None,
) -> DataFrame:
    """Sum contributions at ``keys`` grain; attach trailing sums over ``trailing_keys``.

    ``contribs`` holds masked contributions (from :func:`contributions`, or
    partial sums of them). With ``trailing_keys`` equal to ``keys`` the
    trailing sums are the group's own; with a coarser key they are summed
    over a window. Output: keys, ``category_id``, the four report measures,
    ``trail_gross`` and ``trail_units`` (exact), groups with report lines only.
    """
    keys = list(keys)
    has_trailing = "t_gross" in contribs.columns and trailing_keys is not None
    aggs = [
        F.sum("r_lines").alias("report_lines"),
        F.sum("r_gross").alias("gross_sales"),
        F.sum("r_units").alias("units"),
        F.sum("r_disc").alias("discounts"),
    ]
    if has_trailing:
        aggs += [F.sum("t_gross").alias("trail_gross"), F.sum("t_units").alias("trail_units")]
    grouped = contribs.groupBy(*keys, "category_id").agg(*aggs)
    if has_trailing and list(trailing_keys) != keys:
        w = Window.partitionBy(*trailing_keys)
        grouped = grouped.withColumn("trail_gross", F.sum("trail_gross").over(w)).withColumn(
            "trail_units", F.sum("trail_units").over(w)
        )
    out = [
        *keys,
        "category_id",
        "gross_sales",
        "units",
        "discounts",
        net_amount("gross_sales", "discounts").alias("net_sales"),
    ]
    if has_trailing:
        out += ["trail_gross", "trail_units"]
    return grouped.where(F.col("report_lines") > 0).select(*out)


def scoped_lines(fact: DataFrame, p: ReportParams, store_filter: str = "store_id", sessions: DataFrame | None = None):
    """Lines up to the cutoff in the chosen stores.

    ``store_filter="store_id"`` filters on the store id as intended;
    ``"legacy"`` reproduces the historical filter that compares store ids
    with session ids (needs ``sessions``).
    """
    lines = until(fact, p)
    if store_filter == "legacy":
        if sessions is None:
            raise ValueError("the legacy store filter needs the sessions table")
        return for_stores_legacy(lines, sessions, p.store_ids)
    if store_filter != "store_id":
        raise ValueError(f"unknown store filter {store_filter!r}")
    return for_stores(lines, p.store_ids)


def report_measures(
    fact: DataFrame,
    p: ReportParams,
    *,
    trailing: str | None = "store",
    store_filter: str = "store_id",
    sessions: DataFrame | None = None,
) -> DataFrame:
    """Summary measures per seller, store and template, with trailing sums.

    ``trailing``: ``"store"`` for averages over all sellers of the store and
    template, ``"seller"`` for each seller's own, ``None`` for none.
    """
    lines = scoped_lines(fact, p, store_filter, sessions)
    in_report = since_predicate(p) & member_predicate("seller_id", p.seller_ids)
    in_window = in_trailing_window(p) if trailing else None
    contribs = contributions(lines, in_report, in_window)
    trailing_keys = {None: None, "store": ["store_id", "template_id"], "seller": KEY}[trailing]
    return measure_groups(contribs, KEY, trailing_keys)


def with_daily_averages(measures: DataFrame) -> DataFrame:
    """Trailing sums as per-day averages (DOUBLE)."""
    return measures.withColumn("avg_daily_sales", per_day("trail_gross")).withColumn(
        "avg_daily_units", per_day("trail_units")
    )


def summary_output(measures: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Key, category and the four measures as DOUBLE, then ``extra`` columns."""
    return measures.select(
        *KEY,
        "category_id",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        *extra,
    )


def sales_summary(fact: DataFrame, p: ReportParams, store_filter: str = "store_id", sessions=None) -> DataFrame:
    """Gross, units, discounts and net per seller, store and template (exact)."""
    return report_measures(fact, p, trailing=None, store_filter=store_filter, sessions=sessions)


def with_trailing(summary: DataFrame, fact: DataFrame, p: ReportParams, by: Sequence[str] = ("store_id", "template_id")) -> DataFrame:
    """Attach trailing daily averages to summary rows by a left join on ``by``:
    null when the row's store and template had no line in the window.

    :func:`report_measures` computes the same columns in the same scan as the
    summary; this form suits a summary that was computed or stored earlier.
    """
    return summary.join(trailing_averages(fact, p, by), list(by), "left")


def trailing_averages(fact: DataFrame, p: ReportParams, by: Sequence[str] = ("store_id", "template_id")) -> DataFrame:
    """Trailing 30-day daily gross and units per ``by`` over all sellers.

    One row per group with at least one line in the window.
    """
    window_lines = fact.where(in_trailing_window(p))
    return window_lines.groupBy(*by).agg(
        per_day(F.sum("line_gross")).alias("avg_daily_sales"),
        per_day(F.sum("qty")).alias("avg_daily_units"),
    )
