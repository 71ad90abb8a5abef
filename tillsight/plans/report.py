"""The sales report per seller, store and product template.

``build_report`` is the whole report as a lazy plan: the sales fact, one
aggregate scan for the sales measures and trailing sums (see
:mod:`tillsight.operators.summary`), then the product and stock lookups.
It keeps exact DECIMAL measures and the trailing numerators so totals and
currency text can be derived exactly; ``report_output`` casts to the
published 21-column layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import per_day
from tillsight.operators.enrich import with_names, with_product, with_stock
from tillsight.operators.fact import sales_fact
from tillsight.operators.summary import report_measures, summary_output, with_daily_averages
from tillsight.params import ReportParams
from tillsight.sources.schemas import KEY, REPORT_COLUMNS, STOCK_COLUMNS
from tillsight.sources.tables import Tables


def build_report(
    t: Tables,
    p: ReportParams,
    *,
    trailing: str = "store",
    store_filter: str = "store_id",
    fact: DataFrame | None = None,
) -> DataFrame:
    """The exact report.

    ``trailing="store"`` averages over every seller of the row's store and
    template; ``"seller"`` over the row's own seller. ``store_filter="legacy"``
    applies the historical store filter that matches store ids against
    session ids of the chosen stores.
    """
    fact = sales_fact(t, period=p.period(trailing=True)) if fact is None else fact
    measures = report_measures(fact, p, trailing=trailing, store_filter=store_filter, sessions=t.sessions)
    report = with_daily_averages(measures)
    report = with_product(report, t.templates)
    return with_stock(report, t.product_stock)


def report_output(report: DataFrame, leading=()) -> DataFrame:
    """The published report: ``leading`` columns, then key, measures, averages,
    cost, barcode and stock.

    Nulls stay null here; only the list and export views fill them.
    """
    cols = [F.col(c) for c in leading]
    for name in REPORT_COLUMNS:
        if name in KEY or name in ("category_id", "barcode", "reorder_rules"):
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return report.select(*cols)


def sales_report(t: Tables, p: ReportParams, **options) -> DataFrame:
    """The full report as published (see :func:`build_report` for options)."""
    return report_output(build_report(t, p, **options))


def seller_velocity_report(t: Tables, p: ReportParams) -> DataFrame:
    """Gross and units to date per seller, store and template with the seller's own
    trailing daily averages. Only the cutoff applies: no start, store or seller
    filter."""
    plain = ReportParams.of(p.as_of, date_end=p.date_end)
    measures = with_daily_averages(report_measures(sales_fact(t), plain, trailing="seller"))
    return measures.select(
        *KEY,
        "category_id",
        F.col("gross_sales").cast("double").alias("gross_sales"),
        "avg_daily_sales",
        F.col("units").cast("double").alias("units"),
        "avg_daily_units",
    )


def cost_and_margin(t: Tables, p: ReportParams) -> DataFrame:
    """Units with the template's current unit cost and list price, cost and list margin."""
    measures = with_product(report_measures(sales_fact(t), p, trailing=None), t.templates)
    return measures.select(
        *KEY,
        *[F.col(c).cast("double").alias(c) for c in ("units", "unit_cost", "list_price", "total_cost", "list_margin")],
    )


def stock_and_reorder(t: Tables, p: ReportParams) -> DataFrame:
    """Stock and reorder levels of each summary row's template."""
    measures = with_stock(report_measures(sales_fact(t), p, trailing=None), t.product_stock)
    return measures.select(
        *KEY,
        *[F.col(c) if c == "reorder_rules" else F.col(c).cast("double").alias(c) for c in STOCK_COLUMNS],
    )


def report_names(t: Tables, p: ReportParams) -> DataFrame:
    """Store, seller, product and category names of each summary row, as stored."""
    named = with_names(report_measures(sales_fact(t), p, trailing=None), t)
    return named.select(*KEY, "store_name", "seller_name", "product_name", "category_name")


def below_cost_sales(report: DataFrame) -> DataFrame:
    """Report rows selling units of a template listed below its unit cost."""
    return report.where(
        F.col("unit_cost").isNotNull()
        & F.col("list_price").isNotNull()
        & (F.col("list_price") < F.col("unit_cost"))
        & (F.col("units") > 0)
    ).select(
        *KEY,
        *[F.col(c).cast("double").alias(c) for c in ("units", "list_price", "unit_cost", "list_margin", "gross_sales")],
    )


def reorder_candidates(t: Tables, p: ReportParams) -> DataFrame:
    """Templates sold in the trailing window whose stock on hand is at or below their
    reorder minimum, with the window's units and daily rate."""
    stock = t.product_stock.where(
        (F.col("reorder_rules") >= 1)
        & F.col("on_hand").isNotNull()
        & F.col("reorder_min").isNotNull()
        & (F.col("on_hand") <= F.col("reorder_min"))
    ).select("template_id", "on_hand", "reorder_min", "reorder_max")
    sold = (
        sales_fact(t, period=p.window)
        .groupBy("template_id")
        .agg(F.sum("qty").alias("trailing_units"))
    )
    return stock.join(sold, "template_id").select(
        "template_id",
        F.col("on_hand").cast("double").alias("on_hand"),
        F.col("reorder_min").cast("double").alias("reorder_min"),
        F.col("reorder_max").cast("double").alias("reorder_max"),
        F.col("trailing_units").cast("double").alias("trailing_units"),
        per_day("trailing_units").alias("avg_daily_units"),
    )


def stock_cover_days(t: Tables, p: ReportParams) -> DataFrame:
    """Days of stock on hand per template at the trailing daily unit rate (all
    stores and sellers, the 30-day window before ``as_of``).

    One row per template with a stock row: on hand, the reorder minimum, the
    trailing units per day, and ``cover_days`` = on hand / daily units (null
    when the rate is not positive or unknown). ``below_minimum`` flags stock
    at or under the reorder minimum of a template that has reorder rules.
    """
    rate = (
        sales_fact(t, period=p.window)
        .groupBy("template_id")
        .agg(F.sum("qty").alias("trailing_units"))
    )
    stock = t.product_stock.select("template_id", "on_hand", "reorder_rules", "reorder_min")
    daily = F.col("trailing_units").cast("double") / 30.0
    return stock.join(rate, "template_id", "left").select(
        "template_id",
        F.col("on_hand").cast("double").alias("on_hand"),
        F.col("reorder_min").cast("double").alias("reorder_min"),
        daily.alias("avg_daily_units"),
        F.when(daily > 0, F.col("on_hand").cast("double") / daily).alias("cover_days"),
        F.coalesce(
            (F.col("reorder_rules") >= 1) & (F.col("on_hand") <= F.col("reorder_min")), F.lit(False)
        ).alias("below_minimum"),
    )


__all__ = [
    "below_cost_sales",
    "build_report",
    "cost_and_margin",
    "reorder_candidates",
    "report_names",
    "report_output",
    "sales_report",
    "seller_velocity_report",
    "stock_and_reorder",
    "stock_cover_days",
    "summary_output",
]
