"""Browsing the report: the on-screen list, search, footer totals, subtotals,
nested drill-down, the export layout and currency text.

These functions take the exact report of :func:`tillsight.plans.report.build_report`
(DECIMAL measures plus the trailing numerators), so totals are exact sums,
and the means of the daily averages are one division of an exact sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import money_text
from tillsight.operators.enrich import with_names
from tillsight.operators.numbering import number_rows
from tillsight.params import TRAILING_DAYS
from tillsight.sources.schemas import KEY, STOCK_COLUMNS
from tillsight.sources.tables import Tables

# Footer sums: every numeric list column except the two averages and the
# reorder rule count. Stock and unit cost are added once per report row, so
# a template on several rows counts several times, as in the list footer.
TOTAL_SUMS = [
    "gross_sales",
    "units",
    "discounts",
    "net_sales",
    "list_margin",
    "total_cost",
    "unit_cost",
    "on_hand",
    "forecast_qty",
    "incoming_qty",
    "outgoing_qty",
    "reorder_min",
    "reorder_max",
]
DRILL_SUMS = ["gross_sales", "units", "discounts", "net_sales"]
NUMBER_COLUMNS = [
    "gross_sales",
    "units",
    "discounts",
    "net_sales",
    "avg_daily_sales",
    "avg_daily_units",
    "total_cost",
    "list_margin",
    "unit_cost",
    *STOCK_COLUMNS,
]
LIST_ORDER = [
    "units",
    "gross_sales",
    "discounts",
    "net_sales",
    "avg_daily_sales",
    "avg_daily_units",
    "list_margin",
    "total_cost",
    "unit_cost",
    *STOCK_COLUMNS,
]
EXPORT_ORDER = [
    "gross_sales",
    "discounts",
    "net_sales",
    "avg_daily_sales",
    "units",
    "avg_daily_units",
    "total_cost",
    "unit_cost",
    "list_margin",
    *STOCK_COLUMNS,
]
EXPORT_SORT = ["store_id", "template_id", "seller_id"]
MONEY_COLUMNS = ["gross_sales", "discounts", "net_sales", "total_cost", "list_margin"]


def order_for_export(report: DataFrame) -> DataFrame:
    """Rows in export order: store, then template, then seller (a unique key)."""
    return report.orderBy(*EXPORT_SORT)


def fill_defaults(report: DataFrame) -> DataFrame:
    """Nulls as shown on screen and in exports: '' for the barcode, 0 for numbers."""
    filled = {c: _shown(c) for c in NUMBER_COLUMNS if c in report.columns}
    if "barcode" in report.columns:
        filled["barcode"] = F.coalesce(F.col("barcode"), F.lit("")).alias("barcode")
    return report.select(*[filled.get(c, F.col(c)) for c in report.columns])


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _as_double(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


def _shown(name: str) -> Column:
    """A number as shown on screen: null as 0, DOUBLE except the rule count."""
    if name == "reorder_rules":
        return F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name)
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)


def _daily_means(columns: Sequence[str]) -> list[Column]:
    """Means of the two daily averages, null as 0: from the exact trailing sums of a
    fresh report, or from the averages that a stored one has."""
    rows = F.count(F.lit(1))
    if "trail_gross" in columns:
        sums = [F.sum(_zero(c)).cast("double") / TRAILING_DAYS for c in ("trail_gross", "trail_units")]
    else:
        sums = [F.sum(_zero(c)) for c in ("avg_daily_sales", "avg_daily_units")]
    return [(total / rows).alias(name) for total, name in zip(sums, ("mean_daily_sales", "mean_daily_units"))]


def footer_measures(columns: Sequence[str], prefix: Sequence[Column] = ()) -> list[Column]:
    """Row count, the thirteen sums with null as 0, and the two means of the daily
    averages with null as 0."""
    rows = F.count(F.lit(1))
    sums = [F.coalesce(F.sum(_zero(c)), F.lit(0)).cast("double").alias(c) for c in TOTAL_SUMS]
    return [*prefix, rows.alias("report_rows"), *sums, *_daily_means(columns)]


def report_totals(report: DataFrame) -> DataFrame:
    """The report footer over every row (not a page)."""
    return report.agg(*footer_measures(report.columns))


def group_report(report: DataFrame, by: str) -> DataFrame:
    """Subtotals per ``by`` (``store_id``, ``seller_id``, ``template_id`` or
    ``category_id``) with the footer's measures. Partial aggregation keeps the
    shuffle to one row per group and task, so a hot store costs nothing extra."""
    return report.groupBy(by).agg(*footer_measures(report.columns))


def drilldown(report: DataFrame, dims: Sequence[str] = ("store_id", "seller_id")) -> DataFrame:
    """Nested subtotals over ``dims`` with a grand total, as a rollup.

    ``level`` is the grouping id: 0 for the finest rows, then one bit per
    rolled-up dimension (for two dimensions: 1 per first dimension, 3 for the
    grand total).
    """
    rows = F.count(F.lit(1))
    return report.rollup(*dims).agg(
        F.grouping_id().cast("int").alias("level"),
        rows.alias("report_rows"),
        *[F.coalesce(F.sum(_zero(c)), F.lit(0)).cast("double").alias(c) for c in DRILL_SUMS],
        *_daily_means(report.columns),
    ).select(*dims, "level", "report_rows", *DRILL_SUMS, "mean_daily_sales", "mean_daily_units")


def nested_totals(report: DataFrame, dims: Sequence[str]) -> DataFrame:
    """The footer's measures at every depth of grouping by ``dims`` in their order:
    ``depth`` counts the fields grouped by, 0 for the grand total; deeper ids are null."""
    depth = F.lit(len(dims)) - F.bit_count(F.grouping_id())
    totals = report.rollup(*dims).agg(*footer_measures(report.columns, [depth.cast("int").alias("depth")]))
    return totals.select("depth", *dims, *totals.columns[len(dims) + 1 :])


def list_view(report: DataFrame, t: Tables) -> DataFrame:
    """The report as listed: barcode, names, measures and stock with nulls shown as 0,
    then the key ids."""
    named = with_names(report, t)
    return named.select(
        F.coalesce(F.col("barcode"), F.lit("")).alias("barcode"),
        F.col("store_name").alias("store"),
        F.col("seller_name").alias("seller"),
        F.col("product_name").alias("product"),
        F.col("category_name").alias("category"),
        *[_shown(c) for c in LIST_ORDER],
        *KEY,
    )


def _folded(text: Column) -> Column:
    """Lower case, in which the two forms of the Greek sigma are one letter."""
    return F.translate(F.lower(text), "ς", "σ")


def _term_match(id_col: str, name_col: str, terms: Sequence[str]) -> Column | None:
    preds = []
    for term in terms:
        if term.isascii() and term.isdigit():
            preds.append(F.col(id_col) == F.lit(int(term)))
        else:
            preds.append(_folded(F.col(name_col)).contains(_folded(F.lit(term))))
    if not preds:
        return None
    found = preds[0]
    for pred in preds[1:]:
        found = found | pred
    return F.coalesce(found, F.lit(False))


def found_rows(
    report: DataFrame,
    t: Tables,
    stores: Sequence[str] = (),
    products: Sequence[str] = (),
    categories: Sequence[str] = (),
) -> DataFrame:
    """Rows matching every searched field, with names; within a field any term may match.
    A fresh or stored report can be searched, and the result totalled and grouped.

    A term of digits only matches the field's id; any other term matches a
    case-insensitive fragment of the name (null names match no text).
    """
    named = with_names(report, t)
    for pred in (
        _term_match("store_id", "store_name", stores),
        _term_match("template_id", "product_name", products),
        _term_match("category_id", "category_name", categories),
    ):
        if pred is not None:
            named = named.where(pred)
    return named


def search_report(report: DataFrame, t: Tables, *terms: Sequence[str], **named_terms: Sequence[str]) -> DataFrame:
    """The found rows as the search lists them; terms as in :func:`found_rows`."""
    return found_rows(report, t, *terms, **named_terms).select(
        *KEY,
        "store_name",
        "product_name",
        "category_name",
        _as_double("gross_sales"),
        _as_double("units"),
        _as_double("net_sales"),
    )


def export_rows(report: DataFrame, t: Tables) -> DataFrame:
    """The export layout, exact: names and barcode '' when null, numbers 0 when
    null, keys kept for ordering and splitting."""
    named = with_names(report, t)
    return named.select(
        *EXPORT_SORT,
        F.coalesce(F.col("barcode"), F.lit("")).alias("barcode"),
        F.coalesce(F.col("store_name"), F.lit("")).alias("store"),
        F.coalesce(F.col("product_name"), F.lit("")).alias("product"),
        F.coalesce(F.col("seller_name"), F.lit("")).alias("seller"),
        *[_zero(c).alias(c) for c in EXPORT_ORDER],
    )


EXPORT_COLUMNS = ["barcode", "store", "product", "seller", *EXPORT_ORDER]


def export_output(rows: DataFrame, leading: Sequence[str] = ("line_no",)) -> DataFrame:
    """Export columns typed for output: DOUBLE amounts, INT rule count."""
    return rows.select(
        *leading,
        "barcode",
        "store",
        "product",
        "seller",
        *[_shown(c) for c in EXPORT_ORDER],
    )


def export_view(report: DataFrame, t: Tables) -> DataFrame:
    """The export in export order (store, template, seller) with ``line_no``."""
    numbered = number_rows(export_rows(report, t), EXPORT_SORT)
    return export_output(numbered)


def money_text_view(report: DataFrame, t: Tables) -> DataFrame:
    """The export's money amounts as currency text, from the exact decimals."""
    numbered = number_rows(export_rows(report, t), EXPORT_SORT)
    return numbered.select("line_no", *[money_text(c).alias(f"{c}_text") for c in MONEY_COLUMNS])
