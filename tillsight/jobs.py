"""Ready-to-run jobs.

Each job takes a SparkSession and the location of the input tables (one
Parquet dataset per table, ``{location}/{table}.parquet``) and returns a
lazy DataFrame. The parameters default to the 2024 year-end run of the
chain: ``as_of`` = 2025-01-01 00:00:00, so the trailing window is
2024-12-02 00:00:00 to 2025-01-01 00:00:00. Every parameter can be passed
by keyword. Jobs with ``**filters`` take those of the report: ``date_begin``,
``date_end``, ``store_ids`` and ``seller_ids``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import browse
from tillsight.operators.enrich import variant_barcodes as _variant_barcodes
from tillsight.operators.fact import dropped_lines, fact_output, sales_fact as _sales_fact
from tillsight.operators.filters import sessions_of_stores as _sessions_of_stores
from tillsight.operators.summary import report_measures, summary_output, with_daily_averages
from tillsight.operators.summary import trailing_averages as _trailing_averages
from tillsight.params import ReportParams, ntz, to_datetime
from tillsight.plans import audits, baskets, categories, forecast, history, level_shifts, margins, period_stats, price_changes, restatements, retail
from tillsight.plans import report as plans
from tillsight.sources import bucketed, export, ingest, prices, snapshots
from tillsight.sources.locations import dataset_glob, work_location
from tillsight.sources.report_store import read_report
from tillsight.sources.report_store import refresh_report as refresh_report_table
from tillsight.sources.tables import load_tables
from tillsight.sources.versioned import VersionedTable, new_run_id
from tillsight.streaming import summary as streaming
from tillsight.streaming.versions import DEFAULT_BUCKET_SIZE

YEAR_END = "2025-01-01 00:00:00"
SELLERS = (2, 3, 5, 8, 13)
STORES = (1, 2, 10, 48)


def _report(spark, location, **params):
    t = load_tables(spark, location)
    return t, plans.build_report(t, ReportParams.of(**params))


def sales_fact(spark: SparkSession, location: str) -> DataFrame:
    """Every current order line that survives the report's joins, with its amounts."""
    return fact_output(_sales_fact(load_tables(spark, location)))


def sales_summary(
    spark: SparkSession, location: str, as_of=YEAR_END, date_begin=None, date_end=None, store_ids=(), seller_ids=()
) -> DataFrame:
    """Gross, units, discounts and net per seller, store and template up to the cutoff."""
    t = load_tables(spark, location)
    p = ReportParams.of(as_of, date_begin, date_end, store_ids, seller_ids)
    return summary_output(report_measures(_sales_fact(t, period=p.period(trailing=False)), p, trailing=None))


def summary_date_range(
    spark: SparkSession, location: str, as_of=YEAR_END, date_begin="2024-06-01 00:00:00", date_end="2024-08-31 23:59:59"
) -> DataFrame:
    """The summary over an inclusive order-date range."""
    return sales_summary(spark, location, as_of, date_begin=date_begin, date_end=date_end)


def summary_for_sellers(spark: SparkSession, location: str, as_of=YEAR_END, seller_ids=SELLERS) -> DataFrame:
    """The summary of the chosen sellers."""
    return sales_summary(spark, location, as_of, seller_ids=seller_ids)


def summary_for_stores(spark: SparkSession, location: str, as_of=YEAR_END, store_ids=STORES) -> DataFrame:
    """The summary of the chosen stores, filtered on the store id."""
    return sales_summary(spark, location, as_of, store_ids=store_ids)


def sessions_of_stores(spark: SparkSession, location: str, store_ids=STORES) -> DataFrame:
    """Till sessions of the chosen stores."""
    return _sessions_of_stores(load_tables(spark, location).sessions, store_ids)


def summary_for_stores_legacy(spark: SparkSession, location: str, as_of=YEAR_END, store_ids=STORES) -> DataFrame:
    """The summary with the historical store filter (store ids against session ids)."""
    t = load_tables(spark, location)
    p = ReportParams.of(as_of, store_ids=store_ids)
    return summary_output(report_measures(_sales_fact(t), p, trailing=None, store_filter="legacy", sessions=t.sessions))


def trailing_averages(spark: SparkSession, location: str, as_of=YEAR_END, date_end=None) -> DataFrame:
    """Trailing 30-day daily gross and units per store and template, all sellers."""
    t = load_tables(spark, location)
    p = ReportParams.of(as_of, date_end=date_end)
    return _trailing_averages(_sales_fact(t, period=p.window), p)


def _summary_with_averages(spark, location, **params) -> DataFrame:
    t = load_tables(spark, location)
    p = ReportParams.of(**params)
    measures = with_daily_averages(report_measures(_sales_fact(t, period=p.period(trailing=True)), p))
    return summary_output(measures, extra=("avg_daily_sales", "avg_daily_units"))


def trailing_with_filters(
    spark: SparkSession, location: str, as_of=YEAR_END, date_begin="2024-12-05 00:00:00", seller_ids=SELLERS
) -> DataFrame:
    """Summary rows of a start date and seller set, with averages over every seller."""
    return _summary_with_averages(spark, location, as_of=as_of, date_begin=date_begin, seller_ids=seller_ids)


def trailing_past_end(spark: SparkSession, location: str, as_of=YEAR_END, date_end="2024-10-31 23:59:59") -> DataFrame:
    """Summary with averages when the end date is over 30 days before ``as_of``."""
    return _summary_with_averages(spark, location, as_of=as_of, date_end=date_end)


def trailing_future_end(
    spark: SparkSession, location: str, as_of="2024-11-15 00:00:00", date_end="2024-12-31 23:59:59"
) -> DataFrame:
    """Summary with averages when the end date is after ``as_of``."""
    return _summary_with_averages(spark, location, as_of=as_of, date_end=date_end)


def seller_velocity_report(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Gross and units per seller, store and template with the seller's own averages."""
    return plans.seller_velocity_report(load_tables(spark, location), ReportParams.of(as_of))


def sales_report(spark: SparkSession, location: str, as_of=YEAR_END, **params) -> DataFrame:
    """The full report."""
    return plans.report_output(_report(spark, location, as_of=as_of, **params)[1])


def sales_report_filtered(
    spark: SparkSession,
    location: str,
    as_of=YEAR_END,
    date_begin="2024-12-01 00:00:00",
    date_end="2024-12-24 23:59:59",
    store_ids=(1, 2, 10),
    seller_ids=SELLERS,
) -> DataFrame:
    """The full report for a date range, stores and sellers."""
    return sales_report(
        spark, location, as_of, date_begin=date_begin, date_end=date_end, store_ids=store_ids, seller_ids=seller_ids
    )


def sales_report_seller_averages(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """The full report with each seller's own trailing averages."""
    t = load_tables(spark, location)
    return plans.report_output(plans.build_report(t, ReportParams.of(as_of), trailing="seller"))


def sales_report_legacy_stores(spark: SparkSession, location: str, as_of=YEAR_END, store_ids=STORES) -> DataFrame:
    """The full report with the historical store filter."""
    t = load_tables(spark, location)
    return plans.report_output(
        plans.build_report(t, ReportParams.of(as_of, store_ids=store_ids), store_filter="legacy")
    )


def cost_and_margin(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Cost and list margin of each summary row at current template prices."""
    return plans.cost_and_margin(load_tables(spark, location), ReportParams.of(as_of))


def stock_and_reorder(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Stock and reorder levels of each summary row's template."""
    return plans.stock_and_reorder(load_tables(spark, location), ReportParams.of(as_of))


def variant_barcodes(spark: SparkSession, location: str) -> DataFrame:
    """A barcode per template from its only variant."""
    return _variant_barcodes(load_tables(spark, location))


def report_names(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Names of each summary row's store, seller, product and category."""
    return plans.report_names(load_tables(spark, location), ReportParams.of(as_of))


def list_view(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """The report as listed on screen."""
    t, report = _report(spark, location, as_of=as_of, **filters)
    return browse.list_view(report, t)


def search_report(
    spark: SparkSession,
    location: str,
    as_of=YEAR_END,
    stores=("central", "5"),
    products=("café", "té"),
    categories=(),
    **filters,
) -> DataFrame:
    """Report rows found by store, product and category terms."""
    t, report = _report(spark, location, as_of=as_of, **filters)
    return browse.search_report(report, t, stores, products, categories)


def report_totals(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """The report footer."""
    return browse.report_totals(_report(spark, location, as_of=as_of, **filters)[1])


def by_store(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """Subtotals per store."""
    return browse.group_report(_report(spark, location, as_of=as_of, **filters)[1], "store_id")


def by_product(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """Subtotals per product template."""
    return browse.group_report(_report(spark, location, as_of=as_of, **filters)[1], "template_id")


def by_category(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """Subtotals per category."""
    return browse.group_report(_report(spark, location, as_of=as_of, **filters)[1], "category_id")


def by_seller(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """Subtotals per seller."""
    return browse.group_report(_report(spark, location, as_of=as_of, **filters)[1], "seller_id")


def drilldown(spark: SparkSession, location: str, as_of=YEAR_END, by=("store_id", "seller_id"), **filters) -> DataFrame:
    """Nested subtotals by the fields ``by`` in their order (store, then seller), with a grand total."""
    return browse.drilldown(_report(spark, location, as_of=as_of, **filters)[1], by)


def export_view(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """The report as exported, in export order, with ``line_no``."""
    t, report = _report(spark, location, as_of=as_of, **filters)
    return browse.export_view(report, t)


def money_text(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """The export's money amounts as currency text."""
    t, report = _report(spark, location, as_of=as_of, **filters)
    return browse.money_text_view(report, t)


def below_cost_sales(spark: SparkSession, location: str, as_of=YEAR_END, **filters) -> DataFrame:
    """Report rows of templates listed below their unit cost."""
    return plans.below_cost_sales(_report(spark, location, as_of=as_of, **filters)[1])


def reorder_candidates(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Templates selling in the trailing window with stock at or below the reorder minimum."""
    return plans.reorder_candidates(load_tables(spark, location), ReportParams.of(as_of))


def report_by_month(spark: SparkSession, location: str, first_month="2023-01", last_month="2024-12") -> DataFrame:
    """The core report of every calendar month with its own historical averages."""
    fact = _sales_fact(load_tables(spark, location))
    return history.report_by_month(fact, f"{first_month}-01", f"{last_month}-01")


def trailing_history_daily(
    spark: SparkSession, location: str, first_day="2023-01-01", last_day="2024-12-31"
) -> DataFrame:
    """Trailing averages per store and template as of the end of every day."""
    fact = _sales_fact(load_tables(spark, location))
    return history.trailing_history_daily(fact, first_day, last_day).select(
        "as_of_date", "store_id", "template_id", "avg_daily_sales", "avg_daily_units"
    )


def store_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Lines, gross, units, discounts and net per store and sale date."""
    return audits.store_daily_sales(_sales_fact(load_tables(spark, location)))


def refunds_by_store_seller(spark: SparkSession, location: str) -> DataFrame:
    """Refund lines, units and gross per store and seller."""
    return audits.refunds_by_store_seller(_sales_fact(load_tables(spark, location)))


def discount_by_seller(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Discounts granted per seller and their share of gross sales."""
    return audits.discount_by_seller(_sales_fact(load_tables(spark, location)), ReportParams.of(as_of))


def late_line_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """How late order lines reach the data, per store and sale date."""
    return audits.late_line_arrivals(load_tables(spark, location))


def order_line_versions(spark: SparkSession, location: str) -> DataFrame:
    """Order lines changed after the sale, with their versions."""
    return audits.order_line_versions(load_tables(spark, location).order_lines)


def dropped_lines_audit(spark: SparkSession, location: str) -> DataFrame:
    """Current lines the report's joins drop, with the first missing link."""
    return dropped_lines(load_tables(spark, location))


def source_integrity_checks(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate keys, dangling and null references in the raw tables."""
    return audits.source_integrity_checks(load_tables(spark, location))


def refresh_report(spark: SparkSession, location: str, out: str | None = None, as_of=YEAR_END) -> DataFrame:
    """Store the report, then store it again for stores 1 and 2 only, in the same
    place; returns the stored table as read back after the second run."""
    out = out or work_location(spark, "refresh_report")
    t = load_tables(spark, location)
    refresh_report_table(plans.report_output(plans.build_report(t, ReportParams.of(as_of))), out)
    refresh_report_table(plans.report_output(plans.build_report(t, ReportParams.of(as_of, store_ids=(1, 2)))), out)
    return read_report(spark, out)


def export_report(spark: SparkSession, location: str, out: str | None = None, as_of=YEAR_END, **filters) -> DataFrame:
    """Export the report as CSV files in export order; returns the files read back."""
    out = out or work_location(spark, "export_report")
    t, report = _report(spark, location, as_of=as_of, **filters)
    export.export_report(report, t, out)
    return export.read_export(spark, out)


def export_by_store(spark: SparkSession, location: str, out: str | None = None, as_of=YEAR_END, **filters) -> DataFrame:
    """Export the report into one folder per store; returns all folders read back."""
    out = out or work_location(spark, "export_by_store")
    t, report = _report(spark, location, as_of=as_of, **filters)
    export.export_by_store(report, t, out)
    return export.read_export_by_store(spark, out)


def export_filtered_report(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    as_of=YEAR_END,
    date_begin="2024-07-01 00:00:00",
    date_end="2024-12-15 23:59:59",
    store_ids=(1, 3, 10),
    seller_ids=(2, 3, 4, 6, 9, 11),
) -> DataFrame:
    """Export the report of the chosen dates, stores and sellers; returns the files read back."""
    chosen = {"date_begin": date_begin, "date_end": date_end, "store_ids": store_ids, "seller_ids": seller_ids}
    return export_report(spark, location, out, as_of, **chosen)


def browse_stored_report(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    as_of=YEAR_END,
    date_begin="2024-07-01 00:00:00",
    date_end="2024-12-31 23:59:59",
    store_ids=(1, 2, 3, 5, 10),
    products=("café", "agua"),
    by=("category_id", "template_id", "store_id"),
) -> DataFrame:
    """Store the report of the chosen dates and stores, then search the stored rows by
    product and total them at every depth of grouping by ``by``."""
    out = out or work_location(spark, "browse_stored_report")
    t, report = _report(spark, location, as_of=as_of, date_begin=date_begin, date_end=date_end, store_ids=store_ids)
    refresh_report_table(plans.report_output(report), out)
    return browse.nested_totals(browse.found_rows(read_report(spark, out), t, products=products), by)


def ingest_order_lines(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Validate and store the current order lines; returns the valid ones."""
    out = out or work_location(spark, "ingest_order_lines")
    t = load_tables(spark, location)
    ingest.ingest_order_lines(t.order_lines, t.sales_orders, t.variants, out)
    return ingest.read_valid_lines(spark, out)


def quarantine_order_lines(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Validate and store the current order lines; returns the quarantined ones."""
    out = out or work_location(spark, "quarantine_order_lines")
    t = load_tables(spark, location)
    ingest.ingest_order_lines(t.order_lines, t.sales_orders, t.variants, out)
    return ingest.read_quarantine(spark, out)


def upsert_order_lines(
    spark: SparkSession, location: str, out: str | None = None, split_at="2024-07-01 00:00:00"
) -> DataFrame:
    """Build the current-line table from the lines written before ``split_at``, then
    merge all later lines into it by id; returns the merged table."""
    out = out or work_location(spark, "upsert_order_lines")
    lines = load_tables(spark, location).order_lines
    cut = ntz(split_at)
    ingest.write_current_lines(lines.where(F.col("write_date") < cut), out)
    ingest.merge_lines(lines.where(F.col("write_date") >= cut), out)
    return ingest.read_lines(spark, out)


def summary_of_bucketed_lines(
    spark: SparkSession, location: str, out: str | None = None, table: str | None = None, as_of=YEAR_END
) -> DataFrame:
    """Add the order lines to the bucketed ``table`` (a new one by default); returns the
    sales summary of all lines in it, for which they are not shuffled by id again."""
    table = table or new_run_id("order_lines_").replace("-", "_")
    t = load_tables(spark, location)
    bucketed.add_lines(t.order_lines, table, out or work_location(spark, "bucketed_lines"))
    p = ReportParams.of(as_of)
    return summary_output(report_measures(_sales_fact(t.with_order_lines(spark.table(table))), p, trailing=None))


def monthly_report_snapshots(
    spark: SparkSession, location: str, out: str | None = None, first_month="2023-01", last_month="2024-12"
) -> DataFrame:
    """Write the missing month-end snapshots of the report; returns every snapshot."""
    out = out or work_location(spark, "monthly_report_snapshots")
    t = load_tables(spark, location)
    snapshots.write_snapshots(t, out, history.month_ends(first_month, last_month))
    return snapshots.read_snapshots(spark, out)


def sales_summary_stream(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    as_of=YEAR_END,
    source: str | None = None,
    files_per_batch: int | None = None,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Maintain the sales summary from the order lines read as a stream; returns it
    once every available line has been processed."""
    out = out or work_location(spark, "sales_summary_stream")
    t = load_tables(spark, location)
    streaming.summary_stream(
        spark, t, ReportParams.of(as_of), source or dataset_glob(location, "order_lines"), out, files_per_batch, bucket_size
    )
    return streaming.read_summary(spark, out)


def trailing_averages_stream(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    as_of=YEAR_END,
    source: str | None = None,
    files_per_batch: int | None = None,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Maintain the trailing averages from the order lines read as a stream."""
    out = out or work_location(spark, "trailing_averages_stream")
    t = load_tables(spark, location)
    streaming.trailing_stream(
        spark, t, ReportParams.of(as_of), source or dataset_glob(location, "order_lines"), out, files_per_batch, bucket_size
    )
    return streaming.read_trailing(spark, out)


def session_close_report(spark: SparkSession, location: str) -> DataFrame:
    """Per till session: store, cashier, times, tickets, lines, units, gross, discounts, net."""
    return audits.session_close_report(load_tables(spark, location))


def basket_stats_by_store(spark: SparkSession, location: str) -> DataFrame:
    """Per store and sale date: tickets, lines, units, gross, lines per ticket, average ticket."""
    return audits.basket_stats_by_store(_sales_fact(load_tables(spark, location)))


def template_barcode_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Single-variant templates whose stored barcode differs from the variant's."""
    return audits.template_barcode_mismatches(load_tables(spark, location))


def category_tree_sales(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """The summary's sales rolled up the category tree, each category with its subtree."""
    t = load_tables(spark, location)
    summary = report_measures(_sales_fact(t), ReportParams.of(as_of), trailing=None)
    return categories.category_tree_sales(summary, t.categories)


def hourly_sales_profile(spark: SparkSession, location: str) -> DataFrame:
    """Tickets, lines, units and gross per store, weekday and hour of sale."""
    return audits.hourly_sales_profile(_sales_fact(load_tables(spark, location)))


def seller_ranking_by_store(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Sellers ranked by net sales within each store and month, with their share."""
    return audits.seller_ranking_by_store(_sales_fact(load_tables(spark, location)), ReportParams.of(as_of))


def stock_cover_days(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Days of stock on hand per template at the trailing daily unit rate."""
    return plans.stock_cover_days(load_tables(spark, location), ReportParams.of(as_of))


def margin_at_sale_prices(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """Cost and list margin of each summary row at the prices in force at each sale."""
    t = load_tables(spark, location)
    history = prices.read_price_history(spark, location)
    return margins.margin_at_sale_prices(_sales_fact(t), history, t.sales_orders, ReportParams.of(as_of))


def update_price_history(spark: SparkSession, location: str, out: str | None = None, as_of=YEAR_END) -> DataFrame:
    """Close the periods of changed prices and open new ones in the stored price history,
    which starts as the one among the input tables; returns it without its ids."""
    out = out or work_location(spark, "update_price_history")
    templates = load_tables(spark, location).templates
    prices.update_price_history(prices.read_price_history(spark, location), templates, to_datetime(as_of), out)
    return prices.read_stored_prices(spark, out).drop("id")


def closed_month_changes(spark: SparkSession, location: str, first_month="2023-01", last_month="2024-12") -> DataFrame:
    """Report rows of closed months that late or corrected order lines changed later."""
    return restatements.closed_month_changes(load_tables(spark, location), first_month, last_month)


def demand_forecast(spark: SparkSession, location: str, first_day="2024-12-02") -> DataFrame:
    """Units of each template forecast for the 30 days from ``first_day``."""
    return forecast.demand_forecast(_sales_fact(load_tables(spark, location)), date.fromisoformat(first_day))


def products_bought_together(spark: SparkSession, location: str, one_in: int = 1000) -> DataFrame:
    """Pairs of templates found together on at least one ticket in ``one_in``."""
    return baskets.products_bought_together(_sales_fact(load_tables(spark, location)), int(one_in))


def price_change_effect(spark: SparkSession, location: str, first="2023-01-01", end="2025-01-01") -> DataFrame:
    """Units a day before and after every price change, for sales from ``first`` to ``end``."""
    fact, history = _sales_fact(load_tables(spark, location)), prices.read_price_history(spark, location)
    return price_changes.price_change_effect(fact, history, to_datetime(first), to_datetime(end))


def bundle_price_effect(spark: SparkSession, location: str, first="2023-01-01", end="2025-01-01", one_in: int = 1000) -> DataFrame:
    """Units a day of the products often bought with one whose price changed, before and after."""
    fact, history = _sales_fact(load_tables(spark, location)), prices.read_price_history(spark, location)
    return price_changes.bundle_price_effect(fact, history, to_datetime(first), to_datetime(end), int(one_in))


def forecast_by_store(spark: SparkSession, location: str, first_day="2024-12-02") -> DataFrame:
    """Units of each template in each store forecast for the 30 days from ``first_day``."""
    return forecast.forecast_by_store(_sales_fact(load_tables(spark, location)), date.fromisoformat(first_day))


def replenishment_plan(spark: SparkSession, location: str, as_of=YEAR_END) -> DataFrame:
    """What to order of each product due for it, split among the stores by recent sales."""
    t, p = load_tables(spark, location), ReportParams.of(as_of)
    return retail.replenishment_plan(_sales_fact(t, period=p.window), t.product_stock, p)


def assortment_classes(spark: SparkSession, location: str) -> DataFrame:
    """The products of each store classed A, B or C by the net sales they carry."""
    return retail.assortment_classes(_sales_fact(load_tables(spark, location)))


def sales_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Spells without a sale that are too long for chance, per store and product."""
    return retail.sales_gaps(_sales_fact(load_tables(spark, location)))


def sales_level_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Days on which a product's daily sales in a store changed their level for good."""
    return level_shifts.level_shifts(_sales_fact(load_tables(spark, location)))


def unusual_refunds(spark: SparkSession, location: str) -> DataFrame:
    """Sellers with more refund tickets than chance explains."""
    return retail.unusual_refunds(_sales_fact(load_tables(spark, location)))


def store_period_stats(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Store one summary per store and day; returns the statistics of every calendar month
    as answered from the stored summaries."""
    table = VersionedTable(spark, out or work_location(spark, "store_period_stats"))
    table.commit(period_stats.daily_summaries(_sales_fact(load_tables(spark, location))))
    months = period_stats.period_stats(table.read(), F.trunc("day", "month").alias("month"))
    return months.select("store_id", "month", "tickets", "median_ticket", "p95_ticket", "products")
