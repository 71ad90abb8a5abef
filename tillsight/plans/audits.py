"""Operational and data-quality reports around the sales report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import net_amount
from tillsight.operators.fact import resolve_lines, sales_fact
from tillsight.operators.lines import current_lines
from tillsight.operators.filters import until
from tillsight.params import ReportParams
from tillsight.sources.tables import Tables


def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Lines, gross, units, discounts and net per store and calendar day with sales."""
    daily = fact.groupBy("store_id", F.to_date("date_order").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_gross").alias("gross_sales"),
        F.sum("qty").alias("units"),
        F.sum("line_discount").alias("discounts"),
    )
    return daily.select(
        "store_id",
        "sale_date",
        "lines",
        *[F.col(c).cast("double").alias(c) for c in ("gross_sales", "units", "discounts")],
        net_amount("gross_sales", "discounts").cast("double").alias("net_sales"),
    )


def refunds_by_store_seller(fact: DataFrame) -> DataFrame:
    """Refund lines (negative quantity), units returned and gross returned per store
    and seller; only current line versions count."""
    refunds = fact.where(F.col("qty") < 0)
    return refunds.groupBy("store_id", "seller_id").agg(
        F.count(F.lit(1)).alias("refund_lines"),
        (-F.sum("qty")).cast("double").alias("refund_units"),
        (-F.sum("line_gross")).cast("double").alias("refund_gross"),
    )


def discount_by_seller(fact: DataFrame, p: ReportParams) -> DataFrame:
    """Discount amount per seller, its share of gross sales and the discounted lines."""
    per_seller = until(fact, p).groupBy("seller_id").agg(
        F.sum("line_gross").alias("gross"),
        F.sum("line_discount").alias("disc"),
        F.count(F.when(F.col("discount") > 0, F.lit(1))).alias("discounted_lines"),
    )
    gross, disc = F.col("gross").cast("double"), F.col("disc").cast("double")
    return per_seller.select(
        "seller_id",
        gross.alias("gross_sales"),
        disc.alias("discounts"),
        F.when(F.col("gross") != 0, disc / gross).alias("discount_rate"),
        "discounted_lines",
    )


def late_line_arrivals(t: Tables) -> DataFrame:
    """Per store and sale date: lines, lines created more than 24 hours after the
    sale, and the largest delay in seconds (negative when a line predates its order)."""
    fact = resolve_lines(current_lines(t.order_lines), t, extra=["create_date"])
    delay = (F.col("create_date") - F.col("date_order")).cast("interval second").cast("long")
    return (
        fact.withColumn("_delay", delay)
        .groupBy("store_id", F.to_date("date_order").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("_delay") > 24 * 3600, F.lit(1))).alias("late_lines"),
            F.max("_delay").cast("long").alias("max_delay_seconds"),
        )
    )


def order_line_versions(order_lines: DataFrame) -> DataFrame:
    """Lines with more than one written version: version and row counts, first and
    last write time, and whether quantity or discount differs between the first and
    the last version (a change to or from null counts).

    One aggregate with a single distinct count: Spark pre-aggregates per line
    id and write time inside each input task, so repeated copies collapse
    before the one shuffle on the line id.
    """
    per_line = order_lines.groupBy("id").agg(
        F.count_distinct("write_date").alias("versions"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.min("write_date").alias("first_write_date"),
        F.max("write_date").alias("last_write_date"),
        F.min_by("qty", "write_date").alias("first_qty"),
        F.max_by("qty", "write_date").alias("last_qty"),
        F.min_by("discount", "write_date").alias("first_discount"),
        F.max_by("discount", "write_date").alias("last_discount"),
    )
    return per_line.where(F.col("versions") > 1).select(
        "id",
        "versions",
        "raw_rows",
        "first_write_date",
        "last_write_date",
        (~F.col("first_qty").eqNullSafe(F.col("last_qty"))).alias("qty_changed"),
        (~F.col("first_discount").eqNullSafe(F.col("last_discount"))).alias("discount_changed"),
    )


# The references checked before reports are built: (table, column, parent table, parent column).
REFERENCES = [
    ("order_lines", "order_id", "sales_orders", "id"),
    ("order_lines", "product_id", "variants", "id"),
    ("sales_orders", "session_id", "sessions", "id"),
    ("sales_orders", "user_id", "users", "id"),
    ("sessions", "config_id", "stores", "id"),
    ("sessions", "user_id", "users", "id"),
    ("users", "partner_id", "partners", "id"),
    ("variants", "product_tmpl_id", "templates", "id"),
    ("templates", "categ_id", "categories", "id"),
    ("categories", "parent_id", "categories", "id"),
    ("product_stock", "template_id", "templates", "id"),
]
KEY_COLUMNS = {
    "order_lines": "id",
    "sales_orders": "id",
    "sessions": "id",
    "stores": "id",
    "users": "id",
    "partners": "id",
    "variants": "id",
    "templates": "id",
    "categories": "id",
    "product_stock": "template_id",
}


def _row(check: str | Column, table: str, column: str, failing: DataFrame) -> DataFrame:
    return failing.select(
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows"),
    )


def source_integrity_checks(t: Tables) -> DataFrame:
    """One row per check over the raw rows (before version reduction):

    * ``duplicate_key``: rows of a table whose key value occurs more than once;
    * ``missing_parent``: rows whose non-null reference matches no parent id;
    * ``null_reference``: rows whose reference is null.

    Rows are counted per value first, with partial counts before the shuffle; only
    these counts meet the parent ids, so a product on a third of all lines is one row
    there. Null and dangling references of a column come from the same scan.
    """
    tables = {name: getattr(t, name) for name in KEY_COLUMNS}
    rows_per = lambda table, column: tables[table].groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for name, key in KEY_COLUMNS.items():
        repeated = rows_per(name, key).where("_ref is not null and n > 1")
        parts.append(_row("duplicate_key", name, key, repeated.agg(F.sum("n").alias("failing_rows"))))
    for table, column, parent, parent_key in REFERENCES:
        parents = tables[parent].select(F.col(parent_key).alias("_ref")).distinct().withColumn("_found", F.lit(True))
        counts = rows_per(table, column).join(parents, "_ref", "left").agg(
            F.sum(F.when(F.col("_ref").isNull(), F.col("n"))).alias("null_reference"),
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_found").isNull(), F.col("n"))).alias("missing_parent"),
        )
        checks = "stack(2, 'null_reference', null_reference, 'missing_parent', missing_parent) AS (check_name, failing_rows)"
        parts.append(_row(F.col("check_name"), table, column, counts.selectExpr(checks)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def session_close_report(t: Tables) -> DataFrame:
    """Per till session (one shift in one store): store, cashier, opening and
    closing time, tickets, lines, units, gross, discounts and net, for cash-up.

    Sales are the report's lines (current versions that resolve every link).
    Lines are summed per session with partial aggregation first; the session
    details are looked up afterwards, one row per session.
    """
    fact = sales_fact(t, with_session=True)
    per_session = fact.groupBy("session_id").agg(
        F.count_distinct("order_id").alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("units"),
        F.sum("line_gross").alias("gross"),
        F.sum("line_discount").alias("disc"),
    )
    sessions = t.sessions.select(
        F.col("id").alias("session_id"),
        F.col("config_id").alias("store_id"),
        F.col("user_id").alias("cashier_id"),
        "start_at",
        "stop_at",
    )
    return per_session.join(sessions, "session_id").select(
        "session_id",
        "store_id",
        "cashier_id",
        "start_at",
        "stop_at",
        "tickets",
        "lines",
        F.col("units").cast("double").alias("units"),
        F.col("gross").cast("double").alias("gross_sales"),
        F.col("disc").cast("double").alias("discounts"),
        net_amount("gross", "disc").cast("double").alias("net_sales"),
    )


def basket_stats_by_store(fact: DataFrame) -> DataFrame:
    """Per store and sale date: tickets, lines, units, gross, lines per ticket and
    average ticket value (gross per ticket)."""
    daily = fact.groupBy("store_id", F.to_date("date_order").alias("sale_date")).agg(
        F.count_distinct("order_id").alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("units"),
        F.sum("line_gross").alias("gross"),
    )
    return daily.select(
        "store_id",
        "sale_date",
        "tickets",
        "lines",
        F.col("units").cast("double").alias("units"),
        F.col("gross").cast("double").alias("gross_sales"),
        (F.col("lines") / F.col("tickets")).alias("lines_per_ticket"),
        (F.col("gross").cast("double") / F.col("tickets")).alias("avg_ticket"),
    )


def template_barcode_mismatches(t: Tables) -> DataFrame:
    """Templates with exactly one variant whose stored barcode is set but differs
    from that variant's barcode (a stale copy), with both values as stored and
    whether they agree once outer spaces are trimmed."""
    single = (
        t.variants.groupBy(F.col("product_tmpl_id").alias("template_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("variant_id"), F.max("barcode").alias("variant_barcode"))
        .where(F.col("n") == 1)
    )
    templates = t.templates.where(F.col("barcode").isNotNull()).select(
        F.col("id").alias("template_id"), F.col("barcode").alias("template_barcode")
    )
    return (
        templates.join(single, "template_id")
        .where(~F.col("template_barcode").eqNullSafe(F.col("variant_barcode")))
        .select(
            "template_id",
            "variant_id",
            "template_barcode",
            "variant_barcode",
            F.coalesce(F.trim("template_barcode") == F.trim("variant_barcode"), F.lit(False)).alias(
                "same_when_trimmed"
            ),
        )
    )


def hourly_sales_profile(fact: DataFrame) -> DataFrame:
    """Per store, ISO weekday (1 = Monday) and hour of the sale: tickets, lines,
    units and gross, to plan till staffing."""
    when = F.col("date_order")
    profile = fact.groupBy(
        "store_id",
        (F.weekday(when) + 1).alias("weekday"),
        F.hour(when).alias("hour"),
    ).agg(
        F.count_distinct("order_id").alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("units"),
        F.sum("line_gross").alias("gross"),
    )
    return profile.select(
        "store_id",
        "weekday",
        "hour",
        "tickets",
        "lines",
        F.col("units").cast("double").alias("units"),
        F.col("gross").cast("double").alias("gross_sales"),
    )


def seller_ranking_by_store(fact: DataFrame, p: ReportParams) -> DataFrame:
    """Sellers ranked by net sales within each store and calendar month (lines up to
    the cutoff), with their share of the store's net sales that month.

    Net sales follow the report: gross minus discounts, null when either sum
    is null; null nets rank last. The ranking window holds one row per seller
    of a store and month, however many lines a busy store has.
    """
    per_seller = until(fact, p).groupBy(
        "store_id", F.trunc(F.to_date("date_order"), "month").alias("month"), "seller_id"
    ).agg(F.sum("line_gross").alias("gross"), F.sum("line_discount").alias("disc"))
    net = net_amount("gross", "disc")
    w = Window.partitionBy("store_id", "month")
    ranked = per_seller.withColumn("net", net).select(
        "store_id",
        "month",
        "seller_id",
        F.col("net").cast("double").alias("net_sales"),
        F.rank().over(w.orderBy(F.col("net").desc_nulls_last())).alias("rank"),
        F.sum("net").over(w).alias("store_net"),
    )
    return ranked.select(
        "store_id",
        "month",
        "seller_id",
        "net_sales",
        "rank",
        F.when(F.col("store_net") != 0, F.col("net_sales") / F.col("store_net").cast("double")).alias("share"),
    )
