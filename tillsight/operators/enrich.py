"""Lookups that complete report rows: product prices and barcode, stock and
reorder levels, display names, and a barcode taken from a template's only
variant.

Lookups run after aggregation, so they touch one row per report key rather
than one per order line, and each is a left join on a unique dimension key:
a lookup never changes the number of report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import list_margin, total_cost
from tillsight.sources.schemas import STOCK_COLUMNS
from tillsight.sources.tables import Tables


def with_product(report: DataFrame, templates: DataFrame) -> DataFrame:
    """Adds the template's current ``unit_cost`` (standard price), ``list_price``
    and stored ``barcode``, then ``total_cost`` and ``list_margin``.

    Cost and margin use today's template prices whatever was charged, and
    whenever the sale happened; :mod:`tillsight.plans.margins` uses those of the time.
    """
    product = templates.select(
        F.col("id").alias("template_id"),
        F.col("standard_price").alias("unit_cost"),
        "list_price",
        "barcode",
    )
    return (
        report.join(product, "template_id", "left")
        .withColumn("total_cost", total_cost())
        .withColumn("list_margin", list_margin())
    )


def with_stock(report: DataFrame, product_stock: DataFrame, columns=tuple(STOCK_COLUMNS)) -> DataFrame:
    """Adds the template's stock and reorder levels (``columns``, by default all
    seven); all null without a stock row.

    Stock belongs to the template, not to a store or date, so every row of a
    template carries the same values.
    """
    stock = product_stock.select(F.col("template_id"), *columns)
    return report.join(stock, "template_id", "left")


def with_reorder(report: DataFrame, product_stock: DataFrame) -> DataFrame:
    """Adds only the reorder rule count, minimum and maximum of the template."""
    return with_stock(report, product_stock, ("reorder_rules", "reorder_min", "reorder_max"))


def with_names(report: DataFrame, t: Tables) -> DataFrame:
    """Adds store, seller (the partner of the seller's user), product and category
    names exactly as stored; names are not unique and never identify rows."""
    stores = t.stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    sellers = t.users.select(F.col("id").alias("seller_id"), "partner_id").join(
        t.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("seller_name")),
        "partner_id",
        "left",
    ).select("seller_id", "seller_name")
    products = t.templates.select(F.col("id").alias("template_id"), F.col("name").alias("product_name"))
    categories = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (
        report.join(stores, "store_id", "left")
        .join(sellers, "seller_id", "left")
        .join(products, "template_id", "left")
        .join(categories, "category_id", "left")
    )


def variant_barcodes(t: Tables) -> DataFrame:
    """For every template: its only variant's barcode as stored ('' when null),
    or '' when it has no variant or several."""
    per_template = t.variants.groupBy(F.col("product_tmpl_id").alias("template_id")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.max("barcode").alias("barcode"),
    )
    return (
        t.templates.select(F.col("id").alias("template_id"))
        .join(per_template, "template_id", "left")
        .select(
            "template_id",
            F.when(F.col("variants") == 1, F.coalesce(F.col("barcode"), F.lit(""))).otherwise(F.lit("")).alias(
                "variant_barcode"
            ),
        )
    )
