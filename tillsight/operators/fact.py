"""The sales fact: current order lines resolved to date, store, seller,
template and category.

A line is kept only when every link resolves: its order exists, the order
has a seller (user) whose partner exists, the order's session exists and
belongs to an existing store, the variant exists and its template and the
template's category exist. Lines failing any link are dropped, and
:func:`dropped_lines` tells which link failed first.

Join plan: the order side (orders with session, store, seller and partner)
is joined to the lines on ``order_id``, then each catalog table (variant,
template, category) on its own key. All are plain equi-joins and no
broadcast is forced: Spark broadcasts a side only when its estimated or,
with adaptive execution, measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and sort-merges it otherwise, so
dimensions that grow with the data (orders, sessions, variants) are never
shipped whole to every task by assumption. Adaptive skew-join handling
splits hot join keys such as a product on a tenth of all lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import line_discount, line_gross
from tillsight.operators.lines import current_lines
from tillsight.operators.periods import lines_of_period
from tillsight.params import ntz
from tillsight.sources.tables import Tables

FACT_COLUMNS = [
    "line_id",
    "order_id",
    "date_order",
    "store_id",
    "seller_id",
    "variant_id",
    "template_id",
    "category_id",
    "qty",
    "price_unit",
    "discount",
    "line_gross",
    "line_discount",
]


def order_side(t: Tables) -> DataFrame:
    """Orders with a resolvable session, store, seller and partner.

    Existence-only links (store, partner) are semi joins: they never
    multiply rows and keep the optimizer's size estimate at the orders' size.
    """
    orders = t.sales_orders.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("order_id"),
        "date_order",
        "session_id",
        F.col("user_id").alias("seller_id"),
    )
    sessions = t.sessions.select(F.col("id").alias("session_id"), F.col("config_id").alias("store_id"))
    stores = t.stores.select(F.col("id").alias("store_id"))
    users = t.users.select(F.col("id").alias("seller_id"), "partner_id")
    partners = t.partners.select(F.col("id").alias("partner_id"))
    return (
        orders.join(sessions, "session_id")
        .join(stores, "store_id", "left_semi")
        .join(users, "seller_id")
        .join(partners, "partner_id", "left_semi")
        .select("order_id", "date_order", "session_id", "store_id", "seller_id")
    )


def with_product_keys(lines: DataFrame, t: Tables) -> DataFrame:
    """Resolve ``variant_id`` to ``template_id`` and ``category_id``, dropping lines
    whose variant, template or category does not exist.

    Each dimension is joined to the lines on its own (a star join), so every
    join sees that table's real size: small catalogs are broadcast and large
    ones sort-merged, instead of one pre-joined catalog whose estimated size
    would be the product of the three tables.
    """
    variants = t.variants.select(F.col("id").alias("variant_id"), F.col("product_tmpl_id").alias("template_id"))
    templates = t.templates.select(F.col("id").alias("template_id"), F.col("categ_id").alias("category_id"))
    categories = t.categories.select(F.col("id").alias("category_id"))
    return (
        lines.join(variants, "variant_id")
        .join(templates, "template_id")
        .join(categories, "category_id", "left_semi")
    )


def resolve_lines(
    lines: DataFrame, t: Tables, extra: Sequence[str] = (), with_session: bool = False
) -> DataFrame:
    """Inner-join order lines (already one row per line) to orders and catalog.

    ``line_gross`` and ``line_discount`` stay exact DECIMALs here; ``extra``
    order-line columns (such as ``create_date``) are carried along, and the
    order's ``session_id`` when ``with_session`` is set.
    """
    extra = list(extra)
    fact = lines.select(
        F.col("id").alias("line_id"),
        "order_id",
        F.col("product_id").alias("variant_id"),
        "qty",
        "price_unit",
        "discount",
        *extra,
    ).join(order_side(t), "order_id")
    fact = with_product_keys(fact, t)
    gross = line_gross()
    return fact.select(
        *FACT_COLUMNS[:-2],
        gross.alias("line_gross"),
        line_discount(gross).alias("line_discount"),
        *extra,
        *(["session_id"] if with_session else []),
    )


def sales_fact(t: Tables, with_session: bool = False, period: tuple[datetime, datetime] | None = None) -> DataFrame:
    """One row per current order line that survives the report's joins (exact amounts).

    With ``period`` only lines of orders from its first to its last time are given,
    and most other lines are left out before any shuffle.
    """
    if period is None:
        return resolve_lines(current_lines(t.order_lines), t, with_session=with_session)
    fact = resolve_lines(current_lines(lines_of_period(t, *period)), t, with_session=with_session)
    return fact.where(F.col("date_order").between(*map(ntz, period)))


def fact_output(fact: DataFrame) -> DataFrame:
    """The fact as handed out: line amounts as DOUBLE."""
    return fact.select(
        *FACT_COLUMNS[:-2],
        F.col("line_gross").cast("double").alias("line_gross"),
        F.col("line_discount").cast("double").alias("line_discount"),
    )


DROP_REASONS = [
    "missing_order",
    "missing_session",
    "missing_store",
    "null_seller",
    "missing_seller",
    "missing_partner",
    "missing_variant",
    "missing_template",
    "missing_category",
]


def _first_missing(checks: dict[str, Column]) -> Column:
    """The name of the first check that holds, or null."""
    return F.coalesce(*[F.when(check, F.lit(name)) for name, check in checks.items()])


def dropped_lines(t: Tables) -> DataFrame:
    """Current lines that the fact's inner joins drop, with the first link that fails.

    What an order or a variant lacks is found once per order and per variant, so the
    lines are joined twice only, and lines without an order never meet in one task
    on a null key. The reason is the first that applies in the order of
    ``DROP_REASONS``. Together with :func:`sales_fact` this partitions the current
    line ids.
    """
    missing = lambda marker: F.col(marker).isNull()
    marked = lambda df, key, marker, *more: df.select(F.col("id").alias(key), *more, F.lit(True).alias(marker))
    sessions = marked(t.sessions, "session_id", "_session", F.col("config_id").alias("store_id")).join(
        marked(t.stores, "store_id", "_store"), "store_id", "left"
    )
    users = marked(t.users, "user_id", "_seller", "partner_id").join(
        marked(t.partners, "partner_id", "_partner"), "partner_id", "left"
    )
    templates = marked(t.templates, "product_tmpl_id", "_template", F.col("categ_id").alias("category_id")).join(
        marked(t.categories, "category_id", "_category"), "category_id", "left"
    )
    orders = t.sales_orders.select(F.col("id").alias("order_id"), "session_id", "user_id")
    orders = orders.join(sessions, "session_id", "left").join(users, "user_id", "left")
    order_checks = {
        "missing_session": missing("_session"),
        "missing_store": missing("_store"),
        "null_seller": missing("user_id"),
        "missing_seller": missing("_seller"),
        "missing_partner": missing("_partner"),
    }
    variants = t.variants.select(F.col("id").alias("product_id"), "product_tmpl_id").join(templates, "product_tmpl_id", "left")
    variant_checks = {"missing_template": missing("_template"), "missing_category": missing("_category")}
    lines = current_lines(t.order_lines).select(F.col("id").alias("line_id"), "order_id", "product_id")
    return (
        lines.join(orders.select("order_id", F.lit(True).alias("_order"), _first_missing(order_checks).alias("_order_lacks")), "order_id", "left")
        .join(variants.select("product_id", F.lit(True).alias("_variant"), _first_missing(variant_checks).alias("_variant_lacks")), "product_id", "left")
        .select(
            "line_id",
            "order_id",
            "product_id",
            F.coalesce(
                F.when(missing("_order"), F.lit("missing_order")),
                "_order_lacks",
                F.when(missing("_variant"), F.lit("missing_variant")),
                "_variant_lacks",
            ).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
