"""Report rows of closed months that late or corrected order lines changed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.fact import resolve_lines
from tillsight.sources.schemas import ORDER_LINE_COLUMNS
from tillsight.sources.tables import Tables

GROUP = ["month", "store_id", "seller_id", "template_id"]


def closed_month_changes(t: Tables, first_month: str, last_month: str) -> DataFrame:
    """Per month, store, seller and template whose lines differ between the close of the
    month and now: lines added, removed and edited, and the sums of both states.

    The closed state holds the order lines written before the next month began. A
    version of a line belongs to the month of its own order, so it is compared with the
    close of that month only: it was in the closed state if it was written before the
    close and the next version was not. All months therefore take one pass.
    """
    lines = t.order_lines.select(*ORDER_LINE_COLUMNS).dropDuplicates(["id", "write_date"])
    following = F.lead("write_date").over(Window.partitionBy("id").orderBy("write_date"))
    versions = resolve_lines(lines.withColumn("replaced_at", following), t, extra=("write_date", "replaced_at"))
    month = F.trunc(F.to_date("date_order"), "month")
    close = F.add_months("month", 1).cast("timestamp_ntz")
    replaced = F.col("replaced_at")
    states = (
        versions.withColumn("month", month)
        .where(F.col("month").between(*(F.lit(f"{m}-01").cast("date") for m in (first_month, last_month))))
        .withColumn("closed", (F.col("write_date") < close) & (replaced.isNull() | (replaced >= close)))
        .withColumn("current", replaced.isNull())
        .where("closed OR current")
    )
    sums = {"gross": "line_gross", "units": "qty", "discounts": "line_discount"}
    # Lines that are alike in both states need no row of their own: only changed ones keep their id.
    changed = F.when(F.col("closed") != F.col("current"), F.col("line_id"))
    per_line = states.groupBy(*GROUP, changed.alias("changed_line")).agg(
        F.bool_or("closed").alias("was"),
        F.bool_or("current").alias("is"),
        *[F.sum(F.when(F.col(s), F.col(c))).alias(f"{s}_{name}") for name, c in sums.items() for s in ("closed", "current")],
    )
    has_id = F.col("changed_line").isNotNull()
    return per_line.groupBy(*GROUP).agg(
        F.count_if(has_id & ~F.col("was")).alias("added_lines"),
        F.count_if(has_id & ~F.col("is")).alias("removed_lines"),
        F.count_if(has_id & F.col("was") & F.col("is")).alias("edited_lines"),
        *[
            F.coalesce(F.sum(f"{s}_{name}").cast("double"), F.lit(0.0)).alias(f"{s}_{name}")
            for name in sums
            for s in ("closed", "current")
        ],
    ).where("added_lines + removed_lines + edited_lines > 0")
