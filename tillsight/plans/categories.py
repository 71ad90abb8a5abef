"""Sales rolled up the category tree.

Categories form a tree through ``parent_id`` (names are paths such as
``Todos / Bebidas / Aguas``), while report rows carry only the template's
own category. The ancestor closure of the category table (each category
paired with itself and every ancestor) is built by self-joins of that small
dimension, each doubling the steps covered, until no new pair appears; a
dangling parent ends a path, and a cycle ends like any other path. Sales are
first summed per leaf category, so the join with the closure touches one
row per category and ancestor, however large the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import net_amount


def category_ancestors(categories: DataFrame) -> DataFrame:
    """``category_id, ancestor_id, depth``: every category with itself (depth 0)
    and each of its ancestors (depth = steps up) that ``categories`` has."""
    ids = categories.select(F.col("id").alias("parent_id"))
    steps = categories.join(ids, "parent_id", "left_semi").select("id", "parent_id", F.lit(1).alias("depth"))
    pairs = categories.select("id", F.col("id").alias("parent_id"), F.lit(0).alias("depth")).unionByName(steps)
    pairs = pairs.toDF("category_id", "ancestor_id", "depth")
    known = -1
    while (count := pairs.count()) != known:
        known = count
        onward = pairs.toDF("ancestor_id", "farther_id", "more")
        pairs = (
            pairs.join(onward, "ancestor_id")
            .groupBy("category_id", F.col("farther_id").alias("ancestor_id"))
            .agg(F.min(F.col("depth") + F.col("more")).alias("depth"))
            .checkpoint()
        )
    return pairs


def category_tree_sales(summary: DataFrame, categories: DataFrame) -> DataFrame:
    """Report measures per category including every descendant category.

    ``summary`` holds exact report measures with ``category_id``. Output per
    category that has sales in its subtree: its name and parent, the number
    of report rows, units, gross, discounts and net (sums skip nulls; net is
    null when gross or discounts is).
    """
    per_leaf = summary.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("units").alias("units"),
        F.sum("gross_sales").alias("gross"),
        F.sum("discounts").alias("disc"),
    )
    rolled = (
        per_leaf.join(category_ancestors(categories), "category_id")
        .groupBy("ancestor_id")
        .agg(
            F.sum("rows").alias("report_rows"),
            F.sum("units").alias("units"),
            F.sum("gross").alias("gross"),
            F.sum("disc").alias("disc"),
        )
    )
    names = categories.select(F.col("id").alias("ancestor_id"), F.col("name").alias("category_name"), "parent_id")
    return rolled.join(names, "ancestor_id", "left").select(
        F.col("ancestor_id").alias("category_id"),
        "category_name",
        "parent_id",
        "report_rows",
        F.col("units").cast("double").alias("units"),
        F.col("gross").cast("double").alias("gross_sales"),
        F.col("disc").cast("double").alias("discounts"),
        net_amount("gross", "disc").cast("double").alias("net_sales"),
    )
