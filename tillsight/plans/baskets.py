"""Products that are often bought on the same ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.locations import written


def products_bought_together(fact: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of templates found together on at least one ticket in ``one_in``, with the
    tickets of both and of each, and the lift: how many times more often they meet than
    they would by chance. Refunds do not count, and a ticket counts a template once.

    A pair is never more frequent than its rarer template, so templates below the
    threshold are left out before pairs are formed. Those that remain are at most
    ``one_in`` times the templates of an average ticket, however many products there
    are; this bounds the pairs of even the longest ticket.
    """
    tickets = written(fact.where("qty > 0").select("order_id", "template_id").distinct(), "tickets")
    all_tickets = tickets.select("order_id").distinct().count()
    frequent = tickets.groupBy("template_id").agg(F.count(F.lit(1)).alias("tickets")).where(
        F.col("tickets") * one_in >= all_tickets
    )
    baskets = tickets.join(frequent, "template_id", "left_semi").groupBy("order_id").agg(
        F.collect_list("template_id").alias("basket")
    )
    pairs = baskets.select("basket", F.explode("basket").alias("template_a")).select(
        "template_a", F.explode(F.filter("basket", lambda other: other > F.col("template_a"))).alias("template_b")
    )
    both = pairs.groupBy("template_a", "template_b").agg(F.count(F.lit(1)).alias("tickets_both")).where(
        F.col("tickets_both") * one_in >= all_tickets
    )
    of = lambda side: frequent.select(F.col("template_id").alias(f"template_{side}"), F.col("tickets").alias(f"tickets_{side}"))
    by_chance = F.col("tickets_a").cast("double") * F.col("tickets_b")
    return both.join(of("a"), "template_a").join(of("b"), "template_b").select(
        "template_a",
        "template_b",
        "tickets_both",
        "tickets_a",
        "tickets_b",
        (F.col("tickets_both").cast("double") * F.lit(all_tickets) / by_chance).alias("lift"),
    )
