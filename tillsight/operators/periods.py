"""Order lines that a period can need, found before their versions are reduced.

Reducing versions shuffles the order lines by id. A report of a few weeks needs few
of them, but they cannot be picked by order alone: a newer version may have moved the
line to another order, and then the older one must not count. So whole ranges of line
ids are picked: those in which any version belongs to an order of the period. All
versions of a line share its range, hence none is lost.

Ids are handed out as sales happen, so a period lies in few ranges. A range is all ids that
are equal but for their last bits, as few bits as keep the number of ranges with ids
in bounds. So gaps between ids cost nothing: tills or branches that number their
sales in blocks of their own leave large ones. Were ids random, nothing would be pruned
and results would be the same.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.params import ntz
from tillsight.sources.tables import Tables

RANGES = 1_000_000  # with ids in a table, at most; so many numbers are broadcast


def id_ranges(table: DataFrame) -> Callable[[str], Column]:
    """Gives the range that a column of ids of ``table`` lies in."""
    bits = range(0, 64, 4)
    ranges = table.agg(*[F.approx_count_distinct(F.shiftright("id", b)) for b in bits]).first()
    width = next((b for b, n in zip(bits, ranges) if n <= RANGES), 63)
    return lambda ids: F.coalesce(F.shiftright(ids, width), F.lit(-1))


def lines_of_period(t: Tables, first: datetime, last: datetime) -> DataFrame:
    """All versions of every order line that any version puts in an order dated from
    ``first`` to ``last`` (inclusive), and of lines with ids close to theirs."""
    order_range, line_range = id_ranges(t.sales_orders), id_ranges(t.order_lines)
    orders = t.sales_orders.where(F.col("date_order").between(ntz(first), ntz(last)))
    orders = orders.select(order_range("id").alias("near_range")).distinct()
    near = t.order_lines.join(F.broadcast(orders), order_range("order_id") == F.col("near_range"), "left_semi")
    ranges = near.select(line_range("id").alias("near_range")).distinct()
    return t.order_lines.join(F.broadcast(ranges), line_range("id") == F.col("near_range"), "left_semi")
