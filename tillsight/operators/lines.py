"""Order-line versions.

The order-line extract holds every written version of a line: a line edited
after the sale appears again with the same ``id`` and a later
``write_date``, and extract retries repeat rows verbatim. The current state
of a line is its version with the latest ``write_date``; rows that share
``id`` and ``write_date`` are identical copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.schemas import ORDER_LINE_COLUMNS


def latest_versions(
    order_lines: DataFrame, key: str = "id", version: str = "write_date", within: Sequence[str] = ()
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Planned as a hash aggregate with a map-side partial step, so repeated
    copies of a row, however many, collapse inside each input task before
    the shuffle on ``key``; a hot group never reaches one reducer whole.
    Every column is taken with ``max_by`` on the version; because rows that
    tie on the latest version are identical, the picked values always come
    from one and the same row. Columns a caller does not use are pruned out
    of the aggregate by the optimizer.

    ``within`` names columns that depend on ``key`` alone. Rows that were brought
    together by these are reduced where they are, without another shuffle.
    """
    payload = [c for c in order_lines.columns if c not in (key, version, *within)]
    return order_lines.groupBy(*within, key).agg(
        *[F.max_by(c, version).alias(c) for c in payload],
        F.max(version).alias(version),
    ).select(*order_lines.columns)


def current_lines(order_lines: DataFrame) -> DataFrame:
    """The current version of every order line, all eight columns."""
    return latest_versions(order_lines.select(*ORDER_LINE_COLUMNS))
