"""Row filters of the report.

Two scopes must not be confused: the start date and the seller set restrict
only which lines make up report rows, while the trailing averages always
cover every seller's lines in the trailing window. The store filter and the
cutoff apply to both. An empty id set means "no filter".

Id sets are tuples (planned as an ``IN`` set) or, when large, a one-column
DataFrame of ids (planned as a left semi join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.params import ReportParams, ntz


def _is_frame(ids) -> bool:
    return isinstance(ids, DataFrame)


def until(fact: DataFrame, p: ReportParams) -> DataFrame:
    """Always-on inclusive cutoff: ``date_end`` if set, else ``as_of``."""
    return fact.where(F.col("date_order") <= ntz(p.cutoff))


def since_predicate(p: ReportParams) -> Column:
    """Inclusive start, or true when no start is set."""
    if p.date_begin is None:
        return F.lit(True)
    return F.col("date_order") >= ntz(p.date_begin)


def since(fact: DataFrame, p: ReportParams) -> DataFrame:
    return fact.where(since_predicate(p)) if p.date_begin is not None else fact


def member_predicate(column: str, ids) -> Column:
    """``column IN ids`` for a non-empty tuple, true for an empty one."""
    ids = tuple(ids or ())
    if not ids:
        return F.lit(True)
    return F.col(column).isin(list(ids))


def _for_ids(fact: DataFrame, column: str, ids) -> DataFrame:
    if _is_frame(ids):
        id_col = ids.columns[0]
        return fact.join(ids.select(F.col(id_col).alias(column)).distinct(), column, "left_semi")
    if not ids:
        return fact
    return fact.where(member_predicate(column, ids))


def for_sellers(fact: DataFrame, ids) -> DataFrame:
    """Lines of the chosen sellers; an empty set keeps everything."""
    return _for_ids(fact, "seller_id", ids)


def for_stores(fact: DataFrame, ids) -> DataFrame:
    """Lines of the chosen stores, matched on the store id; an empty set keeps everything."""
    return _for_ids(fact, "store_id", ids)


def sessions_of_stores(sessions: DataFrame, ids) -> DataFrame:
    """Till sessions whose store is in ``ids``: ``session_id, store_id``. An empty set gives no rows."""
    chosen = sessions.select(F.col("id").alias("session_id"), F.col("config_id").alias("store_id"))
    if _is_frame(ids):
        id_col = ids.columns[0]
        return chosen.join(ids.select(F.col(id_col).alias("store_id")).distinct(), "store_id", "left_semi").select(
            "session_id", "store_id"
        )
    if not ids:
        return chosen.where(F.lit(False))
    return chosen.where(F.col("store_id").isin(list(ids)))


def for_stores_legacy(fact: DataFrame, sessions: DataFrame, ids) -> DataFrame:
    """The historical store filter: keep lines whose *store* id equals the id of
    a *session* of the chosen stores. It usually selects other stores than the
    chosen ones; no such session gives no rows. Kept so old figures can be
    reproduced."""
    session_ids = sessions_of_stores(sessions, ids).select(F.col("session_id").alias("store_id")).distinct()
    return fact.join(session_ids, "store_id", "left_semi")


def in_trailing_window(p: ReportParams) -> Column:
    """Inclusive trailing window ``[as_of - 30 days, cutoff]``; empty when the cutoff
    lies before its start."""
    start, end = p.window_bounds()
    return F.col("date_order").between(start, end)
