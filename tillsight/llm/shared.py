"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def beside(docs: DataFrame, text_col: str, added: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the columns ``added``, which replace columns of those names. ``work``
    adds them to a frame of ``row`` and ``text`` alone, so that no name it uses on the way
    can clash with a column of ``docs``."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    frame = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))
    return work(frame).select("row.*", *added)
