"""The price history: which list price and cost each template had, and when.

A period is in force from ``valid_from`` up to, not including, ``valid_to``; without an
end it is still in force. Periods of a template may overlap or leave gaps. Of those in
force at some time, the one that began last counts, and of two that began together the
one with the higher id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.params import ntz
from tillsight.sources.schemas import PRICE_HISTORY_SCHEMA
from tillsight.sources.versioned import VersionedTable

PRICES = ["list_price", "standard_price"]


def read_price_history(spark: SparkSession, location: str) -> DataFrame:
    """The price history among the input tables."""
    return spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(f"{location.rstrip('/')}/price_history.parquet")


def in_force(at: Column, valid_from="valid_from", valid_to="valid_to") -> Column:
    """Whether a period is in force at the time ``at``."""
    begins, ends = (F.col(c) if isinstance(c, str) else c for c in (valid_from, valid_to))
    return (begins <= at) & (ends.isNull() | (ends > at))


def changed_prices(history: DataFrame, templates: DataFrame, at: datetime) -> DataFrame:
    """``template_id`` and current prices of the templates whose prices are not those
    recorded for the time ``at``, or that have none recorded."""
    recorded = history.where(in_force(ntz(at))).groupBy("template_id").agg(
        F.max_by(F.struct(*PRICES), F.struct("valid_from", "id")).alias("recorded")
    )
    same = [F.col(c).eqNullSafe(F.col(f"recorded.{c}")) for c in PRICES]
    return (
        templates.select(F.col("id").alias("template_id"), *PRICES)
        .join(recorded, "template_id", "left")
        .where(F.col("recorded").isNull() | ~(same[0] & same[1]))
        .drop("recorded")
    )


def with_changes(history: DataFrame, changed: DataFrame, at: datetime) -> DataFrame:
    """The history in which the open periods of changed templates end at ``at`` and new
    ones with their current prices begin. Other rows stay as they are."""
    highest = history.agg(F.max("id")).first()[0] or 0
    lowest = changed.agg(F.min("template_id")).first()[0] or 0
    closing = changed.select("template_id", F.lit(True).alias("changed"))
    closed = history.join(closing, "template_id", "left").withColumn(
        "valid_to", F.when(F.col("changed") & in_force(ntz(at)), ntz(at)).otherwise(F.col("valid_to"))
    )
    # Template ids are unique, so ids counted on from the highest one are too.
    opened = changed.select(
        (F.col("template_id") - F.lit(lowest) + F.lit(highest + 1)).alias("id"),
        "template_id",
        *PRICES,
        ntz(at).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    columns = PRICE_HISTORY_SCHEMA.fieldNames()
    return closed.select(*columns).unionByName(opened.select(*columns))


def update_price_history(history: DataFrame, templates: DataFrame, at: datetime, location: str) -> None:
    """Bring the price history stored at ``location`` up to date with the templates; the
    first time it starts from ``history``. Without changed prices nothing is written."""
    table = VersionedTable(history.sparkSession, location)
    new = table.latest() is None
    stored = history if new else read_stored_prices(history.sparkSession, location)
    changed = changed_prices(stored, templates, at)
    if new or not changed.isEmpty():
        table.commit(with_changes(stored, changed, at))


def read_stored_prices(spark: SparkSession, location: str) -> DataFrame:
    """The price history stored at ``location``."""
    return VersionedTable(spark, location).read(PRICE_HISTORY_SCHEMA)
