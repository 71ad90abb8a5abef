"""The bundle of input tables and how it is loaded."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The ten input tables of the report, as lazy DataFrames."""

    order_lines: DataFrame
    sales_orders: DataFrame
    sessions: DataFrame
    stores: DataFrame
    users: DataFrame
    partners: DataFrame
    variants: DataFrame
    templates: DataFrame
    categories: DataFrame
    product_stock: DataFrame

    def with_order_lines(self, order_lines: DataFrame) -> "Tables":
        """The same bundle over another order-line DataFrame (a batch, a stream)."""
        return replace(self, order_lines=order_lines)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one input table, ``{location}/{name}.parquet``, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, location: str) -> Tables:
    """Scan every input table under ``location`` with its declared schema.

    Scans are lazy; only the columns and rows a job needs are read, because
    Spark prunes columns and pushes filters into the Parquet scan.
    """
    return Tables(**{name: read_table(spark, location, name) for name in TABLE_SCHEMAS})
