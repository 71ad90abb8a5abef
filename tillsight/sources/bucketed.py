"""Order lines kept in buckets by id, so that reports find their latest versions without
a shuffle.

All versions of a line lie in the same bucket, whichever extract brought them. Finding the
latest is then work within each bucket, where it would else send every stored line over the
network each time a report is computed. The lines are shuffled once, when they arrive.

The table is one of the session's catalog, which keeps the buckets' layout; it outlives
the session if the catalog does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.schemas import ORDER_LINE_COLUMNS


def add_lines(order_lines: DataFrame, table: str, location: str, buckets: int | None = None) -> None:
    """Append an extract to ``table``, which is made at ``location`` if there is none.

    A new table gets ``buckets`` buckets, by default as many as the session has shuffle
    partitions; later extracts keep to that number. Every extract adds one file to each
    bucket. One that was added twice changes no report, since its rows are copies.
    """
    spark = order_lines.sparkSession
    if spark.catalog.tableExists(table):
        buckets = bucket_count(spark, table)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = order_lines.select(*ORDER_LINE_COLUMNS).repartition(buckets, "id")
    lines.write.mode("append").format("parquet").option("path", location).bucketBy(buckets, "id").saveAsTable(table)


def bucket_count(spark: SparkSession, table: str) -> int:
    """The number of buckets of a stored table."""
    described = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    if described is None:
        raise ValueError(f"{table} is not stored in buckets")
    return int(described.data_type)
