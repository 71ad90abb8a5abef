"""Loading raw order-line extracts into a current, validated table, and merging
batches of new and changed lines into a stored table by line id.

Validation runs on the current version of each line (the latest
``write_date``), never on superseded ones. The first rule a line breaks is
its quarantine reason:

* ``null_qty``: no quantity;
* ``null_price``: no unit price;
* ``discount_out_of_range``: a discount below 0 or above 100 (none is fine);
* ``missing_order``: its order is not in the orders table;
* ``missing_product``: its variant is not in the variants table.

The validated table is written once, partitioned by ``status`` (``valid`` or
``quarantined``), as a new version of a :class:`VersionedTable`; valid lines
and the quarantine are its two partitions, so one job writes both and a
rerun over the same input writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillsight.operators.lines import current_lines, latest_versions
from tillsight.sources.locations import written
from tillsight.sources.schemas import ORDER_LINE_COLUMNS, TABLE_SCHEMAS
from tillsight.sources.versioned import VersionedTable, read_if_present

IDS_PER_RANGE = 4_000_000  # lines, some 100 MB
FILES_PER_RANGE = 4
STORED_SCHEMA = StructType([*TABLE_SCHEMAS["order_lines"].fields, StructField("ids_per_range", LongType()), StructField("id_range", LongType())])
QUARANTINE_REASONS = ["null_qty", "null_price", "discount_out_of_range", "missing_order", "missing_product"]


def validate_lines(order_lines: DataFrame, sales_orders: DataFrame, variants: DataFrame) -> DataFrame:
    """Current lines with ``reason``: the first rule broken, null when valid."""
    current = current_lines(order_lines)
    orders = sales_orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_order"))
    products = variants.select(F.col("id").alias("product_id"), F.lit(True).alias("_product"))
    checked = current.join(orders, "order_id", "left").join(products, "product_id", "left")
    rules = [
        F.col("qty").isNull(),
        F.col("price_unit").isNull(),
        F.col("discount").isNotNull() & ((F.col("discount") < 0) | (F.col("discount") > 100)),
        F.col("_order").isNull(),
        F.col("_product").isNull(),
    ]
    reason = F.lit(None).cast("string")
    for rule, name in reversed(list(zip(rules, QUARANTINE_REASONS))):
        reason = F.when(rule, F.lit(name)).otherwise(reason)
    return checked.select(*ORDER_LINE_COLUMNS, reason.alias("reason"))


def ingest_order_lines(order_lines: DataFrame, sales_orders: DataFrame, variants: DataFrame, location: str) -> str:
    """Validate the current lines and store them, valid and quarantined, at ``location``."""
    checked = validate_lines(order_lines, sales_orders, variants).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )
    return VersionedTable(order_lines.sparkSession, location).commit(checked, partition_by=["status"])


def _stored(spark: SparkSession, location: str) -> DataFrame:
    return VersionedTable(spark, location).read()


def read_valid_lines(spark: SparkSession, location: str) -> DataFrame:
    """The valid current lines of the last ingest, eight columns."""
    return _stored(spark, location).where(F.col("status") == "valid").select(*ORDER_LINE_COLUMNS)


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """The quarantined current lines of the last ingest, with their reason."""
    return _stored(spark, location).where(F.col("status") == "quarantined").select(*ORDER_LINE_COLUMNS, "reason")


def in_ranges(lines: DataFrame, ids_per_range: int) -> DataFrame:
    """``lines`` with the range of ids that each belongs to."""
    range_of = F.coalesce(F.floor(F.col("id") / ids_per_range), F.lit(0))
    return lines.withColumns({"ids_per_range": F.lit(ids_per_range), "id_range": range_of})


def latest_by_file(lines: DataFrame, ids_per_range: int) -> DataFrame:
    """The latest version of every line, placed as the table stores it.

    All versions of a line belong to the same file, so the one shuffle that forms the
    files also brings them together.
    """
    placed = in_ranges(lines.select(*ORDER_LINE_COLUMNS), ids_per_range)
    placed = placed.withColumn("file", F.pmod(F.xxhash64("id"), F.lit(FILES_PER_RANGE))).repartition("id_range", "file")
    return latest_versions(placed, within=("ids_per_range", "id_range", "file")).drop("file")


def _write_ranges(lines: DataFrame, ids_per_range: int, location: str) -> None:
    """Replace the ranges that ``lines`` have rows in; all others stay untouched."""
    writer = latest_by_file(lines, ids_per_range).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("ids_per_range", "id_range").parquet(location)


def write_current_lines(order_lines: DataFrame, location: str, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Store the latest version of every line of ``order_lines`` as a new table at ``location``."""
    if read_if_present(order_lines.sparkSession, STORED_SCHEMA, location) is not None:
        raise FileExistsError(f"{location} already holds order lines; merge into them")
    _write_ranges(order_lines, ids_per_range, location)


def merge_lines(batch: DataFrame, location: str) -> None:
    """Merge a batch of new and changed lines into the stored table by line id.

    For every id in the batch its latest version replaces the stored row when newer, or is
    inserted when the id is new; other ids keep their row. Applying a batch again changes
    nothing, because a version never replaces one at least as new.

    The table is partitioned by ranges of ids. Ids are handed out as sales happen, so a
    batch touches few ranges; only these are read and written. Spark puts them in place
    once all are written. A merge that stops while it does so is run again. One merge runs
    at a time.
    """
    spark = batch.sparkSession
    stored = read_if_present(spark, STORED_SCHEMA, location)
    width = None if stored is None else stored.select("ids_per_range").first()
    if width is None:
        raise FileNotFoundError(f"no order-line table under {location}")
    changed = written(in_ranges(batch.select(*ORDER_LINE_COLUMNS), width[0]), "changed-lines")
    touched = [r[0] for r in changed.select("id_range").distinct().collect()]  # folders of the table
    kept = stored.where(F.col("id_range").isin(touched)).select(*ORDER_LINE_COLUMNS)
    _write_ranges(kept.unionByName(changed.select(*ORDER_LINE_COLUMNS)), width[0], location)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """The stored order-line table."""
    return spark.read.schema(STORED_SCHEMA).parquet(location).select(*ORDER_LINE_COLUMNS)
