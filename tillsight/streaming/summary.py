"""Summaries kept current by a streaming query.

Order lines are read as a file stream; :func:`line_changes` turns them into
signed changes; each micro-batch resolves its changes against the static
tables (orders, sessions, stores, sellers, products), sums them per output
key and stores these sums in a partition of its own, named after the
micro-batch. Readers add all partitions up. A micro-batch replayed after a
failure makes the same changes from the saved line state and overwrites its
partition, so stopping and restarting never counts a line twice or loses one.

The stored aggregate keeps, next to each sum, the count of non-null values
summed, so a sum whose values all went away (or were all null) reads as
null, exactly like a batch ``sum``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import line_discount, line_gross, net_amount, per_day
from tillsight.operators.fact import order_side, with_product_keys
from tillsight.params import ReportParams, ntz
from tillsight.sources.schemas import KEY, TABLE_SCHEMAS
from tillsight.sources.tables import Tables
from tillsight.streaming.versions import DEFAULT_BUCKET_SIZE, line_changes

_SUMS = ["lines", "n_gross", "n_units", "n_disc", "gross", "units", "disc"]


def resolve_changes(changes: DataFrame, t: Tables) -> DataFrame:
    """Signed per-line contributions of a batch of changes, with date and keys."""
    gross = line_gross()
    disc = line_discount(gross)
    sign = F.col("sign")
    # Negated rather than multiplied, which would round away decimals.
    signed = lambda amount: F.when(sign < 0, -amount).otherwise(amount)
    resolved = with_product_keys(changes.withColumnRenamed("product_id", "variant_id").join(order_side(t), "order_id"), t)
    return (
        resolved.select(
            "date_order",
            *KEY,
            "category_id",
            sign.cast("long").alias("lines"),
            F.when(gross.isNotNull(), sign).otherwise(0).cast("long").alias("n_gross"),
            F.when(F.col("qty").isNotNull(), sign).otherwise(0).cast("long").alias("n_units"),
            F.when(disc.isNotNull(), sign).otherwise(0).cast("long").alias("n_disc"),
            signed(gross).alias("gross"),
            signed(F.col("qty")).alias("units"),
            signed(disc).alias("disc"),
        )
    )


def _summed(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in _SUMS[:4]],
        *[F.sum(c).cast("decimal(38,11)").alias(c) for c in _SUMS[4:]],
    )


def _stream_batch(t: Tables, location: str, keys: Sequence[str], scope) -> callable:
    def apply(batch: DataFrame, batch_id: int) -> None:
        sums = _summed(resolve_changes(batch, t).where(scope), keys).withColumn("batch", F.lit(batch_id))
        writer = sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch").parquet(f"{location}/changes")

    return apply


def run_stream(
    spark: SparkSession,
    t: Tables,
    source: str,
    location: str,
    keys: Sequence[str],
    scope: Column,
    files_per_batch: int | None = None,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> None:
    """Process every order-line file available under ``source`` (a directory or
    glob of Parquet files, in arrival order) and stop. Progress is kept in
    ``{location}/checkpoint``; running again resumes from there and picks up
    new files only. ``bucket_size`` is the number of consecutive line ids
    whose state is kept together; it must stay the same across restarts."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["order_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    changes = line_changes(reader.parquet(source), bucket_size)
    query = (
        changes.writeStream.foreachBatch(_stream_batch(t, location, list(keys), scope))
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def summary_stream(
    spark, t: Tables, p: ReportParams, source: str, location: str, files_per_batch=None, bucket_size=DEFAULT_BUCKET_SIZE
) -> None:
    """Keep the sales summary (lines up to the cutoff) current at ``location``."""
    scope = F.col("date_order") <= ntz(p.cutoff)
    run_stream(spark, t, source, location, [*KEY, "category_id"], scope, files_per_batch, bucket_size)


def trailing_stream(
    spark, t: Tables, p: ReportParams, source: str, location: str, files_per_batch=None, bucket_size=DEFAULT_BUCKET_SIZE
) -> None:
    """Keep the trailing 30-day sums per store and template current at ``location``."""
    start, end = p.window_bounds()
    scope = F.col("date_order").between(start, end)
    run_stream(spark, t, source, location, ["store_id", "template_id"], scope, files_per_batch, bucket_size)


def _stored(spark: SparkSession, location: str, keys: Sequence[str]) -> DataFrame:
    """The changes of all micro-batches added up; keys without any line left are dropped."""
    longs, decimals = [*keys, *_SUMS[:4]], _SUMS[4:]
    schema = ", ".join([*(f"{c} long" for c in longs), *(f"{c} decimal(38,11)" for c in decimals)])
    return _summed(spark.read.schema(schema).parquet(f"{location}/changes"), keys).where(F.col("lines") > 0)


def _sum_or_null(name: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(name))


def read_summary(spark: SparkSession, location: str) -> DataFrame:
    """The maintained summary: key, category and the four measures as DOUBLE."""
    s = _stored(spark, location, [*KEY, "category_id"])
    gross, units, disc = _sum_or_null("gross", "n_gross"), _sum_or_null("units", "n_units"), _sum_or_null("disc", "n_disc")
    return s.select(
        *KEY,
        "category_id",
        gross.cast("double").alias("gross_sales"),
        units.cast("double").alias("units"),
        disc.cast("double").alias("discounts"),
        net_amount(gross, disc).cast("double").alias("net_sales"),
    )


def read_trailing(spark: SparkSession, location: str) -> DataFrame:
    """The maintained trailing averages per store and template."""
    s = _stored(spark, location, ["store_id", "template_id"])
    return s.select(
        "store_id",
        "template_id",
        per_day(_sum_or_null("gross", "n_gross")).alias("avg_daily_sales"),
        per_day(_sum_or_null("units", "n_units")).alias("avg_daily_units"),
    )
