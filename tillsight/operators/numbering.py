"""Consecutive row numbers in a sort order, computed without a single task.

A global ``row_number()`` window moves every row into one partition. Here
the rows are range-partitioned and sorted instead; each partition counts
its rows, a running sum over those counts (one row per partition, so its
size is bounded by the partition count) gives each partition's offset, and
every row adds its index within the partition. The sorted rows are
checkpointed first so that counting and numbering read the very same
partitioning, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _require_checkpoint_dir(df: DataFrame) -> None:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        location = spark.conf.get("spark.checkpoint.dir", None)
        if not location:
            raise RuntimeError(
                "numbering rows needs a checkpoint directory on shared storage: "
                "set spark.checkpoint.dir for the session"
            )
        spark.sparkContext.setCheckpointDir(location)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "line_no",
    restart_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order_by`` order,
    restarting at 1 for each value of ``restart_by``.

    ``restart_by`` + ``order_by`` must identify rows (a unique sort key), so
    the numbering is deterministic.
    """
    restart_by = list(restart_by)
    sort_cols = restart_by + [c for c in order_by if c not in restart_by]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _require_checkpoint_dir(df)
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part", *restart_by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("_pos").alias("_first"),
    )
    w = Window.partitionBy(*restart_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    numbered = ranged.join(
        F.broadcast(offsets.select("_part", *restart_by, "_offset", "_first")), ["_part", *restart_by]
    ).withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
    return numbered.drop("_part", "_pos", "_offset", "_first")
