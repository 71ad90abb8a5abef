"""Where jobs read streams from and write their working tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.versioned import new_run_id


def dataset_glob(location: str, name: str) -> str:
    """A glob matching the ``{name}.parquet`` dataset under ``location``, whether
    it is one file or a folder of part files. File streams need a folder or a
    glob rather than a single file path."""
    return f"{location.rstrip('/')}/{name}.parque[t]"


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output on the cluster's shared storage: under
    the session's ``spark.checkpoint.dir`` (or the checkpoint directory set on
    its context), which every executor can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{name}: no output location given and spark.checkpoint.dir is not set; "
            "pass a location on shared storage"
        )
    return f"{base.rstrip('/')}/tillsight/{new_run_id(name + '-')}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in a fresh folder on the cluster's shared storage
    and read back: computed once, safe from lost executors, and of a size that
    Spark knows when it plans the joins that follow."""
    location = work_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
