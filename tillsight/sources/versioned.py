"""A table location whose whole content is replaced by committing versions.

Each write goes to a fresh folder ``{location}/versions/version=<id>``;
only when that write job has committed is a row appended to
``{location}/manifest``. Readers take the newest committed version, so a
run that stops half-way leaves the previous complete table readable and
never exposes partial or mixed rows. Nothing is deleted: superseded
versions stay until an operator removes them, which also gives readers of
an older version time to finish.

The table is meant for one writer at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

MANIFEST_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("version", StringType(), False),
        StructField("tag", StringType(), True),
        StructField("committed_at", TimestampNTZType(), True),
    ]
)


def utc_now() -> datetime:
    """Current UTC time, naive, in whole seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def new_run_id(prefix: str) -> str:
    """A unique, sortable folder id that never parses as a number or date."""
    return f"{prefix}{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, schema: StructType, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.
    Any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class VersionedTable:
    """Versions of one table under ``location`` (shared storage)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.manifest_path = f"{self.location}/manifest"
        self.versions_path = f"{self.location}/versions"

    def _manifest(self) -> DataFrame | None:
        return read_if_present(self.spark, MANIFEST_SCHEMA, self.manifest_path)

    def latest(self) -> tuple[int, str, str | None] | None:
        """``(seq, version, tag)`` of the newest committed version, or None."""
        manifest = self._manifest()
        if manifest is None:
            return None
        row = manifest.orderBy(F.col("seq").desc()).select("seq", "version", "tag").first()
        return None if row is None else (row["seq"], row["version"], row["tag"])

    def commit(self, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None) -> str:
        """Write ``df`` as a new version, then make it current. Returns the version id."""
        latest = self.latest()
        seq = 1 if latest is None else latest[0] + 1
        version = new_run_id("v")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.versions_path}/version={version}")
        entry = self.spark.createDataFrame(
            [(seq, version, tag, utc_now())], MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version

    def read(self, schema: StructType | None = None, version: str | None = None) -> DataFrame:
        """The rows of the current version, or of the one named."""
        if version is None:
            latest = self.latest()
            if latest is None:
                raise FileNotFoundError(f"no committed version under {self.location}")
            version = latest[1]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.versions_path}/version={version}")
