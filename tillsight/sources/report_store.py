"""The stored report: refreshed whole on every run, read back with its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from tillsight.sources.versioned import VersionedTable


def refresh_report(report: DataFrame, location: str) -> str:
    """Replace the stored report at ``location`` with ``report`` (the published
    21 columns). Readers see either the previous or the new report, whole."""
    table = VersionedTable(report.sparkSession, location)
    return table.commit(report.select(*REPORT_COLUMNS))


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """The current stored report, with the declared report schema."""
    return VersionedTable(spark, location).read(REPORT_SCHEMA).select(*REPORT_COLUMNS)
