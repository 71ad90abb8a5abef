"""Delimited-text export of the report, and reading it back in order.

The export is written by the executors, one file per range of rows, so no
file or row passes through the driver. Rows are numbered in export order
first (see :mod:`tillsight.operators.numbering`); each task then writes its
range sorted by that number, so the files concatenated in name order list
the rows in export order. Text is UTF-8 with one header line per file; a
field holding the delimiter, a quote or a line break is quoted, and quotes
are doubled, so standard tools read it back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tillsight.operators.browse import EXPORT_COLUMNS, EXPORT_ORDER, EXPORT_SORT, export_output, export_rows
from tillsight.operators.numbering import number_rows
from tillsight.sources.tables import Tables

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # The export fills every null before writing, so no field is meant to read
    # as null; by default an empty quoted string would (it equals nullValue).
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

EXPORT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ("barcode", "store", "product", "seller")]
    + [StructField(c, IntegerType() if c == "reorder_rules" else DoubleType(), True) for c in EXPORT_ORDER]
)


def _numbered_export(report: DataFrame, t: Tables, restart_by: Sequence[str] = ()) -> DataFrame:
    return number_rows(export_rows(report, t), EXPORT_SORT, restart_by=restart_by)


def export_report(
    report: DataFrame, t: Tables, path: str, fmt: str = "csv", rows_per_file: int | None = None
) -> None:
    """Write the report's export layout to ``path`` (which must not exist).

    ``fmt="csv"`` writes delimited text without ``line_no`` (the order of the
    files and rows carries it); ``fmt="parquet"`` keeps ``line_no`` as a
    column, for tools that read Parquet.
    """
    numbered = _numbered_export(report, t)
    if fmt == "parquet":
        out = export_output(numbered).sortWithinPartitions("line_no")
        writer = out.write.mode("errorifexists")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(path)
        return
    if fmt != "csv":
        raise ValueError(f"unknown export format {fmt!r}")
    out = export_output(numbered).sortWithinPartitions("line_no").select(*EXPORT_COLUMNS)
    writer = out.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.csv(path)


def export_by_store(report: DataFrame, t: Tables, path: str, rows_per_file: int | None = None) -> None:
    """Write one folder per store under ``path`` (``store_id=<id>``), each with
    that store's rows in export order and its own header lines."""
    numbered = _numbered_export(report, t, restart_by=["store_id"])
    out = (
        export_output(numbered, leading=("store_id", "line_no"))
        .sortWithinPartitions("store_id", "line_no")
        .select("store_id", *EXPORT_COLUMNS)
    )
    writer = out.write.mode("errorifexists").options(**WRITE_OPTIONS).partitionBy("store_id")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.csv(path)


def _positions(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Adds ``line_no``: the row's position in its ``group``, files in name order.

    Every file is read whole by one task (multi-line records make text files
    unsplittable), so row ids rise within a file. File offsets come from a
    running sum over one row per file.
    """
    group = list(group)
    tagged = rows.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    files = tagged.groupBy(*group, "_file").agg(F.count(F.lit(1)).alias("_rows"))
    in_file = Window.partitionBy(*group, "_file").orderBy("_pos")
    w = Window.partitionBy(*group).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    return (
        tagged.join(offsets.select(*group, "_file", "_offset"), [*group, "_file"])
        .withColumn("line_no", (F.col("_offset") + F.row_number().over(in_file)).cast("long"))
        .drop("_file", "_pos", "_offset")
    )


def read_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read an export back: ``line_no`` then the exported columns, typed."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("line_no", *EXPORT_COLUMNS)
    rows = spark.read.options(**READ_OPTIONS).schema(EXPORT_SCHEMA).csv(path)
    return _positions(rows, []).select("line_no", *EXPORT_COLUMNS)


def read_export_by_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a per-store export back: ``store_id`` from the folder name, then
    ``line_no`` restarting in each folder, then the exported columns."""
    schema = StructType([*EXPORT_SCHEMA.fields, StructField("store_id", StringType(), True)])
    rows = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    rows = rows.withColumn("store_id", F.col("store_id").cast("long"))
    return _positions(rows, ["store_id"]).select("store_id", "line_no", *EXPORT_COLUMNS)
