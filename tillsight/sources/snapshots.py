"""A dated history of the report: one cumulative snapshot per month end.

Layout under ``location``:

* ``sums/run=<id>``: what each month adds, from one pass over the sales; every
  snapshot of the run is built from it;
* ``runs/run=<id>/snapshot_date=<date>/``: the rows each run wrote;
* ``commits/``: one row per snapshot a run completed, appended only after
  that run's write job has committed.

A snapshot is readable only once committed, and readers take the latest
commit of each date, so rerunning a snapshot replaces it whole and a run
that stopped part-way leaves nothing half-visible. A rerun computes only
the snapshots that are not committed yet (plus any asked for again), so
after a stop the work resumes where it ended. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from tillsight.operators.enrich import with_product, with_stock
from tillsight.operators.fact import sales_fact
from tillsight.plans.history import snapshot_measures, snapshot_sums, spread_snapshots
from tillsight.plans.report import report_output
from tillsight.sources.schemas import REPORT_COLUMNS
from tillsight.sources.tables import Tables
from tillsight.sources.versioned import new_run_id, read_if_present, utc_now

COMMIT_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType(), False),
        StructField("run", StringType(), False),
        StructField("seq", LongType(), False),
        StructField("committed_at", TimestampNTZType(), True),
    ]
)


def _commits(spark: SparkSession, location: str) -> DataFrame | None:
    return read_if_present(spark, COMMIT_SCHEMA, f"{location}/commits")


def committed_snapshots(spark: SparkSession, location: str) -> set[date]:
    """Dates of the snapshots already committed (at most one row per month)."""
    commits = _commits(spark, location)
    if commits is None:
        return set()
    return {r["snapshot_date"] for r in commits.select("snapshot_date").distinct().collect()}


def snapshot_report(t: Tables, snapshot_dates: Iterable[date], sums: DataFrame | None = None) -> DataFrame:
    """The full report as of every month end in ``snapshot_dates``: ``snapshot_date``
    then the published report columns. ``sums`` are the stored monthly sums, if any."""
    sums = snapshot_sums(sales_fact(t)) if sums is None else sums
    spans = snapshot_measures(sums, sorted(snapshot_dates))
    spans = with_stock(with_product(spans, t.templates), t.product_stock)
    return report_output(spread_snapshots(spans), leading=("snapshot_date",))


def write_snapshots(
    t: Tables,
    location: str,
    snapshot_dates: Iterable[date],
    rerun: Iterable[date] = (),
    snapshots_per_job: int = 12,
) -> list[date]:
    """Write the snapshots of ``snapshot_dates`` that are not committed yet, and
    those in ``rerun`` again. Returns the dates written.

    Snapshots are written in chronological groups of ``snapshots_per_job``:
    each group is one distributed job followed by its commit, so a stop loses
    at most one group's work.
    """
    spark = t.order_lines.sparkSession
    location = location.rstrip("/")
    wanted = sorted(set(snapshot_dates))
    done = committed_snapshots(spark, location) - set(rerun)
    todo = [d for d in wanted if d not in done]
    commits = _commits(spark, location)
    seq = 0 if commits is None else (commits.agg(F.max("seq")).first()[0] or 0)
    if todo:
        monthly = snapshot_sums(sales_fact(t))
        stored = f"{location}/sums/run={new_run_id('s')}"
        monthly.write.parquet(stored)
        sums = spark.read.schema(monthly.schema).parquet(stored)
    for start in range(0, len(todo), snapshots_per_job):
        group = todo[start : start + snapshots_per_job]
        run = new_run_id("r")
        rows = snapshot_report(t, group, sums)
        rows.write.mode("errorifexists").partitionBy("snapshot_date").parquet(f"{location}/runs/run={run}")
        seq += 1
        now = utc_now()
        entries = spark.createDataFrame([(d, run, seq, now) for d in group], COMMIT_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{location}/commits")
    return todo


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Every committed snapshot (its latest run), with ``snapshot_date`` first."""
    location = location.rstrip("/")
    commits = _commits(spark, location)
    if commits is None:
        raise FileNotFoundError(f"no committed snapshot under {location}")
    latest = commits.groupBy("snapshot_date").agg(F.max_by("run", "seq").alias("run"))
    rows = spark.read.option("basePath", f"{location}/runs").parquet(f"{location}/runs")
    return rows.join(F.broadcast(latest), ["run", "snapshot_date"]).select("snapshot_date", *REPORT_COLUMNS)
