"""Stored report, exports, ingest, merge and snapshots: round trips and reruns."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import build_tables
from tests.golden import AS_OF, fixture_rows
from tillsight.operators import browse
from tillsight.operators.lines import current_lines
from tillsight.params import ReportParams, ntz
from tillsight.plans.report import build_report, report_output
from tillsight.sources import export, ingest, snapshots
from tillsight.sources.report_store import read_report, refresh_report
from tillsight.sources.schemas import ORDER_LINE_COLUMNS, REPORT_COLUMNS


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    return build_tables(spark, fixture_rows())


@pytest.fixture(scope="module")
def awkward_tables(spark):
    # Names made up for the test: delimiters, quotes, line breaks, padding,
    # accents, an empty name and a missing one.
    rows = fixture_rows()
    rows["stores"] = [
        {"id": 1, "name": 'North, "Main"\nDock'},
        {"id": 2, "name": "  Sur  "},
        {"id": 3, "name": None},
    ]
    rows["partners"] = [{"id": 70, "name": "Ñandú Café"}, {"id": 80, "name": ""}]
    rows["templates"][0]["name"] = "Coffee ,,, \"dark\" \r\n roast"
    rows["templates"][1]["barcode"] = " 7702001 "
    return build_tables(spark, rows)


def test_refresh_replaces_whole_report(spark, tables, scratch):
    location = f"{scratch}/report"
    full = report_output(build_report(tables, ReportParams.of(AS_OF)))
    store_1 = report_output(build_report(tables, ReportParams.of(AS_OF, store_ids=[1])))
    refresh_report(full, location)
    assert as_set(read_report(spark, location)) == as_set(full)
    refresh_report(store_1, location)
    stored = read_report(spark, location)
    assert stored.columns == REPORT_COLUMNS
    assert as_set(stored) == as_set(store_1)
    assert stored.count() == store_1.count()


def test_stopped_refresh_leaves_previous_report(spark, tables, scratch):
    location = f"{scratch}/report"
    full = report_output(build_report(tables, ReportParams.of(AS_OF)))
    refresh_report(full, location)
    # rows written by a run that stopped before committing
    full.limit(1).write.parquet(f"{location}/versions/version=vstopped")
    assert as_set(read_report(spark, location)) == as_set(full)


def test_refresh_with_empty_report(spark, tables, scratch):
    location = f"{scratch}/report"
    refresh_report(report_output(build_report(tables, ReportParams.of(AS_OF))), location)
    empty = report_output(build_report(tables, ReportParams.of(AS_OF, store_ids=[3])))
    refresh_report(empty, location)
    assert read_report(spark, location).count() == 0


@pytest.mark.parametrize("rows_per_file", [None, 1])
def test_export_round_trip(spark, awkward_tables, scratch, rows_per_file):
    report = build_report(awkward_tables, ReportParams.of(AS_OF))
    view = browse.export_view(report, awkward_tables)
    path = f"{scratch}/export"
    export.export_report(report, awkward_tables, path, rows_per_file=rows_per_file)
    back = export.read_export(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in view.schema]
    assert sorted(back.collect()) == sorted(view.collect())
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    if rows_per_file:
        assert len(files) == view.count()
    with open(f"{path}/{files[0]}", encoding="utf-8") as handle:
        assert handle.readline().strip() == ",".join(browse.EXPORT_COLUMNS)


def test_parquet_export_round_trip(spark, awkward_tables, scratch):
    report = build_report(awkward_tables, ReportParams.of(AS_OF))
    path = f"{scratch}/export"
    export.export_report(report, awkward_tables, path, fmt="parquet")
    back = export.read_export(spark, path, fmt="parquet")
    assert sorted(back.collect()) == sorted(browse.export_view(report, awkward_tables).collect())


def test_export_is_in_store_order(spark, tables, scratch):
    report = build_report(tables, ReportParams.of(AS_OF))
    path = f"{scratch}/export"
    export.export_report(report, tables, path, rows_per_file=1)
    back = export.read_export(spark, path).orderBy("line_no").collect()
    view = browse.export_view(report, tables).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == list(range(1, len(view) + 1))
    assert back == view


def test_empty_export_writes_header(spark, tables, scratch):
    report = build_report(tables, ReportParams.of(AS_OF, store_ids=[3]))
    path = f"{scratch}/export"
    export.export_report(report, tables, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert files
    with open(f"{path}/{files[0]}", encoding="utf-8") as handle:
        assert handle.read().strip() == ",".join(browse.EXPORT_COLUMNS)
    assert export.read_export(spark, path).count() == 0


def test_export_by_store(spark, awkward_tables, scratch):
    report = build_report(awkward_tables, ReportParams.of(AS_OF))
    path = f"{scratch}/by_store"
    export.export_by_store(report, awkward_tables, path, rows_per_file=1)
    assert sorted(d for d in os.listdir(path) if not d.startswith(("_", "."))) == ["store_id=1", "store_id=2"]
    back = export.read_export_by_store(spark, path)
    view = browse.export_view(report, awkward_tables)
    assert back.count() == view.count()
    for store in (1, 2):
        mine = back.where(F.col("store_id") == store).orderBy("line_no").collect()
        assert [r["line_no"] for r in mine] == list(range(1, len(mine) + 1))
    assert sorted(tuple(r)[2:] for r in back.collect()) == sorted(tuple(r)[1:] for r in view.collect())


def test_ingest_sets_aside_invalid_lines(spark, scratch):
    rows = fixture_rows()
    # made-up broken lines: no quantity, no price, a discount typo, unknown order and variant
    base = dict(rows["order_lines"][1])
    rows["order_lines"] += [
        dict(base, id=90, qty=None),
        dict(base, id=91, price_unit=None, discount=D("500")),
        dict(base, id=92, discount=D("-1")),
        dict(base, id=93, order_id=999),
        dict(base, id=94, product_id=9999),
        dict(base, id=95, discount=None),
    ]
    t = build_tables(spark, rows)
    location = f"{scratch}/lines"
    ingest.ingest_order_lines(t.order_lines, t.sales_orders, t.variants, location)
    valid = ingest.read_valid_lines(spark, location)
    quarantine = ingest.read_quarantine(spark, location)
    reasons = {r["id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {
        90: "null_qty",
        91: "null_price",
        92: "discount_out_of_range",
        93: "missing_order",
        94: "missing_product",
    }
    valid_ids = {r["id"] for r in valid.collect()}
    all_ids = {r["id"] for r in t.order_lines.select("id").distinct().collect()}
    assert valid_ids.isdisjoint(reasons) and valid_ids | set(reasons) == all_ids
    first = as_set(valid)
    ingest.ingest_order_lines(t.order_lines, t.sales_orders, t.variants, location)
    assert as_set(ingest.read_valid_lines(spark, location)) == first


def test_merge_by_line_id(spark, tables, scratch):
    lines = tables.order_lines
    cut = ntz("2024-03-05 00:00:00")
    location = f"{scratch}/current"
    ingest.write_current_lines(lines.where(F.col("write_date") < cut), location)
    batch = lines.where(F.col("write_date") >= cut)
    ingest.merge_lines(batch, location)
    expected = as_set(current_lines(lines))
    assert as_set(ingest.read_lines(spark, location).select(*ORDER_LINE_COLUMNS)) == expected
    ingest.merge_lines(batch, location)
    assert as_set(ingest.read_lines(spark, location)) == expected


def test_a_merge_rewrites_touched_id_ranges_only(spark, tables, scratch):
    lines, location = tables.order_lines, f"{scratch}/current"
    with pytest.raises(FileNotFoundError):
        ingest.merge_lines(lines, location)
    ingest.write_current_lines(lines.where("id < 6"), location, ids_per_range=2)
    with pytest.raises(FileExistsError):
        ingest.write_current_lines(lines, location)
    files = lambda: {(r, f) for r, _, names in os.walk(location) for f in names if f.endswith(".parquet")}
    before = files()
    ingest.merge_lines(lines.where("id in (4, 7)"), location)
    gone = {os.path.basename(folder) for folder, _ in before - files()}
    assert gone == {"id_range=2"} and {os.path.basename(folder) for folder, _ in files() - before} == {"id_range=2", "id_range=3"}
    assert as_set(ingest.read_lines(spark, location)) == as_set(current_lines(lines.where("id < 6 or id = 7")))
    after = files()
    ingest.merge_lines(lines.where("id < 0"), location)
    assert files() == after


def test_snapshots_resume_and_replace(spark, tables, scratch):
    location = f"{scratch}/snapshots"
    months = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31), date(2024, 4, 30)]
    assert snapshots.write_snapshots(tables, location, months[:2]) == months[:2]
    # a run that stopped before committing leaves rows nobody reads
    snapshots.snapshot_report(tables, months[2:3]).write.partitionBy("snapshot_date").parquet(
        f"{location}/runs/run=rstopped"
    )
    assert snapshots.write_snapshots(tables, location, months, snapshots_per_job=1) == months[2:]
    assert snapshots.write_snapshots(tables, location, months) == []
    assert snapshots.write_snapshots(tables, location, months, rerun=[months[3]]) == [months[3]]
    stored = snapshots.read_snapshots(spark, location)
    expected = snapshots.snapshot_report(tables, months)
    assert sorted(stored.collect()) == sorted(expected.collect())
    per_date = {r["snapshot_date"]: r["count"] for r in stored.groupBy("snapshot_date").count().collect()}
    assert per_date[date(2024, 3, 31)] == report_output(build_report(tables, ReportParams.of("2024-04-01 00:00:00"))).count()


def test_snapshot_equals_report_as_of_month_start(spark, tables):
    snap = snapshots.snapshot_report(tables, [date(2024, 3, 31)]).drop("snapshot_date")
    report = report_output(build_report(tables, ReportParams.of("2024-04-01 00:00:00")))
    assert sorted(snap.collect()) == sorted(report.collect())
