"""Stored and searched reports are totalled like fresh ones; category trees of any depth."""

from __future__ import annotations

from itertools import permutations
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.conftest import build_tables
from tests.golden import AS_OF, fixture_rows
from tillsight import jobs
from tillsight.operators import browse
from tillsight.params import ReportParams
from tillsight.plans.categories import category_ancestors
from tillsight.plans.report import build_report, report_output
from tillsight.sources.report_store import read_report, refresh_report
from tillsight.sources.versioned import VersionedTable


def rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.na.fill(-1).collect())


def test_totals_of_stored_and_found_rows_equal_those_of_the_fresh_report(spark, scratch):
    t = build_tables(spark, fixture_rows())
    fresh = build_report(t, ReportParams.of(AS_OF))
    refresh_report(report_output(fresh), f"{scratch}/report")
    stored = read_report(spark, f"{scratch}/report")
    assert rounded(browse.report_totals(stored)) == rounded(browse.report_totals(fresh))
    assert rounded(browse.group_report(stored, "store_id")) == rounded(browse.group_report(fresh, "store_id"))
    store = fresh.first().store_id
    found = browse.found_rows(stored, t, stores=[str(store)])
    assert found.count() and rounded(browse.report_totals(found)) == rounded(browse.report_totals(fresh.where(f"store_id = {store}")))
    for order in permutations(["category_id", "template_id", "store_id"]):
        totals = browse.nested_totals(stored, order).collect()
        assert {r.depth for r in totals} == {0, 1, 2, 3}
        for depth in range(4):
            assert sum(r.report_rows for r in totals if r.depth == depth) == fresh.count()
    assert browse.nested_totals(browse.found_rows(stored, t, stores=["nowhere"]), ["store_id"]).count() == 0


def test_export_takes_the_filters_of_the_report(spark, data_dir, scratch):
    location = f"{data_dir}/sf0.001"
    chosen = {"date_begin": "2024-07-01 00:00:00", "store_ids": (1, 3, 10), "seller_ids": None}
    exported = jobs.export_report(spark, location, f"{scratch}/export", **chosen)
    listed = jobs.list_view(spark, location, **chosen)
    assert 0 < exported.count() == listed.count() < jobs.list_view(spark, location).count()
    assert [r.line_no for r in exported.orderBy("line_no").collect()] == list(range(1, exported.count() + 1))
    assert {r.store_id for r in listed.collect()} <= {1, 3, 10}


def test_deep_category_trees_and_missing_parents(spark):
    rows = [(i, i - 1 if i > 1 else None) for i in range(1, 71)] + [(100, 999), (200, 201), (201, 200)]
    pairs = {(r.category_id, r.ancestor_id): r.depth for r in category_ancestors(spark.createDataFrame(rows, "id long, parent_id long")).collect()}
    want = {(i, j): i - j for i in range(1, 71) for j in range(1, i + 1)}
    assert pairs == want | {(100, 100): 0, (200, 200): 0, (201, 201): 0, (200, 201): 1, (201, 200): 1}


def test_an_unreadable_manifest_is_an_error(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table")
    assert table.latest() is None
    Path(table.manifest_path).mkdir(parents=True)
    Path(table.manifest_path, "part-0.parquet").write_text("not a Parquet file, made up for the test")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.latest()
