"""Streaming upkeep: lines arrive over several files, with corrections, exact
repeats, stale versions and late lines; stopping and restarting from the
saved progress must give the batch result."""

from __future__ import annotations

import os
from datetime import timedelta
from decimal import Decimal as D

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import build_tables
from tests.golden import AS_OF, fixture_rows
from tillsight.operators.fact import sales_fact
from tillsight.operators.summary import report_measures, summary_output, trailing_averages
from tillsight.params import ReportParams
from tillsight.streaming import summary, versions
from tillsight.streaming.summary import read_summary, read_trailing, summary_stream, trailing_stream

LINE_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("order_id", pa.int64()),
        ("product_id", pa.int64()),
        ("qty", pa.decimal128(12, 3)),
        ("price_unit", pa.decimal128(14, 4)),
        ("discount", pa.decimal128(5, 2)),
        ("create_date", pa.timestamp("us")),
        ("write_date", pa.timestamp("us")),
    ]
)


def arrivals() -> list[list[dict]]:
    """The fixture's lines split into four arrival files, with history added."""
    lines = fixture_rows(with_history=False)["order_lines"]
    by_id = {line["id"]: line for line in lines}
    later = timedelta(hours=1)
    corrected_3 = dict(by_id[3], qty=D("2"), write_date=by_id[3]["write_date"] + later)
    corrected_8 = dict(by_id[8], discount=D("10"), write_date=by_id[8]["write_date"] + later)
    stale_5 = dict(by_id[5], qty=D("77"), write_date=by_id[5]["write_date"] - later)
    return [
        [by_id[1], by_id[2], by_id[3], by_id[8]],
        [by_id[4], by_id[7], dict(by_id[1]), corrected_3],
        [by_id[5], by_id[6], corrected_8],
        [stale_5, dict(corrected_3)],
    ]


def write_arrival(folder: str, index: int, rows: list[dict]) -> None:
    path = f"{folder}/lines-{index:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=LINE_SCHEMA), path)
    os.utime(path, (1_700_000_000 + index * 10, 1_700_000_000 + index * 10))


def batch_result(spark, upto: int):
    rows = fixture_rows(with_history=False)
    rows["order_lines"] = [line for part in arrivals()[:upto] for line in part]
    return build_tables(spark, rows)


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("bucket_size", [1, 3, 4096])
def test_summary_stream_restarts_without_double_counting(spark, scratch, bucket_size):
    source, out = f"{scratch}/incoming", f"{scratch}/summary"
    os.makedirs(source)
    p = ReportParams.of(AS_OF)
    static = build_tables(spark, fixture_rows(with_history=False))
    parts = arrivals()
    for i in range(2):
        write_arrival(source, i, parts[i])
    summary_stream(spark, static, p, source, out, files_per_batch=1, bucket_size=bucket_size)
    expected = summary_output(report_measures(sales_fact(batch_result(spark, 2)), p, trailing=None))
    assert as_set(read_summary(spark, out)) == as_set(expected)
    for i in range(2, 4):
        write_arrival(source, i, parts[i])
    summary_stream(spark, static, p, source, out, files_per_batch=1, bucket_size=bucket_size)
    expected = summary_output(report_measures(sales_fact(batch_result(spark, 4)), p, trailing=None))
    assert as_set(read_summary(spark, out)) == as_set(expected)
    summary_stream(spark, static, p, source, out, files_per_batch=1, bucket_size=bucket_size)
    assert as_set(read_summary(spark, out)) == as_set(expected)
    stored = {name for name in os.listdir(f"{out}/changes") if name.startswith("batch=")}
    assert stored <= {f"batch={i}" for i in range(4)}, "a micro-batch stores its own changes only"


def test_trailing_stream_matches_batch(spark, scratch):
    source, out = f"{scratch}/incoming", f"{scratch}/trailing"
    os.makedirs(source)
    p = ReportParams.of(AS_OF)
    static = build_tables(spark, fixture_rows(with_history=False))
    for i, part in enumerate(arrivals()):
        write_arrival(source, i, part)
    trailing_stream(spark, static, p, source, out, files_per_batch=2)
    expected = trailing_averages(sales_fact(batch_result(spark, 4)), p)
    got = {(r[0], r[1]): (r[2], r[3]) for r in read_trailing(spark, out).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in expected.collect()}
    assert got.keys() == want.keys()
    for key, (sales, units) in want.items():
        assert abs(got[key][0] - sales) < 1e-9 and abs(got[key][1] - units) < 1e-9


def test_stream_stopped_between_storing_and_saving_progress(spark, scratch, monkeypatch):
    source, out = f"{scratch}/incoming", f"{scratch}/summary"
    os.makedirs(source)
    p = ReportParams.of(AS_OF)
    static = build_tables(spark, fixture_rows(with_history=False))
    for i, part in enumerate(arrivals()):
        write_arrival(source, i, part)
    stream_batch = summary._stream_batch

    def store_and_stop(*args):
        def apply(batch, batch_id):
            stream_batch(*args)(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

        return apply

    with monkeypatch.context() as stopping:
        stopping.setattr(summary, "_stream_batch", store_and_stop)
        with pytest.raises(Exception, match="stopped"):
            summary_stream(spark, static, p, source, out, files_per_batch=1)
    summary_stream(spark, static, p, source, out, files_per_batch=1)
    expected = summary_output(report_measures(sales_fact(batch_result(spark, 4)), p, trailing=None))
    assert as_set(read_summary(spark, out)) == as_set(expected)


def test_state_of_a_range_is_one_binary_value():
    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    def apply(ids, version, qty):
        columns = dict(id=ids, order_id=7, product_id=8, qty=qty, price_unit=2, discount=0, write_date=pd.Timestamp(version))
        return [tuple(r) for out in versions._changes((0,), iter([pd.DataFrame(columns)]), state) for r in out[["id", "qty", "sign"]].to_numpy()]

    state = State()
    assert apply([1, 2, 2], "2024-01-02", 5) == [(1, 5, 1), (2, 5, 1)]
    assert [len(value) for value in state.get] == [2 * 7 * 8], "seven numbers per line"
    assert apply([2], "2024-01-01", 6) == [], "an older version changes nothing"
    assert apply([2], "2024-01-03", 6) == [(2, 5, -1), (2, 6, 1)]
