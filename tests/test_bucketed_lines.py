"""Order lines in buckets: same results, extracts added one by one, no shuffle by id."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import frame_differences
from tillsight import jobs
from tillsight.operators.lines import current_lines
from tillsight.sources.bucketed import add_lines, bucket_count
from tillsight.sources.tables import load_tables


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_summary_is_that_of_plain_lines(spark, data_dir, scratch, data):
    location = f"{data_dir}/{data}"
    found = jobs.summary_of_bucketed_lines(spark, location, f"{scratch}/lines")
    floats = [f.name for f in found.schema.fields if f.dataType.typeName() == "double"]
    assert frame_differences(found.toPandas(), jobs.sales_summary(spark, location).toPandas(), floats) == []


def test_extracts_are_added_and_reduced_within_buckets(spark, data_dir, scratch):
    lines = load_tables(spark, f"{data_dir}/sf0.001").order_lines
    early = F.col("write_date") < F.lit("2024-01-01").cast("timestamp_ntz")
    add_lines(lines.where(early), "lines_by_extract", f"{scratch}/lines", buckets=5)
    for later in (lines.where(~early), lines.where(~early), lines.limit(0)):
        add_lines(later, "lines_by_extract", f"{scratch}/lines")
    assert bucket_count(spark, "lines_by_extract") == 5
    current = current_lines(spark.table("lines_by_extract"))
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    expected = current_lines(lines)
    assert current.exceptAll(expected).isEmpty() and expected.exceptAll(current).isEmpty()


def test_a_plain_table_is_refused(spark, data_dir, scratch):
    lines = load_tables(spark, f"{data_dir}/sf0.001").order_lines
    lines.write.option("path", f"{scratch}/plain").saveAsTable("plain_lines")
    with pytest.raises(ValueError, match="buckets"):
        add_lines(lines, "plain_lines", f"{scratch}/plain")
