"""The reduction of order-line versions against a direct computation on random
extracts with edits and repeated copies."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.operators.lines import current_lines
from tillsight.sources.schemas import TABLE_SCHEMAS

BASE = datetime(2024, 1, 1)


@st.composite
def extracts(draw):
    rows = []
    for line_id in range(draw(st.integers(1, 12))):
        for version in sorted(draw(st.sets(st.integers(0, 5), min_size=1, max_size=3))):
            qty = draw(st.one_of(st.none(), st.integers(-3, 9)))
            row = (
                line_id,
                draw(st.integers(1, 4)),
                draw(st.integers(1, 4)),
                None if qty is None else D(qty),
                D("1.5"),
                draw(st.one_of(st.none(), st.sampled_from([D("0"), D("10"), D("100")]))),
                BASE,
                BASE + timedelta(hours=version),
            )
            rows += [row] * draw(st.integers(1, 3))
    random.Random(len(rows)).shuffle(rows)
    return rows


@settings(max_examples=15, deadline=None)
@given(rows=extracts())
def test_latest_version_per_line(spark, rows):
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["order_lines"])
    got = sorted(tuple(r) for r in current_lines(df).collect())
    newest = {}
    for row in rows:
        if row[0] not in newest or row[7] > newest[row[0]][7]:
            newest[row[0]] = row
    assert got == sorted(newest.values())
