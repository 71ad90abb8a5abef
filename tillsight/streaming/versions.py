"""Turn a stream of order-line versions into signed changes.

The applied version of each line id (its ``write_date`` and amounts) is kept
in streaming state. For every id seen in a micro-batch the newest version of
the batch is compared with the applied one:

* older than or as new as the applied version (a stale or repeated row):
  nothing happens;
* newer: the applied version is retracted (sign -1) and the new one added
  (sign +1), and the state moves to the new version.

Downstream aggregates sum ``sign`` times each amount, so a correction
replaces the old contribution and a repeat adds nothing, however late the
line arrives: there is no lateness limit and so no state expiry. The state
lives in the streaming checkpoint, so a restarted query resumes with it.

State is grouped by ranges of ``bucket_size`` consecutive line ids: one
Python call handles a whole range with NumPy instead of one call per line, and
a range's state is bounded by its size. Amounts reach Python as whole numbers of
their smallest unit and the state of a range is one binary value, so no line
becomes Python objects. Line ids are handed
out increasingly, so a micro-batch of new lines touches few ranges.
Repeated copies of a row, however many, are reduced chunk by chunk, so
memory stays bounded by the ids of one range.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillsight.sources.schemas import PERCENT, PRICE, QTY

_KEYS = ["id", "order_id", "product_id"]
_AMOUNTS = {"qty": QTY, "price_unit": PRICE, "discount": PERCENT}
_VALUES = [*_KEYS, *_AMOUNTS]
_CHANGES = ", ".join(f"{c} long" for c in [*_VALUES, "sign"])
_MISSING = -(2**63)  # stands for null: no id and no amount is as low
DEFAULT_BUCKET_SIZE = 4096


def _newest(lines: np.ndarray) -> np.ndarray:
    """Positions of the newest version of each id; of equally new ones the last.
    The columns of ``lines`` are the version and then ``_VALUES``."""
    order = np.lexsort((lines[:, 0], lines[:, 1]))
    ids = lines[order, 1]
    return order[np.append(ids[1:] != ids[:-1], True)]


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    width = 1 + len(_VALUES)
    incoming = np.empty((0, width), "int64")
    for pdf in batches:
        versions = pdf["write_date"].to_numpy().astype("datetime64[us]").astype("int64")
        chunk = np.column_stack([versions, pdf[_VALUES].to_numpy("int64")])
        incoming = np.concatenate([incoming, chunk])
        incoming = incoming[_newest(incoming)]
    applied = np.frombuffer(state.get[0], "int64").reshape(-1, width) if state.exists else incoming[:0]
    lines = np.concatenate([incoming, applied])
    current = _newest(lines)
    added = lines[current[current < len(incoming)]]
    if not len(added):
        return
    retracted = applied[np.isin(applied[:, 1], added[:, 1])]
    state.update((lines[current].tobytes(),))
    out = pd.DataFrame(np.concatenate([retracted, added])[:, 1:], columns=_VALUES)
    yield out.assign(sign=np.repeat([-1, 1], [len(retracted), len(added)]))


# The state function runs in Python workers; shipping this module's code with
# it means executors need pandas and PySpark, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_long(name: str) -> Column:
    scale = _AMOUNTS[name].scale if name in _AMOUNTS else 0
    return F.coalesce((F.col(name) * 10**scale if scale else F.col(name)).cast("long"), F.lit(_MISSING)).alias(name)


def _from_long(name: str) -> Column:
    value = F.nullif(F.col(name), F.lit(_MISSING))
    if name in _AMOUNTS:
        kind = _AMOUNTS[name]
        value = (value.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-kind.scale))).cast(kind)
    return value.alias(name)


def line_changes(lines: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Signed changes (``sign`` = -1 retracts, +1 adds) from a stream of order lines."""
    return (
        lines.select(*map(_to_long, _VALUES), "write_date")
        .withColumn("_range", F.floor(F.col("id") / F.lit(bucket_size)))
        .groupBy("_range")
        .applyInPandasWithState(_changes, _CHANGES, "lines binary", "append", GroupStateTimeout.NoTimeout)
        .select(*map(_from_long, _VALUES), F.col("sign").cast("int").alias("sign"))
    )
