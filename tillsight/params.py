"""Report parameters and timestamp helpers.

A report is asked for with a point in time ``as_of`` ("now"), an optional
inclusive start ``date_begin``, an optional inclusive end ``date_end`` and
optional store and seller id sets. An empty id set means "no filter".

The trailing window of the daily averages starts 30 days before ``as_of``
and ends at the report cutoff, which is ``date_end`` when given and
``as_of`` otherwise. The start is fixed before ``date_end`` replaces the
end, so an end long before ``as_of`` gives an empty window and an end after
``as_of`` gives a window longer than 30 days; the sums are still divided by
30 in both cases.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAILING_DAYS = 30
_FORMAT = "%Y-%m-%d %H:%M:%S"


def to_datetime(value: str | datetime) -> datetime:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (or a date) into a naive datetime in whole seconds."""
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    text = value.strip()
    if len(text) == 10:
        text += " 00:00:00"
    return datetime.strptime(text, _FORMAT)


def ntz(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal; independent of the session time zone."""
    return F.lit(to_datetime(value).strftime(_FORMAT)).cast("timestamp_ntz")


def _ids(values) -> tuple[int, ...]:
    return tuple(sorted({int(v) for v in (values or ())}))


@dataclass(frozen=True)
class ReportParams:
    """What a report is asked for. Times are naive and in whole seconds."""

    as_of: datetime
    date_begin: datetime | None = None
    date_end: datetime | None = None
    store_ids: tuple[int, ...] = field(default=())
    seller_ids: tuple[int, ...] = field(default=())

    @classmethod
    def of(cls, as_of, date_begin=None, date_end=None, store_ids=(), seller_ids=()) -> "ReportParams":
        return cls(
            as_of=to_datetime(as_of),
            date_begin=None if date_begin is None else to_datetime(date_begin),
            date_end=None if date_end is None else to_datetime(date_end),
            store_ids=_ids(store_ids),
            seller_ids=_ids(seller_ids),
        )

    @property
    def cutoff(self) -> datetime:
        """Inclusive upper bound of every line in the report."""
        return self.date_end if self.date_end is not None else self.as_of

    @property
    def window_start(self) -> datetime:
        """Inclusive start of the trailing window: ``as_of`` minus 30 days."""
        return self.as_of - timedelta(days=TRAILING_DAYS)

    @property
    def window(self) -> tuple[datetime, datetime]:
        """First and last order time of the trailing window."""
        return self.window_start, self.cutoff

    def period(self, trailing: bool) -> tuple[datetime, datetime] | None:
        """First and last order time that can count, in the trailing window too if
        ``trailing``; None without a start date."""
        if self.date_begin is None:
            return None
        return (min(self.date_begin, self.window_start) if trailing else self.date_begin), self.cutoff

    def window_bounds(self) -> tuple[Column, Column]:
        """Inclusive trailing-window bounds as TIMESTAMP_NTZ literals."""
        return ntz(self.window_start), ntz(self.cutoff)
