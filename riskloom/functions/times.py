"""Arithmetic and formatting for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert these values through the session time
zone, which shifts any that fall in a DST gap. These helpers are independent of that time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that preserve microsecond precision in Spark's JSON and CSV formats.
FULL_PRECISION_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_ISO_NTZ_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def intervals_between(start: Column, end: Column, interval: timedelta) -> Column:
    """Return the number of complete intervals from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.lit(interval))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return intervals_between(start, end, timedelta(microseconds=1))


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return micros_between(timestamp_ntz_lit(datetime(1970, 1, 1)), time)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def week_start(time: Column, first_day: str = "Monday") -> Column:
    """Return the date of the most recent ``first_day`` on or before ``time``."""
    return F.date_sub(F.next_day(F.to_date(time), first_day), 7)


def iso_text(time: Column) -> Column:
    """Format a timestamp as ISO-8601 with no offset, including fractional seconds if nonzero."""
    return F.translate(time.cast("string"), " ", "T")


def parse_iso(text: Column) -> Column:
    """Parse the format produced by :func:`iso_text`, returning null for any other string."""
    return F.when(text.rlike(_ISO_NTZ_PATTERN), text.try_cast("timestamp_ntz"))


def batch_label(time: Column) -> Column:
    """Format a scoring timestamp as a batch id: ``yyyyMMdd_HHmmss``."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")


def batch_id_at(timestamp: datetime) -> str:
    """Format a Python datetime as a batch id, matching :func:`batch_label`."""
    return f"{timestamp:%Y%m%d_%H%M%S}"


@dataclass(frozen=True)
class RunSchedule:
    """A fixed-interval schedule, indexed from 0: ``first``, ``first + every``, ... ``last``."""

    first: datetime
    last: datetime
    every: timedelta = timedelta(days=1)

    def __post_init__(self) -> None:
        if self.every <= timedelta(0):
            raise ValueError("the time between runs must be positive")
        if self.last < self.first or (self.last - self.first) % self.every:
            raise ValueError(
                f"{self.last} is not a whole number of steps after {self.first}"
            )

    @property
    def n_runs(self) -> int:
        return (self.last - self.first) // self.every + 1

    def times(self) -> list[datetime]:
        return [self.first + run_index * self.every for run_index in range(self.n_runs)]

    def time_of(self, run_index: Column) -> Column:
        return timestamp_ntz_lit(self.first) + F.lit(self.every) * run_index

    def run_after(self, time: Column) -> Column:
        """Return the index of the first run strictly after ``time``; ``n_runs`` or more if none."""
        n_intervals = intervals_between(timestamp_ntz_lit(self.first), time, self.every)
        return F.when(time < timestamp_ntz_lit(self.first), 0).otherwise(
            n_intervals + 1
        )

    def run_at_or_after(self, time: Column) -> Column:
        return self.run_after(time - timedelta(microseconds=1))
