"""Feature views: typed, timestamped features of an entity, read from a single source table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted, require_columns
from riskloom.functions.times import RunSchedule, timestamp_ntz_lit
from riskloom.operators.as_of import AsOfSource
from riskloom.operators.latest import latest_per_key, latest_record_spans


@dataclass(frozen=True)
class FeatureView:
    """Declares how ``source`` is read as features.

    ``features`` maps names to SQL types. An entity's latest row has the greatest ``time``, then the
    greatest ``tiebreak``. Rows expire after ``ttl``, or never if it is None. ``arrival``
    optionally names the ingestion timestamp column.
    """

    name: str
    source: DataFrame
    keys: Sequence[str]
    time: str
    features: Mapping[str, str]
    ttl: timedelta | None = None
    tiebreak: Sequence[str] = ()
    arrival: str | None = None

    @property
    def order(self) -> list[str]:
        return [self.time, *self.tiebreak]

    def only(self, features: Sequence[str]) -> FeatureView:
        """Return this view pruned to ``features``, so that no others are read or shuffled."""
        unknown = [name for name in features if name not in self.features]
        if unknown:
            raise ValueError(f"view {self.name} has no feature {', '.join(unknown)}")
        return replace(self, features={name: self.features[name] for name in features})

    def dated(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> FeatureView:
        """Return this view filtered to event times in ``[start, end)``."""
        if start is not None and end is not None and end < start:
            raise ValueError(f"the end {end} lies before the start {start}")
        source = self.source
        if start is not None:
            source = source.filter(F.col(self.time) >= timestamp_ntz_lit(start))
        if end is not None:
            source = source.filter(F.col(self.time) < timestamp_ntz_lit(end))
        return replace(self, source=source)

    def lifetime_start(self, as_of: datetime) -> datetime | None:
        """Return the earliest event time within the TTL at ``as_of``, or None without a TTL."""
        return None if self.ttl is None else as_of - self.ttl

    def rows(self, *extra_cols: str) -> DataFrame:
        """Select keys, time, tiebreak and features cast to their declared types (NaN as null)."""
        passthrough_cols = [*self.keys, *self.order, *extra_cols]
        require_columns(
            self.source,
            [*passthrough_cols, *self.features],
            f"columns of view {self.name}",
        )
        cast_exprs = [
            _cast_sql(name, sql_type) for name, sql_type in self.features.items()
        ]
        return self.source.selectExpr(*map(quoted, passthrough_cols), *cast_exprs)

    def timeline(self, use_arrival_time: bool = False) -> AsOfSource:
        """Return an as-of join source; ``use_arrival_time`` hides rows until they were ingested."""
        if not use_arrival_time:
            return AsOfSource(self.rows(), self.time, self.tiebreak, self.ttl)
        if self.arrival is None:
            raise ValueError(f"view {self.name} doesn't record when its rows arrived")
        return AsOfSource(
            self.rows(self.arrival), self.time, self.tiebreak, self.ttl, self.arrival
        )

    def newest(self) -> DataFrame:
        """Return the latest row per entity, ignoring the TTL."""
        return latest_per_key(self.rows(), self.keys, self.order)

    def valid_at(self, as_of: datetime) -> DataFrame:
        """Return the latest row per entity at or before ``as_of``, excluding expired rows."""
        return self.dated(
            self.lifetime_start(as_of), as_of + timedelta(microseconds=1)
        ).newest()

    def valid_at_each(
        self, schedule: RunSchedule, run_time_col: str = "run_time"
    ) -> DataFrame:
        """Compute :meth:`valid_at` for all runs in one pass, with run times in ``run_time_col``."""
        event_time = F.col(self.time)
        rows = self.dated(self.lifetime_start(schedule.first)).rows()
        spans = latest_record_spans(
            rows,
            self.keys,
            self.order,
            schedule.run_at_or_after(event_time),
            schedule.n_runs,
        )
        if self.ttl is not None:
            spans = spans.withColumn(
                "to_run", F.least("to_run", schedule.run_after(event_time + self.ttl))
            )
        return (
            spans.filter("from_run < to_run")
            .withColumn("_run", F.expr("explode(sequence(from_run, to_run - 1))"))
            .withColumn(run_time_col, schedule.time_of(F.col("_run")))
            .drop("from_run", "to_run", "_run")
        )


def _cast_sql(name: str, sql_type: str) -> str:
    cast_expr = f"CAST({quoted(name)} AS {sql_type})"
    if sql_type.lower() in ("double", "float"):
        cast_expr = f"nanvl({cast_expr}, CAST(NULL AS {sql_type}))"
    return f"{cast_expr} AS {quoted(name)}"
