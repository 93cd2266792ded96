"""Backward as-of join: match each row to the latest row for its key at or before its time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import pushdown_barrier, quoted, require_columns
from riskloom.operators.running import running_max


@dataclass(frozen=True)
class AsOfSource:
    """Timestamped rows for the right side of an as-of join.

    The latest row has the greatest ``time``, then the greatest ``tiebreak``. It expires once it is
    older than ``ttl``. If ``known_at`` is set, a row is not visible before the time in that column.
    """

    rows: DataFrame
    time: str
    tiebreak: Sequence[str] = ()
    ttl: timedelta | None = None
    known_at: str | None = None


def as_of_join(
    spine: DataFrame, keys: Sequence[str], time: str, sources: Mapping[str, AsOfSource]
) -> DataFrame:
    """Add one struct column per source to the spine, with its latest row at or before ``time``.

    The struct is null if nothing matches, including for a null key or time. It always comes from a
    single row, so its nulls are never filled from older rows. Duplicate spine rows are preserved.

    No candidate pairs are generated. All inputs are unioned into one event sequence per key and the
    latest row is carried forward, which takes one shuffle and one sort for any number of sources.
    """
    require_columns(spine, [*keys, time])
    passthrough_columns = [
        quoted(name) for name in spine.columns if name not in (*keys, time)
    ]
    events = spine.select(
        *keys, time, *passthrough_columns, F.lit(True).alias("_is_spine")
    )
    for name, source in sources.items():
        events = events.unionByName(
            _to_events(source, keys, time, name), allowMissingColumns=True
        )

    joined = running_max(events, keys, time, list(sources)).filter("_is_spine")
    for name, source in sources.items():
        joined = joined.withColumn(
            name, pushdown_barrier(_match_within_ttl(name, source, time))
        )
    return joined.select(*map(quoted, spine.columns), *sources)


def _to_events(
    source: AsOfSource, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Timestamp rows by when they become visible and pack them into structs that sort by recency."""
    order_columns = [source.time, *source.tiebreak]
    time_columns = [source.time, source.known_at] if source.known_at else [source.time]
    require_columns(source.rows, [*keys, *order_columns, *time_columns])
    value_columns = [
        quoted(c)
        for c in source.rows.columns
        if c not in (*keys, *order_columns, *time_columns)
    ]
    visible_from = F.greatest(*time_columns) if source.known_at else F.col(source.time)
    not_null_filter = " AND ".join(
        f"{quoted(column)} IS NOT NULL" for column in (*keys, *time_columns)
    )
    return source.rows.filter(not_null_filter).select(
        *keys,
        visible_from.alias(time),
        F.struct(*order_columns, *value_columns).alias(name),
    )


def _match_within_ttl(name: str, source: AsOfSource, time: str) -> Column:
    match = F.col(name)
    if source.ttl is None:
        return match
    return F.when(match[source.time] >= F.col(time) - source.ttl, match)
