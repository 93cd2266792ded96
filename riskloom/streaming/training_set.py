"""Incremental point-in-time training set built from streams of labels and feature readings.

A stream-stream join would need a watermark and could never retract a match. Instead, new labels
are as-of joined to all readings so far, and stored labels are updated when a better match
arrives. A label's match only ever improves, so the result is independent of arrival order and
retrying an interrupted micro-batch is idempotent. Both stores can thus be plain append-only tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions.times import timestamp_ntz_lit, intervals_between
from riskloom.operators.as_of import as_of_join
from riskloom.operators.latest import latest_per_key
from riskloom.operators.skew import make_key_filter
from riskloom.operators.views import FeatureView
from riskloom.session import run_concurrently, create_small_dataframe
from riskloom.sources import files
from riskloom.sources.scratch import ScratchDirectory
from riskloom.sources.versioned import DraftVersion, Version
from riskloom.streaming.runner import StreamOutput


@dataclass(frozen=True)
class _MicroBatchEvents:
    """A micro-batch's labels or readings, and the periods they can match (None means all)."""

    rows: DataFrame
    n_rows: int
    periods: list[int] | None


@dataclass(frozen=True)
class StreamingTrainingSet:
    """Joins each distinct streamed label to its point-in-time reading, the ``features`` struct.

    Labels and readings are partitioned by ``period`` of event time. A micro-batch reads only the
    partitions within one TTL of its rows, so its cost doesn't grow with the stream's history.
    """

    labels: DataFrame
    ids: Sequence[str]
    time: str
    view: FeatureView
    output: StreamOutput
    period: timedelta = timedelta(days=7)

    def start(self) -> StreamingQuery:
        events_df = self.labels.select(F.struct("*").alias("label")).unionByName(
            self.view.rows().select(F.struct("*").alias("reading")),
            allowMissingColumns=True,
        )
        return self.output.publish_each(events_df, self._take_in)

    def read(self) -> DataFrame:
        stored_df = self._stored(self.output.versions.require(), "labels")
        return latest_per_key(stored_df, self.ids, ["features"])

    def _take_in(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        with ScratchDirectory(draft.spark) as scratch:
            labels, readings = self._halves(batch_df, scratch)
            if draft.previous:
                changes_df = self._changes(labels, readings, draft.previous, scratch)
            else:
                changes_df = self._matched(labels.rows, readings.rows, "features")
            run_concurrently(
                draft.spark,
                partial(self._append, draft, "labels", changes_df, self.time),
                partial(self._append, draft, "readings", readings.rows, self.view.time),
            )

    def _halves(
        self, batch_df: DataFrame, scratch: ScratchDirectory
    ) -> tuple[_MicroBatchEvents, _MicroBatchEvents]:
        """Split a micro-batch into labels and readings, collecting metrics for each.

        The batch can only be read in full, so it is staged first. Parquet can't push down a null
        check on a struct, but filtering on ``kind`` skips the files of the other event type.
        """
        period_columns = {
            "label_reach": self._reach(F.col("label")[self.time], -1),
            "reading_reach": self._reach(F.col("reading")[self.view.time], 1),
        }
        tagged_df = batch_df.withColumn(
            "kind", F.expr("if(label IS NULL, 'reading', 'label')")
        )
        observation = Observation()
        observed_df = tagged_df.withColumns(period_columns).observe(
            observation, _summarize_events("label"), _summarize_events("reading")
        )
        events_df = scratch.stage(observed_df.drop(*period_columns))

        def select_events(kind: str) -> _MicroBatchEvents:
            n_rows, periods = observation.get[kind]
            has_ttl = self.view.ttl is not None
            return _MicroBatchEvents(
                _extract_events(events_df, kind), n_rows, periods if has_ttl else None
            )

        return select_events("label"), select_events("reading")

    def _reach(self, event_time: Column, direction: int) -> Column:
        """Return the periods from ``event_time`` to one TTL (if set) after (1) or before (-1)."""
        ttl = self.view.ttl or timedelta(0)
        return F.sequence(
            self._period(event_time), self._period(event_time + direction * ttl)
        )

    def _changes(
        self,
        labels: _MicroBatchEvents,
        readings: _MicroBatchEvents,
        version: Version,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Return new labels with their matches, plus stored labels that now have a better match."""
        stored_labels_df, stored_readings_df = run_concurrently(
            version.spark,
            partial(self._near, version, "labels", readings, scratch),
            partial(self._near, version, "readings", labels, scratch),
        )
        spine_df = labels.rows.unionByName(
            stored_labels_df.withColumn("_stored", F.lit(True)), True
        )
        matched_df = self._matched(
            spine_df, readings.rows.unionByName(stored_readings_df), "_found"
        )
        is_better_match = (
            "_found IS NOT NULL AND (features IS NULL OR _found > features)"
        )
        changes_df = matched_df.filter(
            f"_stored IS NULL OR {is_better_match}"
        ).selectExpr("* EXCEPT (_stored, _found, features)", "_found AS features")
        return latest_per_key(changes_df, self.ids, ["features"])

    def _matched(
        self, spine_df: DataFrame, readings_df: DataFrame, output_col: str
    ) -> DataFrame:
        timeline = replace(self.view, source=readings_df).timeline()
        return as_of_join(spine_df, self.view.keys, self.time, {output_col: timeline})

    def _near(
        self,
        version: Version,
        name: str,
        new_events: _MicroBatchEvents,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Read the stored rows for the new events' join keys, in the periods they can match."""
        pruned_df = self._stored(version, name, new_events.periods)
        filtered_df = make_key_filter(
            new_events.rows, self.view.keys, new_events.n_rows
        )(pruned_df)
        # Unfiltered partitions need no staging: their files are listed before this batch appends.
        return pruned_df if filtered_df is pruned_df else scratch.stage(filtered_df)

    def _stored(
        self, version: Version, name: str, periods: list[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schemas[name])
        table_path = f"{version.root}/{name}"
        candidate_paths = (
            [table_path]
            if periods is None
            else [f"{table_path}/_period={n}" for n in periods]
        )
        paths = [path for path in candidate_paths if files.exists(version.spark, path)]
        if not paths:
            return create_small_dataframe(version.spark, [], schema.toDDL())
        return version.spark.read.schema(schema).parquet(*paths).drop("_period")

    def _append(
        self, draft: DraftVersion, name: str, df: DataFrame, time_col: str
    ) -> None:
        with_period_df = df.withColumn("_period", self._period(F.col(time_col)))
        rebalanced_df = with_period_df.hint("rebalance", "_period")
        rebalanced_df.write.parquet(
            f"{draft.root}/{name}", mode="append", partitionBy="_period"
        )
        draft.schemas[name] = df.schema.jsonValue()

    def _period(self, event_time: Column) -> Column:
        return intervals_between(
            timestamp_ntz_lit(datetime.min), event_time, self.period
        )


def _summarize_events(kind: str) -> Column:
    """Aggregate the count of events of one kind and the distinct periods they can match."""
    periods = F.array_distinct(F.flatten(F.collect_set(f"{kind}_reach")))
    return F.struct(F.count(kind), periods).alias(kind)


def _extract_events(events_df: DataFrame, kind: str) -> DataFrame:
    return events_df.filter(F.col("kind") == kind).select(f"{kind}.*")
