"""Materialized latest-value snapshot of a feature view, with incremental refresh and backfill."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import RunSchedule
from riskloom.operators.latest import latest_per_key
from riskloom.operators.views import FeatureView
from riskloom.sources.versioned import DraftVersion, Version, VersionedFolder


class Snapshot:
    """The latest row per entity, stored in ``<root>/<view name>``.

    Every write is an idempotent upsert that keeps the latest row in full. It adds a layer instead
    of rewriting the table, and only layers of similar size are compacted. The rows and the end
    time (high-water mark) are committed atomically, so an interrupted run changes neither.
    """

    def __init__(self, root: str, view: FeatureView) -> None:
        self.view = view
        self.folder = VersionedFolder(view.source.sparkSession, f"{root}/{view.name}")

    def read(self) -> DataFrame:
        """Return the current rows, merging layers on read."""
        version = self.folder.require()
        df = version.table("rows")
        return df if len(version.folders_of("rows")) == 1 else self._newest(df)

    def end_time(self) -> datetime | None:
        """Return the high-water mark: the time up to which rows have been loaded."""
        return _get_end_time(self.folder.current())

    def materialize(self, start: datetime | None, end: datetime) -> None:
        """Load rows with an event time in ``[start, end)``. A ``start`` of None is unbounded."""
        df = self.view.dated(start, end).rows()
        draft = self.folder.draft()
        high_water_mark = max(end, _get_end_time(draft.previous) or end)
        self._upsert(draft, df, end_time=high_water_mark.isoformat())

    def refresh(self, end: datetime) -> None:
        """Incrementally load rows since the high-water mark. The first load covers one TTL."""
        self._advance(self.view, end, end)

    def catch_up(self, schedule: RunSchedule) -> None:
        """Apply the equivalent of :meth:`refresh` for all pending runs in a single pass.

        Each run sees the source as of its run time, so rows that arrived after the run covering
        their event time are skipped. Use :meth:`backfill` to load these late-arriving rows.
        """
        view = self.view
        if view.arrival is not None:
            is_on_time = schedule.run_after(F.col(view.arrival)) <= schedule.run_after(
                F.col(view.time)
            )
            view = replace(view, source=view.source.filter(is_on_time))
        self._advance(view, schedule.first, schedule.last)

    def backfill(self, start: datetime, end: datetime) -> DataFrame:
        """Upsert a time range, including late-arriving rows, without moving the high-water mark.

        Returns the resulting snapshot with two extra columns: ``old``, the previously stored event
        time and tiebreaker, and ``change_kind``: inserted, updated or unchanged.
        """
        before = self.read()
        self._upsert(self.folder.draft(), self.view.dated(start, end).rows())
        after = self.read()
        row_version = F.struct(*self.view.order)
        change_kind = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("old") == row_version, "unchanged")
            .otherwise("updated")
        )
        old_versions = before.select(*self.view.keys, row_version.alias("old"))
        return after.join(old_versions, list(self.view.keys), "left").withColumn(
            "change_kind", change_kind
        )

    def _upsert(self, draft: DraftVersion, df: DataFrame, **metadata: Any) -> None:
        draft.write({"rows": self._newest(draft.next_layer("rows", df))}).publish(
            **metadata
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.view.keys, self.view.order)

    def _advance(self, view: FeatureView, first_end: datetime, end: datetime) -> None:
        draft = self.folder.draft()
        high_water_mark = _get_end_time(draft.previous)
        if high_water_mark is not None and end < high_water_mark:
            raise ValueError(
                f"the end {end} lies before the stored end time {high_water_mark}"
            )
        if end != high_water_mark:
            df = view.dated(
                high_water_mark or view.lifetime_start(first_end), end
            ).rows()
            self._upsert(draft, df, end_time=end.isoformat())


def _get_end_time(version: Version | None) -> datetime | None:
    end_time_iso = version.facts.get("end_time") if version else None
    return datetime.fromisoformat(end_time_iso) if end_time_iso else None
