"""Feature retrieval by name: point-in-time joins, lookups at a fixed time, and latest values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted
from riskloom.operators.as_of import as_of_join
from riskloom.operators.skew import find_hot_keys, salted_lookup_join, make_key_filter
from riskloom.operators.views import FeatureView


@dataclass(frozen=True)
class FeatureCatalog:
    """Registry of feature views and named feature bundles."""

    views: Sequence[FeatureView]
    bundles: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def select(
        self,
        features: str | Sequence[str],
        derived: Mapping[str, Column] | None = None,
        provenance: bool = False,
    ) -> FeatureSelection:
        """Resolve a bundle name or a list of ``view:feature`` references to a feature selection."""
        if isinstance(features, str):
            if features not in self.bundles:
                raise ValueError(f"unknown feature bundle {features}")
            features = self.bundles[features]
        views_by_name = {view.name: view for view in self.views}
        features_by_view: dict[str, list[str]] = {}
        for feature_ref in features:
            view, _, feature = feature_ref.partition(":")
            if view not in views_by_name or not feature:
                raise ValueError(
                    f"unknown view in {feature_ref}; expected view:feature"
                )
            features_by_view.setdefault(view, []).append(feature)
        selected_views = [
            views_by_name[view].only(names) for view, names in features_by_view.items()
        ]
        return FeatureSelection(selected_views, derived or {}, provenance)


@dataclass(frozen=True)
class FeatureSelection:
    """Features to left join onto entity rows. Unmatched rows are kept, with null features.

    ``derived`` columns are computed from the fetched features and the entity row, in the same way
    for training and for serving. ``provenance`` also appends each view's tiebreak columns and the
    matched row's timestamp, as ``<view>_timestamp``.
    """

    views: Sequence[FeatureView]
    derived: Mapping[str, Column] = field(default_factory=dict)
    provenance: bool = False

    def historical(
        self, spine: DataFrame, time_column: str, as_known: bool = False
    ) -> DataFrame:
        """Point-in-time join the features valid at each row's ``time_column``, preventing leakage.

        ``as_known`` also excludes feature rows that arrived after that time.
        """
        joined_df = spine
        for keys, views in self._by_keys().items():
            timelines = {
                _matched_row_column(view): view.timeline(as_known) for view in views
            }
            joined_df = as_of_join(joined_df, keys, time_column, timelines)
        return self._unpack(joined_df, spine.columns)

    def as_of(self, entities: DataFrame, timestamp: datetime) -> DataFrame:
        """Join the features valid at ``timestamp``, for batch scoring from history."""
        return self.latest(entities, lambda view: view.valid_at(timestamp))

    def latest(
        self, entities: DataFrame, get_snapshot: Callable[[FeatureView], DataFrame]
    ) -> DataFrame:
        """Join features from each view's one-row-per-entity snapshot, without applying a TTL.

        For typical lookup sizes, only the snapshot rows for the requested keys are shuffled.
        """
        joined_df = entities
        for keys, views in self._by_keys().items():
            hot_keys = find_hot_keys(entities, keys)
            key_filter = make_key_filter(entities, keys)
            for view in views:
                row = F.struct(*view.order, *map(quoted, view.features)).alias(
                    _matched_row_column(view)
                )
                lookup_df = key_filter(get_snapshot(view)).select(*keys, row)
                joined_df = salted_lookup_join(joined_df, lookup_df, keys, hot_keys)
        return self._unpack(joined_df, entities.columns)

    def _by_keys(self) -> dict[tuple[str, ...], list[FeatureView]]:
        groups: dict[tuple[str, ...], list[FeatureView]] = {}
        for view in self.views:
            groups.setdefault(tuple(view.keys), []).append(view)
        return groups

    def _unpack(self, joined_df: DataFrame, entity_columns: Sequence[str]) -> DataFrame:
        projections = [(quoted(name), name) for name in entity_columns]
        for view in self.views:
            aliases = {name: name for name in view.features}
            if self.provenance:
                tiebreak = {name: name for name in view.tiebreak}
                aliases = {view.time: f"{view.name}_timestamp", **tiebreak, **aliases}
            projections += [
                (f"{_matched_row_column(view)}.{quoted(source)}", alias)
                for source, alias in aliases.items()
            ]
        duplicate_names = [
            name
            for name, n in Counter(name for _, name in projections).items()
            if n > 1
        ]
        if duplicate_names:
            raise ValueError(
                f"more than one column would be named {', '.join(duplicate_names)}"
            )
        features_df = joined_df.selectExpr(
            *(f"{expr} AS {quoted(name)}" for expr, name in projections)
        )
        return (
            features_df.withColumns(dict(self.derived)) if self.derived else features_df
        )


def _matched_row_column(view: FeatureView) -> str:
    return f"_{view.name}_row"
