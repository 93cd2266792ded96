"""Streaming updates to the feature history and snapshot."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.latest import latest_per_key
from riskloom.plans.snapshots import Snapshot
from riskloom.sources.versioned import DraftVersion
from riskloom.streaming.runner import StreamOutput


def push_features(
    snapshot: Snapshot, trigger_interval: str | None = None, new_source: bool = False
) -> StreamingQuery:
    """Append a streaming feature view's rows to its history and upsert them into its snapshot.

    Both tables are updated in one commit, so they are always consistent. Every row is appended to
    the history, and a late row never replaces a newer snapshot row, so no watermark is needed.
    Each micro-batch adds a layer to the snapshot instead of rewriting it.
    """
    view = snapshot.view

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        layer_df = draft.next_layer("rows", replace(view, source=batch_df).rows())
        draft.write({"rows": latest_per_key(layer_df, view.keys, view.order)})
        draft.append({"history": batch_df})

    folder = snapshot.folder
    output = StreamOutput(
        folder.spark, folder.root, trigger_interval, new_source=new_source
    )
    return output.publish_each(view.source, write_batch, replaces="rows")


def read_pushed_history(snapshot: Snapshot) -> DataFrame:
    """Return all rows ingested by :func:`push_features`."""
    return snapshot.folder.accumulated("history")
