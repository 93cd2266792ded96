"""Streaming query startup and exactly-once sinks."""

from __future__ import annotations

import json
import threading
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.session import settings
from riskloom.sources import files
from riskloom.sources.versioned import DraftVersion, Version, VersionedFolder

# Late or duplicate rows can arrive at any time, so state never expires and is stored off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config when it starts, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOutput:
    """A streaming query's output and checkpoint location. Reusing it resumes the query.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the query processes all
    available data and stops. Every state partition commits in every micro-batch, so ``partitions``
    should be close to the number of cores; it cannot be changed after the first start.

    Existing output without its checkpoint is rejected, because the source would replay all its
    rows. Set ``new_source`` to continue from a source that contains only unprocessed rows.
    """

    spark: SparkSession
    root: str
    every: str | None = None
    partitions: int | None = None
    copies_kept: int = 10
    new_source: bool = False

    def __post_init__(self) -> None:
        if self.copies_kept < 1:
            raise ValueError("the current copy of a table must be kept")

    @property
    def versions(self) -> VersionedFolder:
        """The versions committed by :meth:`publish_each`."""
        return VersionedFolder(self.spark, self.root)

    def appended(self) -> DataFrame:
        """Read the rows committed by :meth:`append`."""
        return self.spark.read.parquet(f"{self.root}/results")

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append to a Parquet table using Spark's built-in exactly-once file sink."""
        writer = stream_df.writeStream.format("parquet")
        return self._start(writer.option("path", f"{self.root}/results"))

    def publish_each(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, DraftVersion], object],
        replaces: str | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch and commit its tables atomically as one version.

        Each version records its query id and batch id, so a batch replayed on restart is skipped.
        ``replaces`` names a table whose old copies are superseded. Copies written by this run are
        deleted once none of the last ``copies_kept`` versions references them, which gives
        in-flight readers time to finish.
        """
        current = self.versions.current()
        last_query_id = current.facts.get("stream") if current else None
        if last_query_id not in (None, self._stream_id()) and not self.new_source:
            raise FileExistsError(
                f"{self.root} holds results whose progress folder is gone"
            )
        recent_versions: deque[Version] = deque(maxlen=self.copies_kept)
        owned_drafts: dict[str, DraftVersion] = {}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            draft = VersionedFolder(batch_df.sparkSession, self.root).draft()
            metadata = draft.previous.facts if draft.previous else {}
            query_id = self._stream_id()
            if metadata.get("stream") == query_id and metadata["delivery"] >= batch_id:
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(batch_df, draft)
            recent_versions.append(draft.publish(stream=query_id, delivery=batch_id))
            if replaces is not None:
                owned_drafts[draft.folder] = draft
                referenced_folders = {
                    folder
                    for version in recent_versions
                    for folder in version.folders_of(replaces)
                }
                for folder in owned_drafts.keys() - referenced_folders:
                    owned_drafts.pop(folder).discard(replaces)

        return self._start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def keep_current(self, aggregate_df: DataFrame, name: str) -> StreamingQuery:
        """Overwrite the table ``name`` with a small streaming aggregate after each micro-batch."""
        return self.publish_each(
            aggregate_df,
            lambda batch_df, draft: draft.write({name: batch_df}),
            replaces=name,
            mode="complete",
        )

    def _stream_id(self) -> str | None:
        """Return the query id from the checkpoint metadata, or None if there is no checkpoint."""
        path = f"{self.root}/progress/metadata"
        if not files.exists(self.spark, path):
            return None
        return json.loads(files.read_text(self.spark, path))["id"]

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _QUERY_START_LOCK:
            overrides = {
                k: v
                for k, v in _STATE_STORE_DEFAULTS.items()
                if self.spark.conf.get(k, None) is None
            }
            if self.partitions:
                overrides["spark.sql.shuffle.partitions"] = str(self.partitions)
            with settings(self.spark, overrides):
                return writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/progress"
                )
