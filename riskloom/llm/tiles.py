"""Pairwise comparison within hash buckets, without materializing all pairs or collecting a bucket.

Each member has a ``group``, within which comparisons are skipped, and a ``weight`` that estimates its
memory use. A large bucket is split into blocks of bounded weight, and each pair of blocks forms a
*tile* that is compared in a single task. The bucket's highest-weight group, its *core*, gets separate
blocks that are never paired with each other, so a bucket of known duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import slices_by_weight, concat_ranges
from riskloom.operators.skew import broadcast_if_small, find_hot_keys
from riskloom.sources.scratch import ScratchDirectory

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]
ScreenFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]
DeriveFn = Callable[[pa.RecordBatch], pa.RecordBatch]
ConfirmFn = Callable[[pa.RecordBatch, PairBatches], pa.RecordBatch]

_TILE_KEYS = ["bucket", "low_block", "high_block"]
_TILE_ROW_COLUMNS = [*_TILE_KEYS, "block", "id", "group"]
_PAIR_BATCH_SIZE = 4096


def drop_singleton_buckets(entries: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the entries (``bucket``, ``id``) whose bucket has more than one member.

    Adds the bucket's size as ``n_members`` and its minimum id as ``pivot``. A window computes both in
    one shuffle, regardless of how many buckets are shared. Hot buckets too large for one task bypass
    the window: there are few, so their stats are partially aggregated before the shuffle and broadcast.
    """
    aggregates = {"pivot": F.min("id"), "n_members": F.count("*")}
    hot_keys = find_hot_keys(entries, ["bucket"])
    non_hot_df = entries.filter(~hot_keys.contains_row()) if hot_keys else entries
    bucket_window = Window.partitionBy("bucket")
    members = non_hot_df.withColumns(
        {name: agg.over(bucket_window) for name, agg in aggregates.items()}
    )
    if hot_keys:
        hot_df = entries.filter(hot_keys.contains_row())
        hot_stats_df = hot_df.groupBy("bucket").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        members = members.unionByName(hot_df.join(F.broadcast(hot_stats_df), "bucket"))
    return scratch.stage(members.filter("bucket IS NOT NULL AND n_members > 1"))


def with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``group`` from a materialized id-to-group table; unmatched ids form singleton groups."""
    joined_df = members.join(
        broadcast_if_small(groups.toDF("id", "group")), "id", "left"
    )
    return joined_df.select(
        "bucket", "id", "weight", F.coalesce("group", "id").alias("group")
    )


def find_multi_group_buckets(
    members: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``core``, ``core_weight`` and ``rest_weight`` for each bucket with multiple groups."""
    heaviest_group = F.max(F.struct("weight", "group"))
    return scratch.stage(
        members.groupBy("bucket", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            heaviest_group["group"].alias("core"),
            heaviest_group["weight"].alias("core_weight"),
            (F.sum("weight") - heaviest_group["weight"]).alias("rest_weight"),
        )
        .filter("rest_weight > 0")
    )


def build_bucket_tiles(
    members: DataFrame, multi_group_buckets: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles so that each cross-group pair of members in a bucket is compared exactly once."""
    needs_split = F.col("core_weight") + F.col("rest_weight") > block_weight
    n_rest_blocks = F.ceil(F.col("rest_weight") / block_weight)
    n_core_blocks = F.when(
        needs_split, F.ceil(F.col("core_weight") / block_weight)
    ).otherwise(0)
    in_core = needs_split & (F.col("group") == F.col("core"))
    id_hash = F.xxhash64("id")
    block = F.when(in_core, n_rest_blocks + F.pmod(id_hash, n_core_blocks)).otherwise(
        F.pmod(id_hash, n_rest_blocks)
    )
    n_paired_blocks = F.when(in_core, n_rest_blocks).otherwise(
        n_rest_blocks + n_core_blocks
    )
    return (
        members.join(broadcast_if_small(multi_group_buckets), "bucket")
        .withColumn("block", block)
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn("low_block", F.least("block", "met"))
        .withColumn("high_block", F.greatest("block", "met"))
        .select(_TILE_ROW_COLUMNS)
    )


def build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per member, pairing it with the pivots of its buckets (at most one per bucket)."""
    pivots_df = (
        members.filter("id != pivot")
        .groupBy("id")
        .agg(F.collect_set("pivot").alias("pivots"))
    )
    return pivots_df.select(
        F.col("id").alias("bucket"),
        F.posexplode(F.array_prepend("pivots", F.col("id"))).alias("place", "member"),
    ).select(
        "bucket",
        F.lit(0).alias("low_block"),
        F.lit(1).alias("high_block"),
        F.least("place", F.lit(1)).alias("block"),
        F.col("member").alias("id"),
        F.col("member").alias("group"),
    )


def compare_tile_pairs(
    tiles: DataFrame,
    items: DataFrame,
    sketch_columns: Sequence[str],
    screen: ScreenFn,
    confirm: ConfirmFn,
    schema: str,
    derive: DeriveFn | None = None,
) -> DataFrame:
    """Prefilter each tile's pairs using compact sketches, then verify the candidates on full items.

    ``screen`` takes a batch and two arrays of row indices, and returns a mask of candidate pairs.
    Only members of a candidate pair are joined to the remaining columns of ``items``.
    ``confirm`` takes those rows and their candidate pairs, and returns rows matching ``schema``.
    ``derive`` runs first and adds columns for ``screen`` that are cheaper to compute than to shuffle.
    """

    def prepare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_batches = _rebatch_by_tile(batches)
        return map(derive, tile_batches) if derive else tile_batches

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in prepare_batches(batches):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _generate_candidate_pairs(batch, screen):
                is_candidate[left] = is_candidate[right] = True
            yield batch.select(_TILE_ROW_COLUMNS).filter(is_candidate)

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in prepare_batches(batches):
            yield confirm(batch, _generate_candidate_pairs(batch, screen))

    sketches_df = _repartition_by_tile(
        tiles.join(items.select("id", *sketch_columns), "id")
    )
    candidates_df = sketches_df.mapInArrow(
        filter_candidates, sketches_df.select(_TILE_ROW_COLUMNS).schema
    )
    return _repartition_by_tile(candidates_df.join(items, "id")).mapInArrow(
        verify_candidates, schema
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    """Colocate each tile's rows. A fixed count stops AQE coalescing, as few rows can yield many pairs."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on tile boundaries, so that no tile spans two batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = int(
            np.searchsorted(_run_ends(combined, _TILE_KEYS), len(combined))
        )
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = combined[last_tile_start:]
    if pending:
        yield pending


def _generate_candidate_pairs(batch: pa.RecordBatch, screen: ScreenFn) -> PairBatches:
    row_indices = np.arange(len(batch))
    groups = batch["group"].to_numpy()
    is_diagonal_tile = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    right_starts = np.where(
        is_diagonal_tile, row_indices + 1, _run_ends(batch, [*_TILE_KEYS, "block"])
    )
    pair_counts = _run_ends(batch, _TILE_KEYS) - right_starts
    for row_slice in slices_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[row_slice], pair_counts[row_slice])
        right = concat_ranges(right_starts[row_slice], pair_counts[row_slice])
        is_cross_group = groups[left] != groups[right]
        left = left[is_cross_group]
        right = right[is_cross_group]
        is_candidate = screen(batch, left, right)
        if is_candidate.any():
            yield left[is_candidate], right[is_candidate]


def _run_ends(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal values in ``columns``."""
    is_boundary = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in columns], axis=0
    )
    ends = np.append(np.flatnonzero(is_boundary) + 1, len(batch))
    return np.repeat(ends, np.diff(ends, prepend=0))
