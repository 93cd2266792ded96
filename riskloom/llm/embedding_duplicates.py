"""Cluster near-duplicate embeddings using E8 lattice hashing and exact cosine similarity.

Vectors that share a lattice cell are prefiltered with a 256-bit SimHash sketch, then verified by
their cosine similarity in double precision. Links are counted within tasks and never materialised.

Exact duplicates and dense clusters would still need one comparison per pair. To avoid that, members
of large cells are first grouped into *balls*: vectors within half the threshold angle of a centre.
By the triangle inequality, all members of a ball are linked, so its size gives the link count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import tiles
from riskloom.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    binary_to_matrix,
    lengths_to_offsets,
    concat_ranges,
    flatten_matrix,
)
from riskloom.llm.components import connected_components
from riskloom.llm.lattice import LatticeHash
from riskloom.operators.skew import broadcast_if_small
from riskloom.session import stage
from riskloom.sources.scratch import ScratchDirectory

_INDEX_SCHEMA = (
    "id long, signs binary, buckets array<long>, vector array<double>, norm double"
)
_LINK_COUNTS_SCHEMA = "id long, n_links long, neighbour long"
_SIGN_BITS = 256
_MARGIN_STDDEVS = 6
_VECTOR_BATCH_SIZE = 2048
# Prevents rounding error from putting two vectors just below the threshold into the same ball.
_BALL_MARGIN = 1e-9


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors whose cosine similarity is at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability
    ``recall`` regardless of table size, and more similar pairs with higher probability. A vector is
    never linked if it is null, empty or zero, has a null or non-finite component, or has a null ID.
    Vectors of different dimensions are never linked. For duplicate IDs, the greatest vector is used.

    ``ball_size`` (the minimum cell size for grouping into balls) and ``block_size`` (the number of
    vectors per side of a tile) only affect performance.
    """

    threshold: float = 0.9
    recall: float = 0.995
    n_probes: int = 8
    seed: int = 0
    ball_size: int = 16
    block_size: int = 1024
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in [0.5, 1) and the recall in (0, 1)"
            )

    def find(self, embeddings: DataFrame) -> DataFrame:
        """Return the ID, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

        ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true
        if that is the row's own ID.
        """
        rows = embeddings.select(
            F.col(self.id_column).cast("long").alias("id"),
            F.col(self.vector_column).alias("vector"),
        )
        valid_rows = rows.filter(
            F.col("id").isNotNull() & _is_finite_nonzero(F.col("vector"))
        )
        with ScratchDirectory(embeddings.sparkSession) as scratch:
            hashing = LatticeHash.design(
                rows.count(), self.threshold, self.recall, self.n_probes, self.seed
            )
            vectors = valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))
            indexed = scratch.stage(
                vectors.mapInArrow(partial(_index_vectors, hashing), _INDEX_SCHEMA)
            )
            link_counts = scratch.stage(self._tallies(indexed, hashing, scratch))
            components = connected_components(
                link_counts.select("id", "neighbour"), scratch
            )
            degrees = link_counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
            return stage(
                rows.join(degrees, "id", "left")
                .join(components, "id", "left")
                .select(
                    F.col("id").alias(self.id_column),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.col("component").isNull().alias("kept"),
                )
            )

    def _tallies(
        self, indexed: DataFrame, hashing: LatticeHash, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return partial link counts per vector, each with an ID from the same component."""
        entries = indexed.select(F.explode("buckets").alias("bucket"), "id")
        members = tiles.drop_singleton_buckets(entries, scratch).withColumn(
            "weight", F.lit(1)
        )
        balls = scratch.stage(self._balls(members, indexed))
        ball_sizes = scratch.stage(balls.groupBy("centre").count())
        ball_counts = balls.join(broadcast_if_small(ball_sizes), "centre").select(
            "id",
            (F.col("count") - 1).alias("n_links"),
            F.col("centre").alias("neighbour"),
        )
        grouped = tiles.with_groups(members, balls)
        tiled = tiles.build_bucket_tiles(
            grouped, tiles.find_multi_group_buckets(grouped, scratch), self.block_size
        )
        verify = partial(self._confirm, hashing)
        tile_counts = tiles.compare_tile_pairs(
            tiled, indexed, ["signs"], self._screen, verify, _LINK_COUNTS_SCHEMA
        )
        return ball_counts.union(tile_counts)

    def _balls(self, members: DataFrame, indexed: DataFrame) -> DataFrame:
        """Assign vectors in large cells a ``centre``: the smallest pivot ID within the ball radius."""
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + _BALL_MARGIN
        vectors = indexed.select("id", "vector", "norm")
        products = F.zip_with("vector", "pivot_vector", lambda x, y: x * y)
        dot = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return (
            members.filter(F.col("n_members") >= self.ball_size)
            .select("id", "pivot")
            .distinct()
            .join(vectors, "id")
            .join(vectors.toDF("pivot", "pivot_vector", "pivot_norm"), "pivot")
            .filter(dot >= half_angle_cosine * F.col("norm") * F.col("pivot_norm"))
            .groupBy("id")
            .agg(F.min("pivot").alias("centre"))
        )

    def _screen(
        self, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Prefilter candidate pairs by the Hamming distance between their SimHash sketches.

        A random hyperplane separates two vectors with probability angle / pi.
        """
        mismatch_prob = math.acos(self.threshold) / math.pi
        expected = _SIGN_BITS * mismatch_prob
        max_distance = expected + _MARGIN_STDDEVS * math.sqrt(
            expected * (1 - mismatch_prob) + 1
        )
        signs = binary_to_matrix(rows["signs"], np.uint64)
        return np.bitwise_count(signs[left] ^ signs[right]).sum(axis=1) <= max_distance

    def _confirm(
        self, hashing: LatticeHash, rows: pa.RecordBatch, pairs: tiles.PairBatches
    ) -> pa.RecordBatch:
        """Verify candidate pairs by exact cosine similarity and count each row's links.

        To avoid double counting, a pair is only counted in the lowest cell its vectors share.
        """
        ids = rows["id"].to_numpy()
        buckets = rows["bucket"].to_numpy()
        cells = flatten_lists(rows["buckets"])[0].reshape(
            len(rows), -1, hashing.n_probes
        )
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right in pairs:
            shared = (cells[left][..., None] == cells[right][..., None, :]).any(axis=3)
            shares_lower_cell = (
                shared & (cells[left] < buckets[left, None, None])
            ).any(axis=(1, 2))
            left = left[~shares_lower_cell]
            right = right[~shares_lower_cell]
            linked = _cosine_similarities(rows, left, right) >= self.threshold
            np.add.at(n_links, np.concatenate([left[linked], right[linked]]), 1)
            roots = _merge_components(roots, left[linked], right[linked])
        link_counts = pa.record_batch(
            [ids, n_links, ids[roots]], ["id", "n_links", "neighbour"]
        )
        return link_counts.filter(n_links > 0)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _index_vectors(
    hashing: LatticeHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, offsets = flatten_lists(batch["vector"])
        lengths = np.diff(offsets)
        for dimension in np.unique(lengths).tolist():
            hyperplanes = np.random.default_rng(hashing.seed).standard_normal(
                (dimension, _SIGN_BITS)
            )
            same_dim_rows = np.flatnonzero(lengths == dimension)
            for rows in np.array_split(
                same_dim_rows, math.ceil(len(same_dim_rows) / _VECTOR_BATCH_SIZE)
            ):
                vectors = values[offsets[rows, None] + np.arange(dimension)].astype(
                    np.float64
                )
                # Scale by a power of two, which preserves cosines, so the norm can't overflow or underflow.
                vectors = np.ldexp(
                    vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
                )
                norms = np.linalg.norm(vectors, axis=1)
                columns = {
                    "id": batch["id"].take(rows),
                    "signs": binary_array(
                        *flatten_matrix(np.packbits(vectors @ hyperplanes > 0, axis=1))
                    ),
                    "buckets": list_array(
                        *flatten_matrix(hashing.cells(vectors / norms[:, None]))
                    ),
                    "vector": list_array(*flatten_matrix(vectors)),
                    "norm": norms,
                }
                yield pa.record_batch(columns)


def _cosine_similarities(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair, or -1 if the dimensions differ."""
    (values, offsets), norms = flatten_lists(rows["vector"]), rows["norm"].to_numpy()
    dims = np.diff(offsets)
    lengths = np.minimum(dims[left], dims[right])
    products = (
        values[concat_ranges(offsets[left], lengths)]
        * values[concat_ranges(offsets[right], lengths)]
    )
    dots = np.add.reduceat(products, lengths_to_offsets(lengths)[:-1])
    return np.where(
        dims[left] == dims[right], dots / (norms[left] * norms[right]), -1.0
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply new links to the union-find ``roots``, each row's smallest connected row index."""
    while (roots[left] != roots[right]).any():
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
