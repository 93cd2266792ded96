"""Cluster near-duplicate documents using HyperMinHash LSH bands and exact Jaccard similarity.

1. Sketch every text in one pass. Documents with identical shingle sets are linked immediately, and
   only one representative moves on to the next step.
2. Bucket documents that match on a band of registers. Each is compared with the first document
   (the pivot) of its buckets, which links even a huge cluster of near-duplicates in linear time.
3. Compare documents that still share a bucket with another component in bounded tiles, so no link
   that could change a component is skipped. A pair that shares several bands is compared only in
   the first.

Every pair is screened by estimated similarity, then verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import hyperminhash, tiles
from riskloom.llm.arrays import (
    binary_array,
    split_batches_by_bytes,
    list_array,
    binary_to_matrix,
    flatten_matrix,
    splitmix64,
)
from riskloom.llm.components import connected_components
from riskloom.llm.expressions import content_hash
from riskloom.operators.skew import broadcast_if_small
from riskloom.session import stage
from riskloom.sources.scratch import ScratchDirectory

_SKETCHES_SCHEMA = "id long, n_shingles long, fingerprint binary, buckets array<long>"
_CANDIDATES_SCHEMA = "id long, n_shingles long, registers binary, text binary"
_BATCH_BYTES = 2 << 20
_SKETCH_BATCH_SIZE = 1024
_SHINGLES_PER_WEIGHT = 512
_MAX_CACHED_SHINGLES = 500_000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than a
    shingle has its whole word sequence as its only shingle. Rows with a null id, or with a null or
    blank text, are never linked. Rows with the same id are treated as one document, with the links
    of all its texts.

    There are no false positives. ``max_miss_rate`` is the probability that a pair exactly at the
    threshold shares no band. ``block_size`` (short documents per side of a tile) and ``max_blocks``
    (the size above which a bucket is split by rare shingles) only affect performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss_rate: float = 1e-5
    block_size: int = 256
    max_blocks: int = 16
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

        ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true
        if that is the row's own id.
        """
        texts = docs.select(
            F.col(self.id_column).cast("long").alias("id"),
            F.coalesce(self.text_column, F.lit("")).cast("binary").alias("text"),
        )
        with ScratchDirectory(docs.sparkSession) as scratch:
            sketches = scratch.stage(texts.mapInArrow(self._sketch, _SKETCHES_SCHEMA))
            valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
            components = self._components(texts, valid_sketches, scratch)
            return stage(
                sketches.join(components, "id", "left").select(
                    F.col("id").alias(self.id_column),
                    "n_shingles",
                    F.coalesce("component", "id").alias("component_id"),
                    F.col("component").isNull().alias("kept"),
                )
            )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the row with the smallest id in each component, keeping all columns.

        Ties between rows with that id are broken by content hash, so the result is deterministic.
        """
        key = self.id_column
        id_counts = self.find(docs).groupBy(key, "kept").count()
        duplicates = stage(id_counts.filter("NOT kept OR count > 1"))
        deduplicated = docs.join(
            broadcast_if_small(duplicates.select(key)), key, "left_anti"
        )
        repeated_ids = duplicates.filter("kept").select(key)
        if not repeated_ids.isEmpty():
            repeated_rows = docs.join(
                broadcast_if_small(repeated_ids), key, "left_semi"
            )
            deduplicated = deduplicated.union(_deduplicate_by_id(repeated_rows, key))
        return deduplicated.to(docs.schema)

    def _components(
        self, texts: DataFrame, sketches: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        unique_sketches = scratch.stage(
            sketches.groupBy("fingerprint", "n_shingles").agg(
                F.min("id").alias("id"),
                F.first("buckets").alias("buckets"),
                F.count("*").alias("n"),
            )
        )
        representatives = unique_sketches.filter("n > 1").select(
            "fingerprint", F.col("id").alias("original")
        )
        exact_edges = sketches.join(representatives, "fingerprint").select(
            "id", "original"
        )

        bucket_entries = unique_sketches.withColumn("bucket", F.explode("buckets"))
        members = tiles.drop_singleton_buckets(self._weighted(bucket_entries), scratch)
        member_ids = broadcast_if_small(scratch.stage(members.select("id").distinct()))
        member_texts = texts.join(member_ids, "id", "left_semi").distinct()
        candidates = scratch.stage(
            member_texts.mapInArrow(self._with_registers, _CANDIDATES_SCHEMA)
        )

        pivot_edges = self._links(
            tiles.build_pivot_tiles(members), candidates, self._screen
        )
        partial_components = connected_components(
            exact_edges.union(pivot_edges), scratch
        )
        pending_tiles = self._open_tiles(
            members, partial_components, candidates, scratch
        )
        tile_edges = self._links(
            pending_tiles, candidates, self._screen_in_first_band, self._with_buckets
        )
        return connected_components(partial_components.union(tile_edges), scratch)

    def _open_tiles(
        self,
        members: DataFrame,
        components: DataFrame,
        candidates: DataFrame,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Build tiles for documents that share a bucket but are still in different components.

        Pivots are excluded because they have already been compared with their whole bucket.
        """
        grouped = tiles.with_groups(members.filter("id != pivot"), components)
        multi_group_buckets = tiles.find_multi_group_buckets(grouped, scratch)
        hot_buckets = multi_group_buckets.filter(
            F.col("rest_weight") > self.block_size * self.max_blocks
        )
        if not hot_buckets.isEmpty():
            hot_members = members.join(hot_buckets, "bucket", "left_semi")
            rebucketed = self._rare_shingle_buckets(
                candidates.join(hot_members, "id", "left_semi"), scratch
            )
            regular_members = grouped.join(hot_buckets, "bucket", "left_anti")
            grouped = scratch.stage(
                regular_members.unionByName(tiles.with_groups(rebucketed, components))
            )
            multi_group_buckets = tiles.find_multi_group_buckets(grouped, scratch)
        return tiles.build_bucket_tiles(grouped, multi_group_buckets, self.block_size)

    def _rare_shingle_buckets(
        self, candidates: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Use prefix filtering to rebucket unlinked documents that collide on a common passage.

        With shingles ordered rarest first, two matching sets must share one of the first
        ``n - ceil(threshold * n) + 1`` of each. No link is lost, and the common passage sorts last.
        """
        shingles = scratch.stage(
            candidates.mapInArrow(
                self._list_shingles, "id long, n_shingles long, bucket long"
            )
        )
        frequencies = scratch.stage(shingles.groupBy("bucket").count())
        rank = F.row_number().over(Window.partitionBy("id").orderBy("count", "bucket"))
        # Count from the end so that the bound also holds for an id with several texts.
        id_window = Window.partitionBy("id")
        n_following = F.count("*").over(id_window) - rank
        min_overlap = F.floor(self.threshold * F.min("n_shingles").over(id_window))
        ranked = shingles.join(frequencies, "bucket").withColumn(
            "rare", n_following >= min_overlap - 1
        )
        return self._weighted(ranked.filter("rare AND count > 1"))

    def _weighted(self, entries: DataFrame) -> DataFrame:
        weight = F.least(
            F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT), F.lit(self.block_size)
        )
        return entries.select("bucket", "id", weight.alias("weight"))

    def _links(
        self,
        tile_rows: DataFrame,
        candidates: DataFrame,
        screen: tiles.ScreenFn,
        derive: tiles.DeriveFn | None = None,
    ) -> DataFrame:
        sketch_columns = ["n_shingles", "registers"]
        return tiles.compare_tile_pairs(
            tile_rows,
            candidates,
            sketch_columns,
            screen,
            self._confirm,
            "a long, b long",
            derive,
        )

    def _sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_width = hyperminhash.choose_band_width(self.threshold, self.max_miss_rate)
        for batch, shingle_sets, sizes in self._hashed(batches):
            fingerprints = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
            buckets = hyperminhash.band_keys(
                hyperminhash.compute_sketches(shingle_sets), band_width
            )
            columns = [
                batch["id"],
                sizes,
                fingerprints,
                list_array(*flatten_matrix(buckets)),
            ]
            yield pa.record_batch(
                columns, ["id", "n_shingles", "fingerprint", "buckets"]
            )

    def _with_registers(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets, sizes in self._hashed(batches):
            registers = binary_array(
                *flatten_matrix(hyperminhash.compute_sketches(shingle_sets))
            )
            columns = [batch["id"], sizes, registers, batch["text"]]
            yield pa.record_batch(columns, ["id", "n_shingles", "registers", "text"])

    def _list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets, sizes in self._hashed(batches):
            ids = np.repeat(batch["id"].to_numpy(), sizes)
            columns = [
                ids,
                np.repeat(sizes, sizes),
                np.concatenate(shingle_sets).view(np.int64),
            ]
            yield pa.record_batch(columns, ["id", "n_shingles", "bucket"])

    def _hashed(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            shingle_sets = [
                shingle_hashes(text, self.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch, shingle_sets, np.array(
                [len(hashes) for hashes in shingle_sets]
            )

    def _screen(
        self, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        registers = binary_to_matrix(rows["registers"], np.uint16)
        sizes = rows["n_shingles"].to_numpy()
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        is_candidate = smaller >= np.floor(self.threshold * larger)
        left = left[is_candidate]
        right = right[is_candidate]
        is_candidate[is_candidate] = hyperminhash.may_reach_threshold(
            self.threshold, registers[left], registers[right], sizes[left], sizes[right]
        )
        return is_candidate

    def _with_buckets(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        band_width = hyperminhash.choose_band_width(self.threshold, self.max_miss_rate)
        registers = binary_to_matrix(rows["registers"], np.uint16)
        chunks = np.array_split(registers, len(rows) // _SKETCH_BATCH_SIZE + 1)
        keys = np.concatenate(
            [hyperminhash.band_keys(chunk, band_width) for chunk in chunks]
        )
        return rows.append_column("buckets", list_array(*flatten_matrix(keys)))

    def _screen_in_first_band(
        self, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Apply :meth:`_screen`, skipping pairs that are handled by an earlier band's bucket.

        A rare-shingle bucket matches none of a pair's bands, so it is treated as the first.
        """
        keys = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)
        left_keys = keys[left]
        shared_bands = left_keys == keys[right]
        is_current_band = shared_bands & (
            left_keys == rows["bucket"].to_numpy()[left, None]
        )
        is_candidate = is_current_band.argmax(axis=1) <= shared_bands.argmax(axis=1)
        is_candidate[is_candidate] = self._screen(
            rows, left[is_candidate], right[is_candidate]
        )
        return is_candidate

    def _confirm(
        self, rows: pa.RecordBatch, pairs: tiles.PairBatches
    ) -> pa.RecordBatch:
        """Return edges between groups by exact Jaccard similarity, skipping already connected pairs."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        groups = rows["group"].to_pylist()
        cache = _ShingleCache(rows["text"], self.shingle_words)
        parents: dict[int, int] = {}
        for left_indices, right_indices in pairs:
            for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                roots = _find_root(parents, groups[left]), _find_root(
                    parents, groups[right]
                )
                if roots[0] != roots[1]:
                    left_set = cache.of_row(left)
                    right_set = cache.of_row(right)
                    overlap = len(left_set & right_set)
                    if denominator * overlap >= numerator * (
                        len(left_set) + len(right_set) - overlap
                    ):
                        parents[max(roots)] = min(roots)
        endpoints = [
            pa.array(nodes, pa.int64()) for nodes in (parents.keys(), parents.values())
        ]
        return pa.record_batch(endpoints, ["a", "b"])


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = splitmix64(hashes[:-1]) + word_hashes[offset:]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class _ShingleCache:
    """Cache of each text's unhashed shingle set, cleared when it exceeds a fixed size."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        self._texts = texts
        self._shingle_words = shingle_words
        self._sets: dict[bytes, set[bytes]] = {}
        self._n_shingles = 0

    def of_row(self, row_index: int) -> set[bytes]:
        text = self._texts[row_index].as_py()
        if text not in self._sets:
            if self._n_shingles > _MAX_CACHED_SHINGLES:
                self._sets, self._n_shingles = {}, 0
            words = text.lower().split()
            shifted = (
                words[offset:] for offset in range(min(self._shingle_words, len(words)))
            )
            self._sets[text] = set(map(b" ".join, zip(*shifted)))
            self._n_shingles += len(words)
        return self._sets[text]


def _deduplicate_by_id(docs: DataFrame, id_column: str) -> DataFrame:
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    return (
        rows.groupBy("id")
        .agg(F.min_by("row", content_hash("row")).alias("row"))
        .select("row.*")
    )


def _find_root(parents: dict[int, int], node: int) -> int:
    """Return the union-find root of a node, using path halving."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
