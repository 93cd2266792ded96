"""Deterministic stratified train/test split with exact sizes and no shuffle or sort of the rows.

Each row gets a seeded hash of its ID, and the lowest hashes in each class form the test set, so
only a per-class hash threshold has to be found. Histograms of the hashes refine that threshold by
twelve bits per pass, and the split itself is then a comparison against a constant.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted, require_columns
from riskloom.operators.preparation import filter_labelled_rows

TEST_FRACTION = 0.25
SEED = 42
_HASH_BITS = 60
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class TrainTestSplit:
    """The labelled rows with a ``split_name`` of train or test, and the row counts per class."""

    rows: DataFrame
    train_sizes: Mapping[int, int]
    test_sizes: Mapping[int, int]

    def part(self, name: str) -> DataFrame:
        return self.rows.filter(F.col("split_name") == name).drop("split_name")


def allocate_class_quotas(
    class_sizes: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate ``ceil(fraction * n)`` rows by largest remainder; ties go to the lower label."""
    total = sum(class_sizes.values())
    total_quota = math.ceil(Fraction(str(fraction)) * total)
    quotas = {label: total_quota * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(total_quota * class_sizes[label] % total), label),
    )
    for label in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label_col: str,
    id_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> TrainTestSplit:
    """Split the rows labelled 0 or 1, independently of row order and file layout.

    Rows with equal ``id_cols`` stay in one split, so duplicates don't leak into the test set. Sizes
    are exact unless duplicates straddle a class's quota, in which case they all go to test.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie between 0 and 1")
    require_columns(df, id_cols, "id columns")
    labelled = filter_labelled_rows(df, label_col)
    target = F.col(quoted(label_col)).cast("int")
    id_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *map(quoted, id_cols)), 64 - _HASH_BITS
    )
    hashes = labelled.select(target.alias("class"), id_hash.alias("draw"))

    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _hash_histograms(hashes, shift)
    class_sizes = {
        label: sum(histogram.values()) for label, histogram in histograms.items()
    }
    thresholds = {
        label: _ClassThreshold(quota)
        for label, quota in allocate_class_quotas(class_sizes, test_fraction).items()
    }
    while True:
        boundary_buckets = {
            label: thresholds[label].admit(h, shift) for label, h in histograms.items()
        }
        if all(bucket is None for bucket in boundary_buckets.values()):
            break
        in_boundary_bucket = F.shiftright("draw", shift) == _value_for_class(
            F.col("class"), boundary_buckets
        )
        shift -= _BITS_PER_PASS
        histograms = _hash_histograms(hashes.filter(in_boundary_bucket), shift)

    hash_limit = _value_for_class(
        target, {label: threshold.limit for label, threshold in thresholds.items()}
    )
    return TrainTestSplit(
        labelled.withColumn(
            "split_name", F.when(id_hash < hash_limit, "test").otherwise("train")
        ),
        train_sizes={
            label: class_sizes[label] - threshold.n_below
            for label, threshold in thresholds.items()
        },
        test_sizes={
            label: threshold.n_below for label, threshold in thresholds.items()
        },
    )


@dataclass
class _ClassThreshold:
    """The hash threshold below which a class's rows go to test, raised until the quota is met."""

    quota: int
    limit: int = 0
    n_below: int = 0

    def admit(self, histogram: Mapping[int, int], shift: int) -> int | None:
        """Advance the threshold by whole buckets and return the bucket to refine next, if any."""
        for bucket, n in sorted(histogram.items()):
            if self.n_below >= self.quota:
                break
            if self.n_below + n > self.quota and shift > 0:
                return bucket
            self.limit, self.n_below = (bucket + 1) << shift, self.n_below + n
        return None


def _hash_histograms(hashes: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    """Count rows per class and hash bucket, collecting at most 2 x 4096 counts."""
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for label, bucket, n in (
        hashes.groupBy("class", F.shiftright("draw", shift)).count().collect()
    ):
        histograms[label][bucket] = n
    return histograms


def _value_for_class(
    target: Column, values_by_class: Mapping[int, int | None]
) -> Column:
    return F.when(target == 0, values_by_class.get(0)).otherwise(values_by_class.get(1))
