"""Hot key detection and skew-tolerant joins.

Sampling only determines how work is partitioned. Every row is processed regardless, so an
unrepresentative sample can hurt performance but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted
from riskloom.functions.times import FULL_PRECISION_OPTIONS
from riskloom.session import cached

MIN_HOT_ROWS_SETTING = "spark.riskloom.minHotKeyRows"
MAX_BROADCAST_ROWS = 250_000
_DEFAULT_MIN_HOT_ROWS = 30_000
_MIN_SLICED_TABLE_ROWS = 500
# Split the smallest hot key into this many slices so that slices distribute evenly across tasks.
_MIN_SLICES = 4
_SAMPLES_PER_SLICE = 32
# Caps a table at about 65,536 slices, which also bounds per-slice data collected or broadcast.
_MAX_TASKS = 8192


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table whose row count exceeds half the average number of rows per task.

    ``key_hash`` is the SQL expression that hashes a row's key. ``cuts`` maps each hot key's hash,
    largest key first, to the ascending range boundaries that split it into equal-sized slices.
    Boundaries are serialized as JSON to support any ``order_type``.
    """

    key_hash: str
    cuts: Mapping[int, Sequence[str]] = field(default_factory=dict)
    order_type: str = "int"

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def contains_row(self) -> Column:
        return F.expr(f"{self.key_hash} IN ({', '.join(map(str, self.cuts))})")

    def n_slices(self) -> Column:
        """Return the number of slices for the row's key, or 1 if the key is not hot."""
        slice_count = self._for_key(
            (len(boundaries) + 1 for boundaries in self.cuts.values()), "int"
        )
        return F.when(self.contains_row(), slice_count).otherwise(1)

    def slice_number(self, order_col: str) -> Column:
        """Return a slice number, monotonic in ``order_col`` within a hot key; null for other keys.

        Rows between two boundaries share an even number. Rows on a boundary, or with a null order
        value, get an odd number, so a heavily repeated order value always has its own slice.
        """
        # Prepend null to every list so that boundary n is at index n.
        boundaries_per_key = [
            dict.fromkeys(["null", *boundaries]) for boundaries in self.cuts.values()
        ]
        key_boundaries = self._for_key(
            map(_to_json_array, boundaries_per_key), f"array<{self.order_type}>"
        )
        bits = [
            1 << power
            for power in reversed(range(max(map(len, boundaries_per_key)).bit_length()))
        ]
        value = F.col(quoted(order_col))

        # Use a single expression: chaining one projection per step makes planning time exponential.
        def binary_search(boundaries: Column) -> Column:
            def search_step(index: Column, bit: Column) -> Column:
                candidate = index.bitwiseOR(bit)
                return F.call_function(
                    "if", F.get(boundaries, candidate) <= value, candidate, index
                )

            def to_slice_number(index: Column) -> Column:
                return 2 * index - boundaries[index].eqNullSafe(value).cast("int")

            return F.aggregate(
                _array_literal(bits, "int"), F.lit(0), search_step, to_slice_number
            )

        return F.when(
            self.contains_row(), F.transform(F.array(key_boundaries), binary_search)[0]
        )

    def _for_key(self, json_values: Iterable[object], sql_type: str) -> Column:
        """Look up the value for the row's key in ``json_values``, which has one per hot key."""
        position = F.array_position(
            _array_literal(self.cuts, "bigint"), F.expr(self.key_hash)
        )
        return F.get(_array_literal(json_values, sql_type), position - 1)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_col: str | None = None
) -> HotKeys:
    """Find the hot keys of ``df`` and, given ``order_col``, their equal-sized slice boundaries.

    A single pass samples the key and order columns at a rate high enough for the smallest possible
    hot key. The sample also estimates the row count. With no keys, the whole table is one hot key.
    """
    key_hash = _key_hash_sql(df, keys)
    projected = df.selectExpr(
        f"{key_hash} AS key", f"{quoted(order_col) if order_col else 0} AS at"
    )
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    )
    if not keys:
        boundaries = _compute_slice_boundaries(
            projected, 1.0, min(min_hot_rows, _MIN_SLICED_TABLE_ROWS)
        )
    else:
        fraction = min(1.0, _MIN_SLICES * _SAMPLES_PER_SLICE / min_hot_rows)
        with cached(projected.sample(fraction, seed=0)) as sample:
            boundaries = _compute_slice_boundaries(sample, fraction, min_hot_rows)
    return HotKeys(key_hash, boundaries, dict(projected.dtypes)["at"])


def _compute_slice_boundaries(
    sample: DataFrame, sample_fraction: float, min_hot_rows: int
) -> dict[int, list[str]]:
    """Downsample to a fixed n rows per slice and take every nth row of a hot key as a boundary."""
    n_rows = sample.count() / sample_fraction
    if n_rows <= min_hot_rows:
        return {}
    hot_threshold = max(
        n_rows / min(get_shuffle_parallelism(sample.sparkSession), _MAX_TASKS) / 2,
        min_hot_rows,
    )
    target_fraction = min(
        sample_fraction, _MIN_SLICES * _SAMPLES_PER_SLICE / hot_threshold
    )

    key_window = Window.partitionBy("key").orderBy("at")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_rows = (
        sample.sample(target_fraction / sample_fraction, seed=1 << 32)
        .withColumns(
            {
                "rank": F.row_number().over(key_window),
                "size": F.count("*").over(unbounded_window),
            }
        )
        .filter(
            f"size >= {hot_threshold * target_fraction} AND rank % {_SAMPLES_PER_SLICE} = 0"
        )
        .select(
            -F.col("size"),
            "key",
            "rank",
            F.to_json(F.array("at"), FULL_PRECISION_OPTIONS),
        )
    )
    boundaries: dict[int, list[str]] = {}
    for _, key, _, json_array in sorted(boundary_rows.collect()):
        boundaries.setdefault(key, []).append(json_array[1:-1])
    return boundaries


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with at most one row per key, salting the hot keys.

    Only the lookup rows of hot keys are replicated. Spark can still auto-broadcast a small table.
    """
    hot_keys = find_hot_keys(rows, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.join(lookup, list(keys), "left")
    n_slices = hot_keys.n_slices()
    salt = F.when(
        hot_keys.contains_row(), deterministic_salt(rows, n_slices)
    ).otherwise(0)
    salted = rows.withColumn("_salt", salt)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the limit.

    Larger tables are shuffled as usual, and adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def make_key_filter(
    keys_df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the keys in ``keys_df`` before any shuffle.

    The filter is a broadcast semi join, so it is a no-op if ``keys_df`` has too many rows.
    Pass ``n_rows`` to avoid a scan when the row count of ``keys_df`` is already known.
    """
    if (keys_df.count() if n_rows is None else n_rows) > MAX_BROADCAST_ROWS:
        return lambda df: df
    broadcast_keys = F.broadcast(keys_df.select(*keys))
    return lambda df: df.join(broadcast_keys, list(keys), "left_semi")


def deterministic_salt(df: DataFrame, n_values: Column) -> Column:
    """Return a salt in ``[0, n_values)`` that is stable across task retries.

    Unlike a random number or a row counter, it doesn't depend on row order within a task.
    The input partition ID is included in the hash to spread out even identical rows.
    """
    unhashable_types = ("map<", "variant")
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if not any(x in dtype for x in unhashable_types)
    ]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), n_values).cast(
        "int"
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Build the key hash SQL, casting to the key types of ``df`` so hashes match across tables."""
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({quoted(k)} AS {dtypes[k]})' for k in keys) or 0})"


def _array_literal(json_values: Iterable[object], sql_type: str) -> Column:
    """Build a constant array, passed to Spark as a single JSON string regardless of its length."""
    return F.from_json(
        F.lit(_to_json_array(json_values)), f"array<{sql_type}>", FULL_PRECISION_OPTIONS
    )


def _to_json_array(json_values: Iterable[object]) -> str:
    return f"[{','.join(map(str, json_values))}]"
