"""DuckDB reference SQL for the profiling queries."""

from collections.abc import Sequence

from riskloom.diabetes import FEATURES, MEASUREMENT_COLUMNS, SCHEMAS
from riskloom.queries.common_sql import EXAMPLES, READINGS, unpivot_columns

_MEASURE_VALUES = unpivot_columns(
    "patient_features", MEASUREMENT_COLUMNS, "reading_id", "patient_id"
)
_TRAINING_COLUMNS = ["outcome", *FEATURES]
_QUARTILES = """quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
    quantile_cont(x, 0.75) AS q3"""
_STATISTICS = f"""avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    {_QUARTILES}, max(x) AS max_value"""
_OUTLIER_SIDE = """CASE WHEN x < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
    WHEN x > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END"""


def _null_counts_sql(table: str, relation: str) -> str:
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {position} AS column_position,
                   '{sql_type}' AS data_type, count({name}) AS n_present,
                   count(*) - count({name}) AS n_missing, count(*) AS n_rows,
                   {len(columns)} AS n_columns FROM {relation}"""
        for position, (name, sql_type) in enumerate(columns)
    )


def _flag_outliers_sql(relation: str, group_by: str) -> str:
    return f"""(
    SELECT *, {_OUTLIER_SIDE} AS side
    FROM {relation} JOIN (SELECT {group_by}, {_QUARTILES} FROM {relation} GROUP BY ALL) USING ({group_by})
    WHERE x IS NOT NULL)"""


def _box_stats_sql(relation: str, group_by: str) -> str:
    return f"""
SELECT {group_by}, count(*) AS n_values, q1, median_value, q3,
       least(q1, min(x) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(x) FILTER (side IS NULL)) AS whisker_high,
       count(*) FILTER (side = 'low') AS n_low, count(*) FILTER (side = 'high') AS n_high
FROM {_flag_outliers_sql(relation, group_by)} GROUP BY {group_by}, q1, median_value, q3
"""


def _pairwise_correlations_sql(relation: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
                   if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL)
                       AS correlation
            FROM {relation} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for position, a in enumerate(columns)
        for b in columns[:position]
    )


TABLE_OVERVIEW = f"""
SELECT *, 8 * n_rows * n_columns AS table_bytes FROM ({_null_counts_sql("patient_features", READINGS)})
"""

MISSING_REPORT = f"""
SELECT column_name, n_missing, 100 * n_missing / n_rows AS missing_pct,
       (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS missing_rank
FROM ({TABLE_OVERVIEW}) WHERE n_missing > 0
"""

NUMERIC_SUMMARY = f"""
SELECT column_name, count(x) AS n_values, {_STATISTICS}, count(*) - count(x) AS n_missing,
       100 * n_missing / count(*) AS missing_pct
FROM {_MEASURE_VALUES} GROUP BY column_name
"""

HISTOGRAMS = f"""
WITH ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi, avg(x) AS mean_value,
           median(x) AS median_value
    FROM {_MEASURE_VALUES} GROUP BY column_name HAVING count(x) > 0),
binned AS (
    SELECT column_name, least(29, floor(30 * (x - lo) / (hi - lo)))::INT AS bin_index, x
    FROM {_MEASURE_VALUES} JOIN ranges USING (column_name) WHERE x IS NOT NULL)
SELECT column_name, bin_index, lo + bin_index * (hi - lo) / 30 AS bin_low,
       lo + (bin_index + 1) * (hi - lo) / 30 AS bin_high, count(x) AS n_values, mean_value,
       median_value
FROM (SELECT *, unnest(range(30))::INT AS bin_index FROM ranges)
LEFT JOIN binned USING (column_name, bin_index)
GROUP BY ALL
"""

BOX_STATS = _box_stats_sql(_MEASURE_VALUES, "column_name")

BOX_STATS_BY_CLASS = _box_stats_sql(
    unpivot_columns("training_examples", FEATURES, "outcome"), "column_name, outcome"
)

OUTLIER_VALUES = f"""
SELECT DISTINCT reading_id, column_name, patient_id, x AS outlier_value, side AS fence_side
FROM {_flag_outliers_sql(_MEASURE_VALUES, "column_name")} WHERE side IS NOT NULL
"""

CORRELATION_MATRIX = _pairwise_correlations_sql(READINGS, list(MEASUREMENT_COLUMNS))

TOP_CORRELATIONS = f"""
WITH pairs AS MATERIALIZED ({_pairwise_correlations_sql(EXAMPLES, _TRAINING_COLUMNS)})
SELECT (row_number() OVER (ORDER BY abs(correlation) DESC, column_a, column_b))::INT
           AS strength_rank, *
FROM (SELECT column_a, column_b, correlation FROM pairs
      UNION ALL SELECT column_b, column_a, correlation FROM pairs)
WHERE abs(correlation) < 1 - 1e-12
QUALIFY strength_rank <= 10
"""

CLASS_DISTRIBUTION = """
WITH sizes AS (
    SELECT outcome, count(*) AS n_rows, sum(count(*)) OVER () AS total
    FROM patient_outcomes GROUP BY outcome),
shares AS (
    SELECT *, 10000 * n_rows // total AS below, 2 * (10000 * n_rows % total) AS twice_rest
    FROM sizes WHERE outcome IS NOT NULL)
SELECT outcome, n_rows, (below + (twice_rest + below % 2 > total)::INT) / 100 AS row_pct,
       (row_number() OVER (ORDER BY n_rows DESC, outcome))::INT AS size_rank
FROM shares
"""

_TRAINING_VALUES = unpivot_columns("training_examples", _TRAINING_COLUMNS)

TRAINING_SET_PROFILE = f"""
WITH statistics AS (SELECT column_name, {_STATISTICS} FROM {_TRAINING_VALUES} GROUP BY ALL),
outliers AS (
    SELECT column_name, count(side) AS n_outliers
    FROM statistics LEFT JOIN {_flag_outliers_sql(_TRAINING_VALUES, "column_name")} USING (column_name)
    GROUP BY ALL),
correlations AS (
    SELECT column_name,
           if(min(x) < max(x) AND min(outcome) < max(outcome), corr(x, outcome), NULL)
               AS outcome_corr
    FROM {unpivot_columns("training_examples", _TRAINING_COLUMNS, "outcome")}
    WHERE x IS NOT NULL AND outcome IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT column_name, n_rows, n_missing FROM ({_null_counts_sql("training_examples", EXAMPLES)}))
LEFT JOIN statistics USING (column_name)
LEFT JOIN outliers USING (column_name)
LEFT JOIN correlations USING (column_name)
"""
