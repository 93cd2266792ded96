"""Shared DuckDB SQL fragments for the reference queries."""

from collections.abc import Iterable

from riskloom.diabetes import FEATURES, MEASUREMENT_COLUMNS


def format_each(
    template: str, names: Iterable[str] = FEATURES, separator: str = ", "
) -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


FEATURE_COLUMNS_SQL = format_each("{0}")
MEASURE_COLUMNS_SQL = format_each("{0}", MEASUREMENT_COLUMNS)
FEATURES_NOT_NULL = format_each("{0} IS NOT NULL", separator=" AND ")
RUN_TIME = "TIMESTAMP '2025-02-01'"
DAILY_RUNS = """(
    SELECT unnest(generate_series(TIMESTAMP '2024-11-02', TIMESTAMP '2025-02-01', INTERVAL 1 DAY))
           AS run_time)"""


def strip_whitespace(text: str) -> str:
    return (
        rf"regexp_replace({text}, '^[\s\v\x85\p{{Z}}]+|[\s\v\x85\p{{Z}}]+$', '', 'g')"
    )


def parse_finite_decimal(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def parse_strict_json(text: str, lenient: str = "nan|inf") -> str:
    """Parse strict JSON, or yield null. DuckDB's parser allows trailing commas, NaN and Infinity."""
    without_string_contents = (
        rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    )
    return rf"""CASE WHEN json_valid({text})
        AND NOT regexp_matches({without_string_contents}, '(?i),\s*[\]}}]|{lenient}')
        THEN TRY_CAST({text} AS JSON) END"""


def json_field(value: str, key: str) -> str:
    """Extract the last value of a key in a JSON object. DuckDB's built-in lookup takes the first."""
    position = f"list_position(list_reverse(json_keys({value})), {key})"
    return f"json_extract({value}, '$.*')[-{position}]"


def json_number(value: str, *extra_types: str) -> str:
    types = format_each("'{0}'", ["BIGINT", "UBIGINT", "DOUBLE", *extra_types])
    return f"""CASE WHEN json_type({value}) IN ({types})
        THEN TRY_CAST(replace(replace({value}, 'true', '1'), 'false', '0') AS DOUBLE) END"""


def replace_nan_with_null(table: str) -> str:
    # Use isnan: a comparison with NaN would be optimised away, as Parquet statistics exclude NaN.
    return f"(SELECT * REPLACE ({format_each('if(isnan({0}), NULL, {0}) AS {0}')}) FROM {table})"


READINGS = replace_nan_with_null("patient_features")
EXAMPLES = replace_nan_with_null("training_examples")
HISTORY = replace_nan_with_null("prediction_history")


def select_latest_readings(condition: str) -> str:
    return f"""(
    SELECT * FROM {READINGS} WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY event_timestamp DESC, reading_id DESC) = 1)"""


LATEST_READINGS = select_latest_readings(f"event_timestamp < {RUN_TIME}")


def unpivot_columns(table: str, value_cols: Iterable[str], *id_cols: str) -> str:
    """Unpivot ``value_cols`` into ``column_name`` and ``x``, replacing NaN with null."""
    id_cols_sql = "".join(f"{name}, " for name in id_cols)
    select_template = f"SELECT {id_cols_sql}'{{0}}' AS column_name, if(isnan({{0}}), NULL, {{0}}::DOUBLE) AS x"
    return (
        "("
        + format_each(f"{select_template} FROM {table}", value_cols, " UNION ALL ")
        + ")"
    )


SERVED_VERSIONS = "(SELECT * FROM model_versions WHERE model_name = 'diabetes_model')"
LATEST_MODEL = f"(SELECT * FROM {SERVED_VERSIONS} ORDER BY model_version DESC LIMIT 1)"


def score(model_alias: str, row_alias: str) -> str:
    """Build the logistic score expression, which is null if any feature the model uses is null."""
    terms = format_each(
        f"""CASE WHEN list_contains({model_alias}.feature_names, '{{0}}') THEN
            {model_alias}.coefficients[list_position({model_alias}.feature_names, '{{0}}')] * {row_alias}.{{0}}
            ELSE 0 END""",
        separator=" + ",
    )
    return f"1 / (1 + exp(-({model_alias}.intercept + {terms})))"


# Response fields derived from the score column s.
SERVED_LABEL = "CASE WHEN s >= 0.5 THEN 'diabetes' WHEN s < 0.5 THEN 'no_diabetes' END"
CONFIDENCE = "round(greatest(s, 1 - s), 4)"
PREDICTION_COLUMNS = (
    f"round(s, 4) AS score, {SERVED_LABEL} AS prediction, {CONFIDENCE} AS confidence"
)
CONFIDENCE_BAND = f"""CASE WHEN {CONFIDENCE} > 0.8 THEN 'high'
    WHEN {CONFIDENCE} > 0.6 THEN 'medium' ELSE 'low' END"""
