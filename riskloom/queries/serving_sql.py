"""DuckDB reference SQL for the serving queries."""

from riskloom.diabetes import FEATURES, FORM_DEFAULTS
from riskloom.queries.common_sql import (
    PREDICTION_COLUMNS,
    CONFIDENCE_BAND,
    FEATURE_COLUMNS_SQL,
    LATEST_MODEL,
    format_each,
    parse_finite_decimal,
    json_field,
    json_number,
    unpivot_columns,
    score,
    parse_strict_json,
    strip_whitespace,
)

_MEDIA_TYPE = "lower(" + strip_whitespace("split_part(content_type, ';', 1)") + ")"


def _is_empty(value: str) -> str:
    return f"""({value} IS NULL OR json({value})::VARCHAR IN ('null', 'false', '""', '[]', '{{}}')
        OR {json_number(value)} = 0)"""


def _explode_items(envelopes: str) -> str:
    return f"""
    SELECT * EXCLUDE (body, items), (generate_subscripts(items, 1) - 1)::INT AS instance_index,
           unnest(items) AS instance
    FROM {envelopes} WHERE refusal IS NULL
    UNION ALL
    SELECT * EXCLUDE (body, items), -1, NULL FROM {envelopes} WHERE refusal IS NOT NULL"""


# Deduplicate the requests, then explode them to one row per instance or rejected request.
INSTANCE_CTES = f"""
bodies AS (
    SELECT * EXCLUDE (request_body), {parse_strict_json("request_body")} AS body
    FROM (SELECT DISTINCT * FROM scoring_requests)),
lists AS (
    SELECT *, if(json_type(body) = 'OBJECT', {json_field("body", "'instances'")}, NULL) AS listed
    FROM bodies),
envelopes AS (
    SELECT * EXCLUDE (listed),
           if(endpoint = '/predict', [body], json_extract(listed, '$[*]')) AS items,
           CASE WHEN content_type IS NULL
                  OR NOT regexp_full_match({_MEDIA_TYPE}, 'application/(.*[+])?json')
                THEN 'bad_content_type'
                WHEN endpoint = '/predict' THEN NULL
                WHEN listed IS NULL THEN 'no_instances'
                WHEN len(items) = 0 THEN 'bad_list'
                WHEN len(items) > 1000 THEN 'too_large' END AS refusal
    FROM lists),
instances AS ({_explode_items("envelopes")})
"""


def validate_and_score_ctes(
    instances_with_model: str = f"(SELECT * FROM instances, {LATEST_MODEL})",
) -> str:
    """Build CTEs that add the first error or the score ``s`` to instances joined to their model."""
    return f"""
sent AS (
    SELECT *, list_transform(feature_names, lambda f: {json_field("instance", "f")}) AS sent,
           list_sort(list_filter(
               feature_names, lambda f: NOT list_contains(json_keys(instance), f))) AS missing
    FROM {instances_with_model}),
converted AS (
    SELECT *, list_transform(sent, lambda v: {json_number("v", "BOOLEAN")}) AS xs FROM sent),
faults AS (
    SELECT *, list_position(list_transform(xs, lambda x: x IS NULL), true) AS mistyped,
           list_position(list_transform(xs, lambda x: isinf(x)), true) AS infinite,
           CASE WHEN refusal IS NOT NULL THEN NULL
                WHEN {_is_empty("instance")} THEN 'empty'
                WHEN json_type(instance) <> 'OBJECT' THEN 'not_object'
                WHEN len(missing) > 0 THEN 'missing_features'
                WHEN json_type(sent[mistyped]) = 'NULL' THEN 'null_feature'
                WHEN mistyped IS NOT NULL THEN 'not_numeric'
                WHEN infinite IS NOT NULL THEN 'not_finite' END AS error_code
    FROM converted),
judged AS (
    SELECT *, refusal IS NULL AND error_code IS NULL AS is_valid,
           if(is_valid, 1 / (1 + exp(-intercept - list_sum(
               list_transform(xs, lambda x, i: x * coefficients[i])))), NULL) AS s
    FROM faults),
answers AS (SELECT *, {PREDICTION_COLUMNS} FROM judged)
"""


WITH_PREDICTIONS = f"WITH {INSTANCE_CTES}, {validate_and_score_ctes()}"

SINGLE_RESPONSES = f"""{WITH_PREDICTIONS}
SELECT request_id, if(is_valid, 200, 400) AS status_code,
       coalesce(refusal, error_code) AS error_code, score, prediction, confidence,
       if(is_valid, model_version, NULL) AS model_version
FROM answers WHERE endpoint = '/predict'
"""

BATCH_RESPONSES = f"""{WITH_PREDICTIONS}
SELECT request_id, if(refusal IS NULL, 200, 400) AS status_code, refusal AS error_code,
       if(refusal IS NULL, coalesce(
           list(struct_pack(instance_index, score, prediction, confidence) ORDER BY instance_index)
               FILTER (is_valid), []), NULL) AS predictions,
       if(refusal IS NULL, count(s), NULL) AS total,
       list(struct_pack(instance_index, a.error_code) ORDER BY instance_index)
           FILTER (a.error_code IS NOT NULL) AS errors,
       if(refusal IS NULL, max(model_version), NULL) AS model_version
FROM answers a WHERE endpoint = '/predict/batch' GROUP BY request_id, refusal
"""

JSON_FILE_SCORING = f"""
WITH files AS (
    SELECT file_name, {parse_strict_json("file_text")} AS body,
           if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [body]) AS items,
           CASE WHEN body IS NULL THEN 'bad_file' WHEN len(items) = 0 THEN 'bad_list'
                WHEN len(items) > 1000 THEN 'too_large' END AS refusal
    FROM instance_files),
instances AS ({_explode_items("files")}), {validate_and_score_ctes()}
SELECT file_name, instance_index, coalesce(refusal, error_code) AS error_code, score, prediction,
       confidence
FROM answers
"""

FORM_ENTRY_SCORING = f"""
WITH typed AS (
    SELECT entry_id, {", ".join(f"{parse_finite_decimal(strip_whitespace(f))} AS {f}" for f in FEATURES)}
    FROM form_entries),
filled AS (
    SELECT entry_id, {", ".join(f"coalesce({f}, {default}) AS {f}" for f, default in FORM_DEFAULTS.items())},
           {format_each("(t.{0} IS NULL)::INT", separator=" + ")} AS n_defaults
    FROM typed t)
SELECT entry_id, {FEATURE_COLUMNS_SQL}, n_defaults, {PREDICTION_COLUMNS}, {CONFIDENCE_BAND} AS confidence_band
FROM (SELECT f.*, {score("m", "f")} AS s FROM filled f, {LATEST_MODEL} m)
"""

EXPLODE_BATCHES = f"""
WITH {INSTANCE_CTES}
SELECT request_id, instance_index, refusal,
       coalesce(json_type(instance) = 'OBJECT', false) AS is_object, instance::VARCHAR AS item
FROM instances WHERE endpoint = '/predict/batch'
"""

VALIDATE_INSTANCES = f"""{WITH_PREDICTIONS}
SELECT request_id, instance_index, error_code,
       CASE WHEN error_code = 'missing_features' THEN missing
            WHEN error_code IN ('null_feature', 'not_numeric') THEN [feature_names[mistyped]]
            WHEN error_code = 'not_finite' THEN [feature_names[infinite]]
            ELSE [] END AS error_features
FROM answers WHERE refusal IS NULL
"""


def _parse_strict_value(column: str) -> str:
    parsed_string = parse_finite_decimal(strip_whitespace(f"({column} ->> '$')"))
    return f"if(json_type({column}) = 'VARCHAR', {parsed_string}, {json_number(column, 'BOOLEAN')})"


_RAW_FEATURES = f"""
SELECT *, {", ".join(f"{json_field('instance', repr(f))} AS {f}" for f in FEATURES)}
FROM instances WHERE refusal IS NULL"""

VALIDATE_STRICT = f"""
WITH {INSTANCE_CTES},
converted AS (
    SELECT * REPLACE ({", ".join(f"{_parse_strict_value(f)} AS {f}" for f in FEATURES)})
    FROM ({_RAW_FEATURES})),
checked AS (
    SELECT *, list_filter([{format_each("if({0} >= 0 AND isfinite({0}), NULL, '{0}')")}],
                          lambda f: f IS NOT NULL) AS failing,
           CASE WHEN {_is_empty("instance")} THEN 'empty'
                WHEN json_type(instance) <> 'OBJECT' THEN 'not_object'
                WHEN len(failing) > 0 THEN 'invalid' END AS error_code
    FROM converted)
SELECT request_id, instance_index, error_code,
       if(error_code = 'invalid', failing, []) AS bad_features,
       {format_each("if(error_code IS NULL, {0}, NULL) AS {0}")}
FROM checked
"""

VALIDATE_BATCHES_STRICT = f"""
WITH {INSTANCE_CTES},
counted AS (
    SELECT *, if(json_type(listed) = 'ARRAY', json_extract(listed, '$[*]'), NULL) AS items,
           len(items)::INT AS n_instances,
           len(list_filter(items, lambda v: json_type(v) <> 'OBJECT'))::INT AS n_not_objects
    FROM lists WHERE endpoint = '/predict/batch')
SELECT request_id,
       CASE WHEN {_is_empty("body")} THEN 'empty'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
            WHEN listed IS NULL THEN 'no_instances'
            WHEN items IS NULL THEN 'not_list'
            WHEN n_instances = 0 THEN 'too_short'
            WHEN n_instances > 1000 THEN 'too_large'
            WHEN n_not_objects > 0 THEN 'item_not_object' END AS error_code,
       n_instances, n_not_objects
FROM counted
"""

FEATURE_SET_DIFF = f"""{WITH_PREDICTIONS}
SELECT request_id, instance_index, missing AS missing_features,
       list_sort(list_distinct(list_filter(
           json_keys(instance), lambda k: NOT list_contains(feature_names, k)))) AS extra_features
FROM sent WHERE json_type(instance) = 'OBJECT'
"""

SCORE_INSTANCES = f"""{WITH_PREDICTIONS}
SELECT request_id, instance_index, is_valid,
       {format_each("if(is_valid, xs[list_position(feature_names, '{0}')], NULL) AS {0}")},
       score, prediction, confidence
FROM answers WHERE refusal IS NULL
"""

RESPONSE_SUMMARY = f"""{WITH_PREDICTIONS}
SELECT request_id, count(*) AS n_sent, count(s) AS n_scored, n_sent - n_scored AS n_failed,
       count(*) FILTER (s >= 0.5) AS n_diabetes, count(*) FILTER (s < 0.5) AS n_no_diabetes,
       n_diabetes / nullif(n_scored, 0) AS diabetes_share,
       n_no_diabetes / nullif(n_scored, 0) AS no_diabetes_share,
       avg(score) AS mean_score, avg(confidence) AS mean_confidence
FROM answers WHERE refusal IS NULL AND endpoint = '/predict/batch' GROUP BY request_id
"""

CONFIDENCE_BANDS = f"""{WITH_PREDICTIONS}
SELECT received_at::DATE AS request_day, prediction, {CONFIDENCE_BAND} AS confidence_band,
       count(*) AS n_instances,
       count(*) / sum(count(*)) OVER (PARTITION BY received_at::DATE) AS day_share
FROM answers WHERE is_valid GROUP BY 1, 2, 3
"""

REQUEST_ERROR_REPORT = f"""{WITH_PREDICTIONS}
SELECT coalesce(client_name, 'unknown') AS client_name, count(DISTINCT request_id) AS n_requests,
       count(refusal) AS n_refused, count(*) - count(refusal) AS n_instances,
       count(error_code) AS n_invalid, n_invalid / nullif(n_instances, 0) AS invalid_share
FROM answers GROUP BY 1
"""

REQUEST_DRIFT = f"""
WITH {INSTANCE_CTES},
numbers AS MATERIALIZED (
    SELECT date_trunc('week', received_at)::DATE AS week_start,
           {", ".join(f"{json_number(f)} AS {f}" for f in FEATURES)}
    FROM ({_RAW_FEATURES})),
baseline AS (
    SELECT column_name, min(x) AS lo, max(x) AS hi, median(x) AS baseline_median
    FROM {unpivot_columns("training_examples", FEATURES)} WHERE x IS NOT NULL GROUP BY ALL)
SELECT week_start, column_name AS feature_name, count(*) AS n_values,
       count(*) FILTER (x < lo OR x > hi) AS n_out_of_range, median(x) AS median_value,
       baseline_median
FROM {unpivot_columns("numbers", FEATURES, "week_start")} JOIN baseline USING (column_name)
WHERE isfinite(x) GROUP BY ALL
"""
