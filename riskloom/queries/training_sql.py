"""DuckDB SQL definitions of the evaluation query results."""

from riskloom.operators.lineage import NUMERIC_PARAMETERS, TAGS, STRING_PARAMETERS
from riskloom.queries.common_sql import (
    CONFIDENCE_BAND,
    FEATURES_NOT_NULL,
    CONFIDENCE,
    EXAMPLES,
    LATEST_MODEL,
    LATEST_READINGS,
    SERVED_LABEL,
    SERVED_VERSIONS,
    format_each,
    parse_finite_decimal,
    score,
    strip_whitespace,
)

_SCORED_EXAMPLES = f"""(
    SELECT outcome, {score("m", "e")} AS s FROM {EXAMPLES} e, {LATEST_MODEL} m
    WHERE outcome IN (0, 1) AND s IS NOT NULL)"""

SPLIT_SUMMARY = f"""
WITH sizes AS (
    SELECT count(*) AS n, sum(outcome)::BIGINT AS positives, (n + 3) // 4 AS n_test,
           (2 * n_test * positives + n - 1) // (2 * n) AS test_positives
    FROM {EXAMPLES} WHERE outcome IN (0, 1) AND {FEATURES_NOT_NULL})
SELECT *, n_positive / n_samples AS positive_ratio
FROM (SELECT 'test' AS split_name, n_test AS n_samples, test_positives AS n_positive FROM sizes
      UNION ALL SELECT 'train', n - n_test, positives - test_positives FROM sizes)
"""

ACCURACY_BY_VERSION = f"""
SELECT model_version, n_features, count(s) AS n_rows,
       count(*) FILTER ((s > 0.5)::BIGINT = outcome) AS n_correct,
       n_correct / nullif(n_rows, 0) AS accuracy
FROM (SELECT model_version, len(feature_names)::INT AS n_features, outcome, {score("m", "e")} AS s
      FROM {SERVED_VERSIONS} m LEFT JOIN {EXAMPLES} e ON outcome IN (0, 1))
GROUP BY model_version, n_features
"""

CONFUSION_MATRIX = f"""
SELECT actual_class, predicted_class, count(s) AS n_rows
FROM (SELECT * FROM range(2) a(actual_class), range(2) p(predicted_class))
LEFT JOIN {_SCORED_EXAMPLES} ON outcome = actual_class AND (s > 0.5)::BIGINT = predicted_class
GROUP BY ALL
"""

ACCURACY_BY_CONFIDENCE_BAND = f"""
SELECT prediction, confidence_band, count(s) AS n_rows,
       count(*) FILTER ((s >= 0.5)::BIGINT = outcome) AS n_correct,
       n_correct / nullif(n_rows, 0) AS accuracy, avg({CONFIDENCE}) AS mean_confidence
FROM (SELECT * FROM unnest(['diabetes', 'no_diabetes']) p(prediction),
                    unnest(['high', 'medium', 'low']) b(confidence_band))
LEFT JOIN {_SCORED_EXAMPLES} ON prediction = {SERVED_LABEL} AND confidence_band = {CONFIDENCE_BAND}
GROUP BY prediction, confidence_band
"""

VERSION_DISAGREEMENT = f"""
SELECT model_version, count(new_score - old_score) AS n_patients,
       count(*) FILTER (old_score <= 0.5 AND new_score > 0.5) AS n_to_positive,
       count(*) FILTER (old_score > 0.5 AND new_score <= 0.5) AS n_to_negative,
       avg(abs(new_score - old_score)) AS mean_abs_change,
       max(abs(new_score - old_score)) AS max_abs_change
FROM (SELECT m.model_version, {score("m", "r")} AS old_score, {score("l", "r")} AS new_score
      FROM {SERVED_VERSIONS} m
      JOIN {LATEST_MODEL} l ON m.model_version < l.model_version
      LEFT JOIN {LATEST_READINGS} r ON true)
GROUP BY model_version
"""

LIVE_ACCURACY = """
WITH judged AS (
    SELECT outcome, prediction, coalesce(model_version, -1) AS model_version
    FROM patient_outcomes l
    JOIN prediction_history h
      ON h.patient_id = l.patient_id AND prediction_timestamp <= event_timestamp
    WHERE outcome IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY label_id ORDER BY prediction_timestamp DESC, batch_id DESC) = 1)
SELECT model_version, count(*) AS n_labels,
       count(*) FILTER (outcome = 0 AND prediction = 0) AS n_tn,
       count(*) FILTER (outcome = 0 AND prediction = 1) AS n_fp,
       count(*) FILTER (outcome = 1 AND prediction = 0) AS n_fn,
       count(*) FILTER (outcome = 1 AND prediction = 1) AS n_tp,
       (n_tn + n_tp) / n_labels AS accuracy
FROM judged GROUP BY model_version
"""

_LAST_TAG_TEMPLATE = "list_filter(tags, lambda e: e.name = '{0}')[-1].value AS {0}"
_LAST_PARAMETER_TEMPLATE = "list_filter(params, lambda e: e.name = '{0}')[-1].value"
_FINAL_METRIC_TEMPLATE = """(
    SELECT m.value FROM unnest(metrics) entries(m) WHERE m.name = '{0}' AND isfinite(m.value)
    ORDER BY m.step DESC, m.logged_at DESC, m.value DESC LIMIT 1) AS {0}"""
_INTEGER_PARAMETERS = ("max_iter", "n_features", "n_train_samples", "n_test_samples")


def _numeric_parameter_sql(name: str) -> str:
    return f"{parse_finite_decimal(strip_whitespace(_LAST_PARAMETER_TEMPLATE.format(name)))} AS {name}"


TRAINING_RUN_LOG = f"""
WITH runs AS (
    SELECT DISTINCT run_id, experiment_name, run_name, started_at, run_status,
           {format_each(_LAST_TAG_TEMPLATE, TAGS)}, {format_each(_LAST_PARAMETER_TEMPLATE + " AS {0}", STRING_PARAMETERS)},
           {", ".join(map(_numeric_parameter_sql, NUMERIC_PARAMETERS))},
           {format_each(_FINAL_METRIC_TEMPLATE, ["acc_train", "acc_test"])}
    FROM training_runs WHERE lifecycle_stage IS DISTINCT FROM 'deleted')
SELECT * REPLACE ({format_each("if({0} = floor({0}), TRY_CAST({0} AS BIGINT), NULL) AS {0}", _INTEGER_PARAMETERS)}),
       acc_train - acc_test AS acc_gap,
       if(run_status = 'FINISHED' AND acc_test IS NOT NULL,
          rank() OVER (PARTITION BY experiment_name, run_status ORDER BY acc_test DESC), NULL)
           AS test_rank
FROM runs
"""

MODEL_LINEAGE = f"""
WITH makers AS (
    SELECT model_id, run_id, experiment_name, {_LAST_TAG_TEMPLATE.format("dataset")},
           {_FINAL_METRIC_TEMPLATE.format("acc_test")}
    FROM training_runs QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY run_id DESC) = 1),
served AS (
    SELECT 'diabetes_model' AS model_name, coalesce(model_version, -1) AS model_version,
           count(*) AS n_predictions, count(DISTINCT batch_id) AS n_batches,
           count(DISTINCT patient_id) AS n_patients, min(prediction_timestamp) AS first_prediction,
           max(prediction_timestamp) AS last_prediction
    FROM prediction_history GROUP BY 2)
SELECT model_name, model_version, model_id, registered_at,
       coalesce(model_id IN (SELECT arg_max(model_id, model_version) FROM model_versions
                             GROUP BY model_name), false) AS is_latest,
       run_id, experiment_name, dataset, acc_test,
       {format_each("coalesce({0}, 0) AS {0}", ["n_predictions", "n_batches", "n_patients"])},
       first_prediction, last_prediction
FROM model_versions LEFT JOIN makers USING (model_id)
FULL JOIN served USING (model_name, model_version)
"""
