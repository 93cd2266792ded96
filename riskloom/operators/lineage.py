"""Training run comparison and model version lineage reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_or_null, parse_decimal, parse_whole, strip
from riskloom.operators.evaluation import UNKNOWN_VERSION
from riskloom.operators.latest import latest_per_key
from riskloom.operators.running import running_sum
from riskloom.operators.skew import salted_lookup_join, make_key_filter
from riskloom.session import stage

# The tags and parameters that every run is expected to record.
TAGS = (
    "model_type",
    "algorithm",
    "dataset",
    "developer",
    "environment",
    "orchestrator",
)
STRING_PARAMETERS = ("penalty", "solver")
NUMERIC_PARAMETERS = {
    "max_iter": parse_whole,
    "n_features": parse_whole,
    "n_train_samples": parse_whole,
    "n_test_samples": parse_whole,
    "train_positive_ratio": parse_decimal,
}


def compare_runs(runs: DataFrame, experiment: str | None = None) -> DataFrame:
    """Return one row per non-deleted run, with its tags, parameters and accuracies as columns.

    Duplicate tags and parameters use the last value, and unparseable numeric parameters are null.
    ``test_rank`` ranks an experiment's finished runs by test accuracy; ties share a rank.
    """
    if experiment is not None:
        runs = runs.filter(F.col("experiment_name") == experiment)
    flattened_runs = stage(
        runs.filter("lifecycle_stage IS DISTINCT FROM 'deleted'")
        .select(
            *("run_id", "experiment_name", "run_name", "started_at", "run_status"),
            *(_last_value("tags", name) for name in TAGS),
            *(
                _last_value("params", name)
                for name in (*STRING_PARAMETERS, *NUMERIC_PARAMETERS)
            ),
            *(_final_metric(name) for name in ("acc_train", "acc_test")),
        )
        .distinct()
        .withColumns(
            {
                name: parse(strip(F.col(name)))
                for name, parse in NUMERIC_PARAMETERS.items()
            }
        )
        .withColumn("acc_gap", F.expr("acc_train - acc_test"))
        .withColumn(
            "_standing", F.expr("if(run_status = 'FINISHED', 0 - acc_test, NULL)")
        )
    )
    rank_keys = ["experiment_name", "_standing"]
    tie_counts = (
        flattened_runs.dropna(subset="_standing")
        .groupBy(rank_keys)
        .count()
        .withColumn("n", F.col("count"))
    )
    ranks = running_sum(tie_counts, ["experiment_name"], "_standing", ["n"]).selectExpr(
        *rank_keys, "n - count + 1 AS test_rank"
    )
    return salted_lookup_join(flattened_runs, ranks, rank_keys).select(
        *flattened_runs.drop("_standing").columns, "test_rank"
    )


def model_lineage(
    versions: DataFrame,
    runs: DataFrame,
    history: DataFrame,
    served_model_name: str,
    entity_key: str,
) -> DataFrame:
    """Return the source run and prediction usage of each model version.

    All of ``history`` is attributed to ``served_model_name``. Versions removed from the registry
    keep their row, and predictions without a version are grouped under -1.
    """
    latest_version = F.max("model_version").over(Window.partitionBy("model_name"))
    registered = versions.withColumn(
        "is_latest", F.col("model_version") == latest_version
    )
    source_runs = make_key_filter(versions, ["model_id"])(runs).select(
        "model_id",
        "run_id",
        "experiment_name",
        _last_value("tags", "dataset"),
        _final_metric("acc_test"),
    )
    usage = history.groupBy(
        F.lit(served_model_name).alias("model_name"),
        F.coalesce("model_version", F.lit(UNKNOWN_VERSION)).alias("model_version"),
    ).agg(
        F.count("*").alias("n_predictions"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct(entity_key).alias("n_entities"),
        F.min("prediction_timestamp").alias("first_prediction"),
        F.max("prediction_timestamp").alias("last_prediction"),
    )
    join_keys = usage.columns[:2]
    usage_columns = usage.columns[2:]
    return (
        registered.join(
            latest_per_key(source_runs, ["model_id"], ["run_id"]), "model_id", "left"
        )
        .join(usage, join_keys, "full")
        .fillna(
            {"is_latest": False, "n_predictions": 0, "n_batches": 0, "n_entities": 0}
        )
        .select(
            *join_keys,
            "model_id",
            "registered_at",
            "is_latest",
            *source_runs.columns[1:],
            *usage_columns,
        )
    )


def _last_value(entries_column: str, name: str) -> Column:
    matches = F.filter(entries_column, lambda entry: entry["name"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"].alias(name)


def _final_metric(name: str) -> Column:
    """Return the metric's last finite value, ordered by step, then log time, then value."""
    finite_metrics = F.filter(
        "metrics",
        lambda m: (m["name"] == name) & finite_or_null(m["value"]).isNotNull(),
    )
    sort_keys = F.transform(
        finite_metrics,
        lambda m: F.struct(
            *(m[key].alias(key) for key in ("step", "logged_at", "value"))
        ),
    )
    return F.array_max(sort_keys)["value"].alias(name)
