"""Validate instances against the lenient serving rules or the strict schema.

Serving accepts numbers (including negatives) and booleans, but not numeric strings. The strict
schema parses numeric strings and rejects negatives. Both match keys exactly and allow extra keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import json_values
from riskloom.functions.columns import all_non_missing, pushdown_barrier, quoted
from riskloom.functions.json_values import key_path
from riskloom.functions.numbers import finite_or_null, parse_decimal, strip


def validate_instances(instances: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a double column per feature, ``is_valid``, and the columns of :func:`explain_invalid`."""
    instance = F.col("instance")
    feature_cols = {
        name: json_values.as_numeric(instance, key_path(name)) for name in features
    }
    validated = (
        instances.withColumns(feature_cols)
        .withColumns({name: finite_or_null(F.col(quoted(name))) for name in features})
        .withColumn("is_valid", pushdown_barrier(all_non_missing(features)))
    )
    return explain_invalid(validated, F.lit(list(features)))


def explain_invalid(instances: DataFrame, required_features: Column) -> DataFrame:
    """Report the first validation error of each invalid instance; valid rows skip these checks.

    ``required_features`` lists the features in model order. Adds ``error_code``, the affected
    ``error_features``, and the invalid instance's keys as ``received_features``.
    """
    instance = F.col("instance")
    fields = F.col("_fields")
    has_failed = F.expr("NOT is_valid AND refusal IS NULL")
    missing = F.col("_missing")
    mistyped = F.col("_mistyped")
    invalid_feature_cols = {
        "_missing": F.sort_array(F.array_except(required_features, F.map_keys(fields))),
        "_mistyped": F.when(
            fields.isNotNull(),
            F.filter(
                required_features,
                lambda name: json_values.as_numeric(fields[name]).isNull(),
            ),
        ),
    }
    non_finite = F.filter(
        required_features,
        lambda name: finite_or_null(fields[name].try_cast("double")).isNull(),
    )
    error_code = (
        F.when(F.size(fields) == 0, "empty")
        .when(fields.isNull() & json_values.is_empty(instance), "empty")
        .when(fields.isNull(), "not_object")
        .when(F.size(missing) > 0, "missing_features")
        .when(F.size(mistyped) == 0, "not_finite")
        .when(F.is_variant_null(fields[mistyped[0]]), "null_feature")
        .otherwise("not_numeric")
    )
    code = F.col("error_code")
    empty_array = F.expr("CAST(array() AS array<string>)")
    error_details = {
        "error_features": F.when(code == "missing_features", missing)
        .when(code.isin("null_feature", "not_numeric"), F.slice(mistyped, 1, 1))
        .when(code == "not_finite", F.slice(non_finite, 1, 1))
        .otherwise(empty_array),
        "received_features": F.coalesce(json_values.sorted_keys(fields), empty_array),
    }
    return (
        instances.withColumn(
            "_fields", F.when(has_failed, json_values.as_map(instance))
        )
        .withColumns(invalid_feature_cols)
        .withColumn("error_code", F.when(has_failed, error_code))
        .withColumns(error_details)
        .drop("_fields", *invalid_feature_cols)
    )


def validate_strict(instances: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``error_code``, all ``bad_features``, and the parsed values if there is no error."""
    instance = F.col("instance")
    names = F.lit(sorted(features))
    values = F.col("_values")
    raw_values = [
        F.try_variant_get(instance, key_path(name), "variant")
        for name in sorted(features)
    ]
    parsed_values = F.transform(
        F.array(*raw_values),
        lambda value: F.when(
            json_values.is_string(value),
            parse_decimal(strip(json_values.as_string(value))),
        ).otherwise(value.try_cast("double")),
    )
    invalid_features = F.array_compact(
        F.zip_with(
            names,
            values,
            lambda name, x: F.when(finite_or_null(x) >= 0, None).otherwise(name),
        )
    )
    error_code = (
        F.when(F.size("_failing") == 0, None)
        .when(json_values.is_empty(instance), "empty")
        .when(~json_values.is_object(instance), "not_object")
        .otherwise("invalid")
    )
    feature_cols = {
        name: F.expr(f"if(error_code IS NULL, _values[{position}], NULL)")
        for position, name in enumerate(sorted(features))
    }
    return (
        instances.withColumn("_values", parsed_values)
        .withColumn("_failing", invalid_features)
        .withColumn("error_code", error_code)
        .withColumn(
            "bad_features", F.expr("if(error_code = 'invalid', _failing, array())")
        )
        .withColumns(feature_cols)
        .drop("_values", "_failing")
    )


def feature_set_diff(instances: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the instances that are JSON objects, with their missing and extra features."""
    required_features = F.lit(list(features))
    keys = F.col("_keys")
    instance_keys = pushdown_barrier(
        json_values.sorted_keys(json_values.as_map(F.col("instance")))
    )
    return (
        instances.withColumn("_keys", instance_keys)
        .filter(keys.isNotNull())
        .withColumn(
            "missing_features", F.sort_array(F.array_except(required_features, keys))
        )
        .withColumn(
            "extra_features", F.sort_array(F.array_except(keys, required_features))
        )
        .drop("_keys")
    )


def extract_numeric_features(
    instances: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Extract each feature that is a finite JSON number, even from otherwise invalid instances."""
    instance = F.col("instance")
    feature_cols = {
        name: json_values.as_number(instance, key_path(name)) for name in features
    }
    return instances.withColumns(feature_cols).withColumns(
        {name: finite_or_null(F.col(quoted(name))) for name in features}
    )


def coerce_with_defaults(forms: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Parse free-text columns as doubles, replacing non-numeric values with the column default.

    ``n_defaults`` counts the values in each row that were filled with a default.
    """
    columns = {name: F.col(quoted(name)) for name in defaults}
    n_defaults = reduce(add, (value.isNull().cast("int") for value in columns.values()))
    filled = {
        name: F.coalesce(columns[name], F.lit(float(x))) for name, x in defaults.items()
    }
    return (
        forms.withColumns({name: strip(text) for name, text in columns.items()})
        .withColumns({name: parse_decimal(text) for name, text in columns.items()})
        .withColumns({**filled, "n_defaults": n_defaults})
    )
