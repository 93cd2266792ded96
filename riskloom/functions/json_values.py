"""Typed accessors for parsed JSON.

Values use the variant type, because a fixed struct schema can't distinguish a missing key from a
null or a value of another type. ``path`` is a JSON path within the value; ``$`` is the root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Falsy JSON values, as serialized by Spark.
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
# A key over the parser's length limit is stored as two entries prefixed with this marker and the
# key's digest: one holds the value, and the other, ending in "?", holds the original key.
LONG_KEY_MARKER = "\ufdd0long key "


def key_path(key: str) -> str:
    """Return the JSON path for a top-level key, which may contain dots and spaces."""
    return f'$["{key}"]' if "'" in key else f"$['{key}']"


def has_path(value: Column, path: str) -> Column:
    """Return true if the path exists, even if its value is a JSON null."""
    return F.try_variant_get(value, path, "variant").isNotNull()


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_string(value: Column, path: str = "$") -> Column:
    # String is the only JSON type that can be cast to binary.
    return F.try_variant_get(value, path, "binary").isNotNull()


def is_empty(value: Column) -> Column:
    """Return true for SQL null and for JSON null, false, zero, ``""``, ``[]`` and ``{}``."""
    return value.isNull() | F.to_json(value).isin(*_EMPTY_VALUES)


def as_list(value: Column, path: str = "$") -> Column:
    """Extract a JSON array as an array of variants, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def as_map(value: Column, path: str = "$") -> Column:
    """Extract a JSON object as a map of variants, or null for any other type."""
    return F.try_variant_get(value, path, "map<string,variant>")


def sorted_keys(entries: Column) -> Column:
    """Return the sorted keys of an :func:`as_map` result, restoring any long keys."""
    keys = F.transform(
        F.map_keys(entries),
        lambda key: F.when(~key.startswith(LONG_KEY_MARKER), key).when(
            key.endswith("?"), as_string(entries[key])
        ),
    )
    return F.sort_array(F.array_compact(keys))


def as_string(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "binary").cast("string")


def as_numeric(value: Column, path: str = "$") -> Column:
    """Extract a JSON number or boolean (1 or 0) as a double. Overflow yields infinity."""
    return F.when(~is_string(value, path), F.try_variant_get(value, path, "double"))


def as_number(value: Column, path: str = "$") -> Column:
    """Extract a JSON number as a double, or null for any other type, including booleans."""
    is_string_or_boolean = _type_name(value, path).isin("STRING", "BOOLEAN")
    return F.when(~is_string_or_boolean, F.try_variant_get(value, path, "double"))


def as_integer(value: Column, path: str = "$") -> Column:
    """Extract a JSON number with no decimal point or exponent, if it fits in a bigint."""
    return F.when(
        _type_name(value, path) == "BIGINT", F.try_variant_get(value, path, "bigint")
    )


def _type_name(value: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))
