"""Strict parsing of a string column as complete, standard JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import json_values
from riskloom.functions.arrays import bind_once, prefix_scan
from riskloom.functions.columns import pushdown_barrier
from riskloom.session import ALLOW_DUPLICATE_KEYS_CONFIG_KEY

# Matches everything up to the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
# Matches a string or key, an unquoted value, or any other single character.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:[ \t\r\n]*+:)?|[\w.+-]++|.'
_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_STRING_PATTERN = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
# Safely below Spark's parser limits: 1,000 digits, 1,000 nesting levels, 50,000 UTF-16 code units
# per key and 20 million per string.
_MAX_DIGITS = 900
_MAX_LEVELS = 900
_MAX_KEY_CHARS = 24_000
_MAX_STRING_CHARS = 9_000_000


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``; null or malformed input gives null.

    For duplicate keys, the last value is kept. A document that exceeds Spark's parser limits on
    number, key or string length, or on nesting depth, is rewritten to fit and parsed again.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONFIG_KEY) != "true":
        raise RuntimeError(
            "JSON needs a session that went through riskloom.session.prepare"
        )
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # an array with its hash as a sentinel, which is the second element only if the text was
    # exactly one value.
    sentinel = F.xxhash64(text)

    def parse_wrapped(body: Column) -> Column:
        return F.try_parse_json(
            F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
        )

    parsed = F.coalesce(
        parse_wrapped(text), parse_wrapped(bind_once(text, _fit_to_parser_limits))
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return df.withColumn(output_col, pushdown_barrier(parsed)).withColumn(
        output_col,
        F.when(is_single_value, F.try_variant_get(output_col, "$[0]", "variant")),
    )


def replace_nan_with_null(text: Column) -> Column:
    """Replace the unquoted ``NaN`` some JSON writers emit with ``null``, except inside strings."""
    replaced = F.regexp_replace(text, _BARE_NAN_PATTERN, "$1null")
    return F.when(text.contains("NaN"), replaced).otherwise(text)


def _fit_to_parser_limits(text: Column) -> Column:
    """Rewrite an oversized document to fit the parser limits; return null for other documents.

    The result is valid JSON if and only if the input is. Long numbers are converted to doubles,
    and long keys are encoded as a pair of entries that :func:`json_values.sorted_keys` decodes.
    Values nested too deeply become an array holding their raw text. Strings of many millions of
    characters, for which only the type matters, are replaced by their hash.
    """
    brackets = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', "")
    may_exceed_limits = (
        text.rlike(f"[0-9]{{{_MAX_DIGITS // 3}}}")
        | text.rlike(rf'(?<!\\)"(?:[^"\\]|\\.){{{_MAX_KEY_CHARS}}}+')
        | (F.regexp_count(brackets, F.lit(r"[\[{](?=[\[{])")) > _MAX_LEVELS)
    )
    tokens = bind_once(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), _assign_nesting_layers
    )
    rewritten = bind_once(
        tokens, lambda x: F.when(_deep_layers_are_valid(x), _top_layer_json(x))
    )
    return F.when(may_exceed_limits, rewritten)


def _assign_nesting_layers(tokens: Column) -> Column:
    """Annotate each token with its ``short`` form, nesting ``layer`` and ``crossing``.

    A layer spans ``_MAX_LEVELS`` nesting levels. ``crossing`` is 1 for a token that opens a layer
    and -1 for one that closes it.
    """

    def depth_delta(token: Column) -> Column:
        return token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")

    def annotate(token: Column, depth: Column) -> Column:
        delta = depth_delta(token)
        level = depth - F.least(delta, F.lit(0))
        return F.struct(
            token.alias("text"),
            _shorten_token(token).alias("short"),
            F.floor(level / _MAX_LEVELS).alias("layer"),
            F.when((level > 0) & (level % _MAX_LEVELS == 0), delta).alias("crossing"),
        )

    return F.zip_with(
        tokens,
        prefix_scan(F.transform(tokens, depth_delta), lambda a, b: a + b),
        annotate,
    )


def _top_layer_json(tokens: Column) -> Column:
    def serialize_token(token: Column) -> Column:
        crossing = F.when(token.layer == 1, token.crossing)
        escaped = F.concat_ws(
            "",
            F.when(crossing == 1, '["'),
            _escape_json_string(token.text),
            F.when(crossing == -1, '"]'),
        )
        return F.when(token.layer > 0, escaped).otherwise(token.short)

    return F.concat_ws("", F.transform(tokens, serialize_token))


def _deep_layers_are_valid(tokens: Column) -> Column:
    """Validate deeply nested values as one flat array, substituting ``[]`` for deeper layers."""

    def to_fragments(token: Column, index: Column) -> Column:
        def make_fragment(layer: Column, text: Column) -> Column:
            return F.struct(layer.alias("layer"), index.alias("at"), text.alias("text"))

        opens_layer = token.crossing == 1
        token_text = F.concat_ws("", F.when(opens_layer, ","), token.short)
        return F.array(
            make_fragment(token.layer, token_text),
            make_fragment(token.layer - 1, F.when(opens_layer, "[]")),
        )

    deep_fragments = F.filter(
        F.flatten(F.transform(tokens, to_fragments)), lambda x: x.layer > 0
    )
    array_json = F.concat_ws(
        "", F.lit("[0"), F.sort_array(deep_fragments)["text"], F.lit("]")
    )
    return F.try_parse_json(array_json).isNotNull()


def _shorten_token(token: Column) -> Column:
    as_double = F.replace(
        token.cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
    )
    key_literal = F.rtrim(token, F.lit(":"))
    key = json_values.as_string(F.try_parse_json(key_literal))
    hashed_key = F.concat(F.lit(json_values.LONG_KEY_MARKER), F.sha2(key, 256))
    return (
        F.when(F.length(token) <= _MAX_DIGITS, token)
        .when(token.rlike(_NUMBER_PATTERN), as_double)
        .when(
            F.length(token) > _MAX_STRING_CHARS,
            F.regexp_replace(
                token,
                F.lit(_STRING_PATTERN),
                F.format_string('"#%s"', F.sha2(token, 256)),
            ),
        )
        .when(
            token.endswith(":") & (F.length(key) > _MAX_KEY_CHARS),
            F.format_string('"%1$s?":%2$s,"%1$s":', hashed_key, key_literal),
        )
        .otherwise(token)
    )


def _escape_json_string(text: Column) -> Column:
    """Escape ``text`` for use in a JSON string, without the surrounding quotes."""
    return F.regexp_replace(F.to_json(F.array(text)), r'\A\["|"\]\z', "")
