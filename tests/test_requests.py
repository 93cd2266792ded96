"""Test request handling. All request bodies and form values, valid or malformed, are synthetic."""

import gzip
import json
import math
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.diabetes import SCHEMAS
from riskloom.functions.scores import ClassNames
from riskloom.operators import requests, serving, validation
from riskloom.operators.json_documents import replace_nan_with_null, with_parsed_json
from riskloom.operators.model import LogisticModel
from riskloom.plans.serving import (
    serve_batch_requests,
    serve_single_requests,
    score_files,
)
from riskloom.queries.serving import explode_batches
from riskloom.queries.serving_sql import EXPLODE_BATCHES
from riskloom.sources.json_files import read_documents
from riskloom.sources.registry import REGISTRY_SCHEMA
from tests.support import assert_rows, day, read_json_lines, table

MODEL = LogisticModel(["z", "a.b"], [1.0, -1.0], 0.0, 7)
CLASS_NAMES = ClassNames("no", "yes")
VALID_BODY = '{"z": 1, "a.b": 0}'
INVALID_JSON_BODIES = [
    None,
    "",
    " ",
    '{"z": 1',
    '{"z": 1} trailing',
    '{"z": 1}{"z": 1}',
    '{"z": 1}, 5',
    '{"z": 1}]',
    '{"z": 1,}',
    "{'z': 1}",
    '{"z": NaN}',
    '{"z": 01}',
    '{"z": "a\tb"}',
    '{"z": 1} // note',
]
FALSY_JSON_BODIES = ["null", "false", "0", "-0.0", "0.00", "0e5", '""', "[ ]", "{}"]


def make_requests_df(
    spark, bodies, endpoint="/predict", content_type="application/json"
):
    rows = [
        (n, day(1), None, endpoint, content_type, body) for n, body in enumerate(bodies)
    ]
    return table(spark, SCHEMAS["scoring_requests"], rows)


def parse_instances(spark, bodies):
    return requests.explode_request_instances(make_requests_df(spark, bodies))


def batch(*instances):
    return '{"instances": [' + ",".join(instances) + "]}"


def collect_ordered_by_request(df, *columns):
    return [tuple(row) for row in df.orderBy("request_id").select(*columns).collect()]


def registry(spark):
    row = (
        "id",
        "m",
        MODEL.version,
        day(0),
        MODEL.features,
        MODEL.coefficients,
        MODEL.intercept,
    )
    return table(spark, REGISTRY_SCHEMA, [row])


def first_failure(body):
    """Return the first validation error code and its features (pure-Python reference)."""
    payload = json.loads(body, parse_int=float)
    if not payload:
        return "empty", []
    if not isinstance(payload, dict):
        return "not_object", []
    failures = [
        (
            (1, sorted(set(MODEL.features) - set(payload)), "missing_features")
            if name not in payload
            else (
                (2, [name], "null_feature" if payload[name] is None else "not_numeric")
                if not isinstance(payload[name], (bool, float))
                else (
                    (3, [name], "not_finite")
                    if math.isinf(payload[name])
                    else (4, [], None)
                )
            )
        )
        for name in MODEL.features
    ]
    _, error_features, error_code = min(failures, key=lambda failure: failure[0])
    return error_code, error_features


def test_validate_instances_reports_first_failure(spark):
    cases = {
        **dict.fromkeys([*INVALID_JSON_BODIES, *FALSY_JSON_BODIES], ("empty", [])),
        **dict.fromkeys(
            ["[1]", "true", '"0"', "0.1", json.dumps(VALID_BODY)], ("not_object", [])
        ),
        f"\n {VALID_BODY} \r\n": (None, []),
        '{"a.b": true, "\\u007a": -1e300, "extra": {"k": 1, "k": 2}}': (None, []),
        '{"z": null, "z": 1, "a.b": 1}': (None, []),
        '{"z": 1, "z": null, "a.b": 1}': ("null_feature", ["z"]),
        '{"Z": 1, "z ": 1, "a": {"b": 1}}': ("missing_features", ["a.b", "z"]),
        '{"a.b": null, "z": "148"}': ("not_numeric", ["z"]),
        '{"z": 1e999, "a.b": [1]}': ("not_numeric", ["a.b"]),
        '{"z": 1, "a.b": -' + "9" * 400 + "}": ("not_finite", ["a.b"]),
    }
    validated_df = validation.validate_instances(
        parse_instances(spark, cases), MODEL.features
    )
    assert (
        dict(
            zip(
                cases,
                collect_ordered_by_request(
                    validated_df, "error_code", "error_features"
                ),
            )
        )
        == cases
    )


def test_validate_instances_matches_python_reference_on_random_objects(spark):
    rng = random.Random(1)
    keys = ['"z"', '"a.b"'] * 4 + ['"Z"', '"é"']
    values = [
        "1",
        "-2.50",
        "3e2",
        "1" * 30,
        "1e999",
        "true",
        "null",
        '"4"',
        '"NaN"',
        "[]",
        VALID_BODY,
    ]
    bodies = [
        "{"
        + ",".join(f"{rng.choice(keys)}:{rng.choice(values)}" for _ in range(size))
        + "}"
        for size in rng.choices(range(6), k=2000)
    ]
    validated_df = validation.validate_instances(
        parse_instances(spark, bodies), MODEL.features
    )
    assert collect_ordered_by_request(
        validated_df, "error_code", "error_features"
    ) == list(map(first_failure, bodies))


def test_adversarial_bodies_do_not_fail_the_job(spark):
    def extend_valid_body(extra_fields):
        return VALID_BODY[:-1] + f", {extra_fields}}}"

    cases = {
        extend_valid_body('"deep": ' + "[" * 900 + "]" * 900): None,
        extend_valid_body('"note": "' + "é" * 2_000_000 + '"'): None,
        extend_valid_body(",".join(f'"k{n}": {n}' for n in range(20_000))): None,
        extend_valid_body('"": 1, "\\u0000": 2, "\\ud800": 3, "😀": 4'): None,
        extend_valid_body('"z": 0.' + "0" * 60 + "1"): None,
        extend_valid_body('"z": 1e-99999999999'): None,
        extend_valid_body('"z": 1e99999999999'): "not_finite",
        extend_valid_body('"z": ' + '{"z":' * 900 + "1" + "}" * 900): "not_numeric",
        "[" * 900 + "]" * 900: "not_object",
        "[" * 100_000: "empty",
    }
    scored_df = serving.score_instances(
        parse_instances(spark, cases), MODEL, CLASS_NAMES
    )
    assert collect_ordered_by_request(scored_df, "error_code") == [
        (code,) for code in cases.values()
    ]
    strict_df = validation.validate_strict(
        parse_instances(spark, cases), MODEL.features
    )
    assert strict_df.filter("error_code IS NULL").count() == 6


def test_oversized_instances_follow_normal_validation_rules(spark):
    nested_array = "[" * 2000 + '1, "\\"]"\n' + "]" * 2000
    long_key = "é" * 60_000
    cases = {
        VALID_BODY: None,
        '{"a.b": 0, "z": ' + "9" * 1001 + "}": "not_finite",
        '{"a.b": 0, "z": 1.' + "0" * 5000 + "}": None,
        VALID_BODY[:-1] + f', "deep": {nested_array}}}': None,
        VALID_BODY[:-1] + f', "{long_key}" : {{"{long_key}": 1}}}}': None,
        '{"a.b": 0, "z": '
        + '{"z":' * 20_000
        + "9" * 2000
        + "}" * 20_001: "not_numeric",
        nested_array: "not_object",
    }
    expected = [(code, None if code else 0.7311) for code in cases.values()]
    single_scored_df = serving.score_instances(
        parse_instances(spark, cases), MODEL, CLASS_NAMES
    )
    assert (
        collect_ordered_by_request(single_scored_df, "error_code", "score") == expected
    )
    batch_instances_df = requests.explode_request_instances(
        make_requests_df(spark, [batch(*cases)], "/predict/batch")
    )
    batch_scored_df = serving.score_instances(
        batch_instances_df, MODEL, CLASS_NAMES
    ).orderBy("instance_index")
    assert [
        tuple(row) for row in batch_scored_df.select("error_code", "score").collect()
    ] == expected
    diff_df = validation.feature_set_diff(batch_instances_df, MODEL.features).filter(
        "instance_index = 4"
    )
    assert diff_df.first().extra_features == [long_key]


def test_oversized_string_field_is_accepted_unless_malformed(spark):
    bodies = [
        VALID_BODY[:-1] + f', "note": "NOTE{suffix}"}}' for suffix in ("\\n", "\\x")
    ]
    # Avoid Spark's replace(): it would allocate a contiguous buffer 16 times the size of the note,
    # which may not fit in a heap that is already in use.
    note_sql = "repeat('a', int(20000001 + request_id))"
    oversized_body = F.expr(f"concat_ws({note_sql}, split(request_body, 'NOTE'))")
    instances_df = requests.explode_request_instances(
        make_requests_df(spark, bodies).withColumn("request_body", oversized_body)
    )
    validated_df = validation.validate_instances(
        instances_df.coalesce(1), MODEL.features
    )
    assert_rows(
        validated_df.select("request_id", "error_code"), [(0, None), (1, "empty")]
    )


def test_syntax_error_at_any_depth_invalidates_oversized_json(spark):
    invalid_fragments = [
        "1,",
        "01",
        "tru",
        "{]",
        '"a\tb"',
        '"open',
        "1 2",
        "{1:2}",
        "9" * 1500 + "x",
    ]
    bodies = [
        "[" * depth + fragment + "]" * depth
        for fragment in invalid_fragments
        for depth in (1001, 1799, 1800)
    ]
    validated_df = validation.validate_instances(
        parse_instances(spark, bodies), MODEL.features
    )
    assert set(collect_ordered_by_request(validated_df, "error_code")) == {("empty",)}


def test_explode_batches_preserves_instance_payloads(spark, tables, duck):
    def parse_payloads(rows):
        json_by_key = {
            row[:4]: (row[4] or "null").replace('"Infinity"', "1e999") for row in rows
        }
        json_by_key = {
            key: text.replace('"-Infinity"', "-1e999")
            for key, text in json_by_key.items()
        }
        return {
            key: json.loads(text, parse_int=float) for key, text in json_by_key.items()
        }

    expected = duck.sql(EXPLODE_BATCHES).fetchall()
    assert parse_payloads(explode_batches(spark, tables).collect()) == parse_payloads(
        expected
    )


def test_parsing_in_unprepared_session_raises_without_changing_config(spark):
    unprepared_session = spark.newSession()
    original_conf = unprepared_session.conf.getAll
    with pytest.raises(RuntimeError, match="prepare"):
        with_parsed_json(unprepared_session.range(1), "v", F.lit("1"))
    assert unprepared_session.conf.getAll == original_conf


def test_validate_strict_casts_strings_and_rejects_negatives(spark):
    cases = {
        '{"z": " 1.5e1 ", "a.b": true, "extra": -1}': (None, [], 1.0, 15.0),
        '{"z": -0.0, "a.b": "+.5"}': (None, [], 0.5, 0.0),
        '{"z": -1, "a.b": "NaN"}': ("invalid", ["a.b", "z"], None, None),
        '{"z": "1e999", "a.b": 1}': ("invalid", ["z"], None, None),
        '{"z": "12d", "a.b": "true"}': ("invalid", ["a.b", "z"], None, None),
        '{"z": null}': ("invalid", ["a.b", "z"], None, None),
        "{}": ("empty", [], None, None),
        "[1]": ("not_object", [], None, None),
    }
    validated_df = validation.validate_strict(
        parse_instances(spark, cases), MODEL.features
    )
    assert collect_ordered_by_request(
        validated_df, "error_code", "bad_features", "`a.b`", "z"
    ) == list(cases.values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1))
def test_validate_strict_round_trips_non_negative_doubles(spark, numbers):
    bodies = [json.dumps({"z": number, "a.b": repr(number)}) for number in numbers]
    validated_df = validation.validate_strict(
        parse_instances(spark, bodies), MODEL.features
    )
    expected = [(x, x) if x >= 0 else (None, None) for x in numbers]
    assert collect_ordered_by_request(validated_df, "z", "`a.b`") == expected


def test_json_content_types(spark):
    cases = {
        " Application/JSON ; charset=utf-8": True,
        "application/vnd.ward+json": True,
        "application/jsonl": False,
        "text/x+json": False,
        "text/plain; application/json": False,
        None: False,
    }
    df = table(spark, "t string", [[content_type] for content_type in cases])
    assert_rows(df.select("t", requests.is_json_content(F.col("t"))), cases.items())


def test_batch_envelope_errors_under_serving_and_strict_validation(spark):
    cases = {
        "{": ("no_instances", "empty", None, None),
        f"[{VALID_BODY}]": ("no_instances", "not_object", None, None),
        '{"Instances": [{}]}': ("no_instances", "no_instances", None, None),
        '{"instances": null}': ("bad_list", "not_list", None, None),
        '{"instances": "[{}]"}': ("bad_list", "not_list", None, None),
        batch(): ("bad_list", "too_short", 0, 0),
        batch(*["{}"] * 1000): (None, None, 1000, 0),
        batch(*["1"] * 1001): ("too_large", "too_large", 1001, 1001),
        batch("null", "{}", '"{}"'): (None, "item_not_object", 3, 2),
    }
    requests_df = make_requests_df(spark, cases, "/predict/batch")
    instances_df = requests.explode_request_instances(requests_df).filter(
        "instance_index <= 0"
    )
    joined_df = requests.validate_envelopes(requests_df).join(
        instances_df, "request_id"
    )
    actual = collect_ordered_by_request(
        joined_df, "refusal", "error_code", "n_instances", "n_not_objects"
    )
    assert actual == list(cases.values())
    assert (
        requests.explode_request_instances(
            make_requests_df(spark, [VALID_BODY], "/health")
        )
        .first()
        .refusal
    )


def test_feature_set_diff_matches_keys_exactly_and_sorts_by_code_point(spark):
    bodies = ['{"é": 1, "Z": 1, "z": null, "z ": 1, "Z": 2}', "{}", "[1]"]
    diff_df = validation.feature_set_diff(
        parse_instances(spark, bodies), MODEL.features
    )
    expected = [(["a.b"], ["Z", "z ", "é"]), (["a.b", "z"], [])]
    assert (
        collect_ordered_by_request(diff_df, "missing_features", "extra_features")
        == expected
    )


def test_only_unquoted_nan_is_replaced_with_null(spark):
    df = table(spark, "t string", [['{"NaN": NaN, "s": "a\\" NaN", "l": [NaN,NaN]}']])
    result_json = (
        with_parsed_json(df, "v", replace_nan_with_null(F.col("t")))
        .select(F.to_json("v"))
        .first()[0]
    )
    assert json.loads(result_json) == {"NaN": None, "s": 'a" NaN', "l": [None, None]}


def test_single_responses_are_written_once_per_request(spark, tmp_path):
    requests_df = make_requests_df(spark, [VALID_BODY, '{"z": 1, "y": 2}'])
    serve_single_requests(
        requests_df.union(requests_df), registry(spark), str(tmp_path), "m", CLASS_NAMES
    )
    success, failure = sorted(
        read_json_lines(tmp_path), key=lambda response: response["request_id"]
    )
    assert success == {
        "request_id": 0,
        "status_code": 200,
        "score": 0.7311,
        "prediction": "yes",
        "confidence": 0.7311,
        "model_version": 7,
        "timestamp": "2025-01-01T00:00:00",
    }
    assert failure == {
        "request_id": 1,
        "status_code": 400,
        "error_code": "missing_features",
        "error_features": ["a.b"],
        "expected_features": ["z", "a.b"],
        "received_features": ["y", "z"],
    }
    with pytest.raises(LookupError):
        serve_single_requests(requests_df, registry(spark), str(tmp_path), "absent")


def test_invalid_instance_does_not_fail_its_batch(spark, tmp_path):
    mixed_batch = batch(VALID_BODY, '{"z": 85}', '{"z": 0, "a.b": 1}')
    bodies = [mixed_batch, batch("0"), batch(*[VALID_BODY] * 4), batch(VALID_BODY)]
    requests_df = make_requests_df(spark, bodies, "/predict/batch")
    responses_df = serve_batch_requests(
        requests_df, registry(spark), str(tmp_path), "m", 3, CLASS_NAMES
    )
    positive_result = (0, 0.7311, "yes", 0.7311)
    negative_result = (2, 0.2689, "no", 0.7311)
    assert_rows(
        responses_df.drop("timestamp"),
        [
            (
                0,
                200,
                None,
                [positive_result, negative_result],
                2,
                [(1, "missing_features")],
                7,
            ),
            (1, 200, None, [], 0, [(0, "empty")], 7),
            (2, 400, "too_large", None, None, None, None),
            (3, 200, None, [positive_result], 1, None, 7),
        ],
    )


def test_summaries_handle_batch_with_no_valid_instances(spark):
    bodies = [batch("1", "2"), batch(VALID_BODY, "{}"), "{}"]
    instances_df = requests.explode_request_instances(
        make_requests_df(spark, bodies, "/predict/batch")
    )
    scored_df = serving.score_instances(instances_df, MODEL, CLASS_NAMES)
    assert_rows(
        serving.response_summary(scored_df, CLASS_NAMES),
        [(0, 2, 0, 2, 0, 0, *[None] * 4), (1, 2, 1, 1, 1, 0, 1.0, 0.0, 0.7311, 0.7311)],
    )
    assert_rows(serving.client_error_report(scored_df), [("unknown", 3, 1, 4, 3, 0.75)])
    bands_df = serving.daily_confidence_bands(scored_df)
    assert_rows(bands_df, [(date(2025, 1, 1), "yes", "medium", 1, 1.0)])


def test_score_files_scores_directory_and_reports_invalid_files(spark, tmp_path):
    file_contents = {
        "one+ é.json": VALID_BODY.replace(" ", "\n"),
        "list.json": f"[null,\n{VALID_BODY}]",
    }
    for name, text in {
        **file_contents,
        "empty.json": "",
        "cut.json": "[{",
        "none.json": "[]",
    }.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "_x.json.gz").write_bytes(
        gzip.compress(VALID_BODY.encode("utf-8-sig"))
    )
    (tmp_path / "corrupt.json.gz").write_text(VALID_BODY)
    scored_df = score_files(
        read_documents(spark, str(tmp_path)), MODEL, names=CLASS_NAMES
    )
    assert_rows(
        scored_df.select("file_name", "instance_index", "error_code", "score"),
        [
            ("one+ é.json", 0, None, 0.7311),
            ("list.json", 0, "empty", None),
            ("list.json", 1, None, 0.7311),
            ("empty.json", -1, "bad_file", None),
            ("cut.json", -1, "bad_file", None),
            ("none.json", -1, "bad_list", None),
            ("more/_x.json.gz", 0, None, 0.7311),
            ("corrupt.json.gz", -1, "bad_file", None),
        ],
    )


def test_missing_or_invalid_form_values_fall_back_to_defaults(spark):
    forms_df = table(
        spark, "a string, b string", [("\xa0-1 ", "0"), ("3,1", None), ("12 mg", "1e1")]
    )
    coerced_df = validation.coerce_with_defaults(forms_df, {"a": 120, "b": 0.45})
    assert_rows(coerced_df, [(-1.0, 0.0, 0), (120.0, 0.45, 2), (120.0, 10.0, 1)])
