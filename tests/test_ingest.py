"""Tests for CSV ingestion. All export lines, including the malformed ones, are synthetic."""

import csv
import hashlib
import io
import math
import random
import re
from datetime import timedelta

import pytest

from riskloom.operators import csv_lines, fingerprints, skew
from riskloom.operators.preparation import split_target
from riskloom.plans.content_store import ContentStore, read_folder_lines
from riskloom.plans.ingest import ExportLayout, ingest_exports, load_by_header
from riskloom.queries.ingest import file_version_restore
from riskloom.session import settings
from riskloom.sources import csv_files
from riskloom.sources.scratch import ScratchDirectory
from riskloom.sources.versioned import VersionedFolder
from tests.support import assert_rows, day, table

LAYOUT = ExportLayout({"n": "bigint", "x": "double", "y": "bigint"}, "y", "id", "at")
HEADER = "n,x,y"


def make_lines_df(spark, files):
    numbered = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    ]
    rows = [(7 * position - 20, *line) for position, line in enumerate(numbered)]
    return table(
        spark,
        "line_id bigint, file_name string, line_no bigint, line_text string",
        rows,
    )


def collect_ordered_lines(lines_df):
    return [tuple(row)[1:] for row in lines_df.orderBy("line_id").collect()]


def run_ingest(spark, folder, files):
    (folder / "in").mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / "in" / name).write_bytes(text.encode())
    return ingest_exports(
        spark, f"{folder}/in", f"{folder}/out", day(9), timedelta(days=1), LAYOUT
    )


def test_validate_lines_classifies_accepted_rejected_and_blank_lines(spark):
    accepted = {
        "1,2.5,0": (1, 2.5, 0),
        ' "1" , 2 ,0\r': (1, 2.0, 0),
        "35.0,1e2,-0": (35, 100.0, 0),
        '"",NA': (None, None, None),
        ",,": (None, None, None),
        "9223372036854775807,.5,+1": (2**63 - 1, 0.5, 1),
    }
    rejected = {
        "1,2,0,": ("too_many_cells", None),
        "x,2,0,remark": ("too_many_cells", None),
        '1,"31,4",0': ("not_numeric", "x"),
        "1.5,high,0": ("not_whole", "n"),
        "9223372036854775808,1,0": ("not_whole", "n"),
        "1,1e999,0": ("not_numeric", "x"),
        "1,1.2.3,0": ("not_numeric", "x"),
        "1,2,na": ("not_numeric", "y"),
        '1,"2,0': ("not_numeric", "x"),
        '1,"' + "word, " * 50_000 + '",0': ("not_numeric", "x"),
        HEADER: ("not_numeric", "n"),
    }
    lines_df = make_lines_df(
        spark, {"a.csv": [HEADER + "\r", "", " \t\r", *accepted, *rejected]}
    )
    validated_df = csv_lines.validate_lines(lines_df, LAYOUT.columns)
    accepted_df = validated_df.filter("status = 'accepted'").select(
        "line_text", "values"
    )
    assert_rows(accepted_df, accepted.items())
    rejected_df = csv_lines.rejected_lines(validated_df).select(
        "line_text", "reason", "column_name"
    )
    assert_rows(rejected_df, [(text, *error) for text, error in rejected.items()])
    assert validated_df.filter("status = 'blank'").count() == 2


def test_split_cells_matches_csv_module_on_random_lines(spark):
    rng = random.Random(1)
    sample_cells = ["1", "2.5", "", "NA", " 7 ", "a,b", 'say "hi"', ",", "é\t"]
    expected = {}
    for _ in range(400):
        cells, buffer = rng.choices(sample_cells, k=rng.randint(1, 5)), io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        expected[buffer.getvalue().removesuffix("\n")] = [
            cell.strip() for cell in cells
        ]
    df = table(spark, "text string", [[text] for text in expected])
    assert_rows(df.select("text", csv_lines.split_cells(df.text)), expected.items())


def test_types_are_inferred_per_file_from_all_cells(spark):
    files = {
        "a": [
            "p,q,r,s",
            "1,1,1,NA",
            "+2,35.0,x",
            "  ",
            "x,x,x,x,too long",
            "3," + "9" * 20,
        ],
        "only header": ["p"],
    }
    expected = [
        ("a", "p", "bigint", 3, 0),
        ("a", "q", "double", 3, 0),
        ("a", "r", "string", 2, 1),
        ("a", "s", None, 0, 3),
        ("only header", "p", None, 0, 0),
    ]
    assert_rows(csv_lines.infer_column_types(make_lines_df(spark, files)), expected)


def test_lines_round_trip_through_files_with_many_input_splits(spark, tmp_path):
    files = {
        "z last+first 100%.csv": [HEADER, *(f"{n},é\r" for n in range(300)), ""],
        "a/b=ç.csv": [HEADER],
        "_m.csv": [HEADER, "", "a\rb"],
        "Выгрузка_пациентов_за_январь" * 4 + ".csv": [HEADER],
    }
    lines_df = make_lines_df(spark, files)
    folder = f"{tmp_path}/my files"
    aliases = csv_files.unpack_archive(lines_df, folder)
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "200"}
    ), ScratchDirectory(spark) as scratch:
        scanned_df = csv_files.scan_folder(spark, folder, scratch)
        numbered_df = csv_files.assign_line_numbers(
            scanned_df, folder, scratch, aliases=aliases
        )
        assert collect_ordered_lines(numbered_df) == collect_ordered_lines(lines_df)


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_each_file_is_parsed_with_its_own_header_regardless_of_name(
    spark, tmp_path, shared, monkeypatch, max_broadcast
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_HEADERS", max_broadcast)
    files = {"_1%+.csv": "\ufeffy,n\n0,1\n1,2,3\n"}
    files |= {"a.csv": "n,x,y\n2,2,1", "b.csv": "note,y,x\nhi,1,3"}
    tables = run_ingest(spark, tmp_path, {**files, "_SUCCESS": ""})
    loaded_df = (
        tables.table("features")
        .join(tables.table("labels"), "id")
        .select("id", "n", "x", "y")
    )
    assert_rows(loaded_df, [(0, 1, None, 0), (1, 2, 2.0, 1), (2, None, 3.0, 1)])
    assert_rows(
        tables.table("quarantine"), [("_1%+.csv", 3, "too_many_cells", None, "1,2,3")]
    )
    assert not any(shared.rglob("part-*"))


def test_load_by_header_reports_unlabelled_files_and_preserves_other_values(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        '" outcome ",BMI,age,ward\n1,"3,1",35.0,NA\n\n0,,x\n1'
    )
    (tmp_path / "in" / "b.csv").write_text("Outcome,age\n1,40")
    tables = load_by_header(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    rows_df = tables.table("rows").select(
        "line_no", "outcome", "bmi", "age", "other_values"
    )
    assert_rows(rows_df, [(2, 1, None, 35, ["BMI=3,1"]), (5, 1, None, None, [])])
    assert_rows(tables.table("unlabelled_files"), [("b.csv", "Outcome,age")])
    reason_counts_df = tables.table("quarantine").groupBy("reason").count()
    assert_rows(reason_counts_df, [("not_numeric", 1), ("wrong_header", 2)])


def test_ingest_assigns_ids_and_timestamps_to_accepted_lines_across_files(
    spark, tmp_path
):
    files = {
        "b.csv": "N,X,Y\r\n3,0,1\r\n3,0,1",
        "a.csv": "\ufeffn,x,y\n1,,0\n\nbad\n2,0.5\n",
    }
    tables = run_ingest(spark, tmp_path, {**files, "c.csv": HEADER})
    assert tables.table("features").columns == ["id", "at", "n", "x"]
    assert_rows(
        tables.table("features"),
        [
            (0, day(6), 1, None),
            (1, day(7), 2, 0.5),
            (2, day(8), 3, 0.0),
            (3, day(9), 3, 0.0),
        ],
    )
    expected_labels = [
        (0, day(6), 0),
        (1, day(7), None),
        (2, day(8), 1),
        (3, day(9), 1),
    ]
    assert_rows(tables.table("labels"), expected_labels)
    assert_rows(tables.table("quarantine"), [("a.csv", 4, "not_numeric", "n", "bad")])


@pytest.mark.parametrize("codegen", ["FALLBACK", "NO_CODEGEN"])
def test_ids_are_contiguous_across_many_input_splits(spark, tmp_path, codegen):
    rng = random.Random(2)
    texts = [rng.choice([f"{n},1,0", f'"{n}",1,0', "", "bad" * 40]) for n in range(600)]
    files = {f"{n}.csv": "\n".join([HEADER, *texts[200 * n :][:200]]) for n in range(3)}
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.codegen.factoryMode": codegen,
    }
    with settings(spark, small_split_conf):
        features_df = run_ingest(spark, tmp_path, files).table("features")
    accepted_values = [n for n, text in enumerate(texts) if text.endswith(",0")]
    assert_rows(features_df.select("id", "n"), enumerate(accepted_values))


def test_rerun_replaces_features_and_labels(spark, tmp_path):
    run_ingest(spark, tmp_path, {"a.csv": "n,x,y\n1,1,1\n2,2,0"})
    run_ingest(spark, tmp_path, {"a.csv": "n,x,y\n5,5,0"})
    current = VersionedFolder(spark, f"{tmp_path}/out").require()
    assert_rows(current.table("features"), [(0, day(9), 5, 5.0)])
    assert_rows(current.table("labels"), [(0, day(9), 0)])


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({}, "empty"),
        ({"a.csv": ""}, "empty"),
        ({"a.csv": "n,x\n1,2"}, "header of a.csv"),
    ],
)
def test_invalid_input_raises_without_publishing(spark, tmp_path, files, message):
    with pytest.raises(ValueError, match=message):
        run_ingest(spark, tmp_path, files)
    assert VersionedFolder(spark, f"{tmp_path}/out").current() is None


def test_missing_input_and_missing_label_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_exports(
            spark, f"{tmp_path}/absent", f"{tmp_path}/out", day(1), timedelta(1)
        )
    with pytest.raises(ValueError, match="missing label"):
        split_target(spark.range(1), "y")


def test_fingerprint_counts_duplicates_and_ignores_row_order(spark):
    schema = "n bigint, at timestamp_ntz, x double"
    serialized_rows = {
        (1, day(1), 0.5): "1|1735689600000000|0.500000000",
        (None, None, math.nan): "||NaN",
        (-2, None, 0.0): "-2||0.000000000",
        (3, None, -1e10): "3||-10000000000.000000000",
        (4, None, None): "4||",
    }
    checksum = sum(
        int(hashlib.md5(text.encode()).hexdigest()[:15], 16)
        for text in serialized_rows.values()
    )
    for copies, partitions in [(1, 1), (2, 5), (0, 1)]:
        df = table(spark, schema, list(serialized_rows) * copies, partitions)
        assert_rows(
            fingerprints.table_fingerprint(df), [(5 * copies, checksum * copies)]
        )


def test_content_store_deduplicates_and_round_trips_content(spark, tmp_path):
    file_lines = [f"línea {n}\r" for n in range(1000)] + [""]
    content = "\n".join(file_lines).encode()
    digest = hashlib.md5(content).hexdigest()
    store = ContentStore(spark, str(tmp_path))
    manifest_df = store.add(
        make_lines_df(
            spark, {"z": file_lines, "a": file_lines, "reversed": file_lines[::-1]}
        )
    )
    assert_rows(
        manifest_df.filter("file_name != 'reversed'"),
        [(name, 1001, len(content), digest, "z", name == "a", 1) for name in "za"],
    )

    updated_df = make_lines_df(
        spark, {"z": file_lines, "a": ["changed"], "added": file_lines}
    )
    statuses = [
        ("z", "unchanged"),
        ("a", "modified"),
        ("added", "new"),
        ("reversed", "deleted"),
    ]
    assert_rows(store.status(updated_df).select("file_name", "file_status"), statuses)
    store.add(updated_df)
    assert (
        "\n".join(row.text for row in store.content(digest).collect()).encode()
        == content
    )


def test_every_folder_version_is_restored_byte_for_byte(spark, tmp_path):
    v1_files = {
        "_a.csv": b"\xef\xbb\xbfx\r\n\xff\n",
        "sub/é %.csv": b"1\n" * 999,
        "empty": b"",
    }
    v2_files = {"_a.csv": b"edited", "_A.csv": v1_files["_a.csv"], "empty": b""}
    store = ContentStore(spark, f"{tmp_path}/store")
    for version, contents in enumerate([v1_files, v2_files], 1):
        for name, content in contents.items():
            (tmp_path / str(version) / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / str(version) / name).write_bytes(content)
    store.add(read_folder_lines(spark, f"{tmp_path}/1"))
    updated_df = read_folder_lines(spark, f"{tmp_path}/2")
    assert_rows(
        store.status(updated_df).drop("old_md5", "new_md5"),
        [
            ("_a.csv", "modified", 8, 6, False),
            ("_A.csv", "new", None, 8, True),
            ("empty", "unchanged", 0, 0, True),
            ("sub/é %.csv", "deleted", 1998, None, None),
        ],
    )
    store.add(updated_df)
    manifest_df = store.add(updated_df).select("file_name", "first_version")
    assert_rows(manifest_df, [("_a.csv", 2), ("_A.csv", 1), ("empty", 1)])
    assert store.folder.accumulated("contents").filter("chunk_no = 0").count() == 4

    for version, contents in enumerate([v1_files, v2_files], 1):
        target = tmp_path / f"restored {version}"
        store.restore(version, str(target))
        restored_paths = (path for path in target.rglob("*") if path.is_file())
        assert {
            str(path.relative_to(target)): path.read_bytes() for path in restored_paths
        } == contents
    with pytest.raises(FileExistsError):
        store.restore(1, str(target))
    with pytest.raises(LookupError):
        store.restore(4, f"{tmp_path}/unknown")
    (tmp_path / "store" / "contents" / "_version=2").rename(tmp_path / "lost")
    with pytest.raises(FileNotFoundError, match="_a.csv"):
        store.restore(2, f"{tmp_path}/damaged")


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_restored_lines_are_never_broadcast(
    spark, tmp_path, monkeypatch, capsys, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    v1_files = {f"{n}.csv": [HEADER, *[f"{n},1,0\r"] * 20, ""] for n in range(60)}
    v2_files = {**v1_files, "0.csv": ["edited"], "copy.csv": v1_files["0.csv"]}
    make_lines_df(spark, v1_files).write.parquet(f"{tmp_path}/intake_lines.parquet")
    make_lines_df(spark, v2_files).write.parquet(
        f"{tmp_path}/later_intake_lines.parquet"
    )
    restored_df = file_version_restore(spark, str(tmp_path))
    expected = [
        (version, name, *line, 2 if texts == ["edited"] else 1)
        for version, files in enumerate([v1_files, v2_files], 1)
        for name, texts in files.items()
        for line in enumerate(texts, 1)
    ]
    assert_rows(restored_df, expected)

    restored_df.explain("formatted")
    broadcasts = re.findall(r"BroadcastExchange\nInput (.*)", capsys.readouterr().out)
    assert [columns for columns in broadcasts if "line_text" in columns] == []
    assert bool(broadcasts) == bool(max_broadcast)
