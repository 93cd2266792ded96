import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.operators.model import LogisticModel
from riskloom.session import new_workspace_path, stage
from riskloom.sources.batches import PartitionedBatchStore
from riskloom.sources.csv_files import read_csv
from riskloom.sources.registry import (
    REGISTRY_SCHEMA,
    ModelRegistry,
    load_model,
    load_models,
)
from riskloom.sources.scratch import ScratchDirectory
from riskloom.sources.tables import DatasetStore, read_parquet
from riskloom.sources.versioned import VersionedFolder
from tests.support import assert_rows, day, collect_stage_metrics, table

MODEL = LogisticModel(["b", "a"], [1.0, -2.0], 0.5)


def test_intermediate_results_are_written_to_shared_directory(spark, shared):
    assert new_workspace_path(spark, "job").startswith(str(shared))
    assert str(shared) in stage(spark.range(3)).inputFiles()[0]


def test_scratch_directory_deletes_only_its_own_files_on_failure(spark, shared):
    with pytest.raises(ZeroDivisionError), ScratchDirectory(spark) as scratch:
        staged_df = stage(scratch.stage(spark.range(3)))
        raise ZeroDivisionError
    assert staged_df.count() == 3 and len(list(shared.glob("riskloom/*"))) == 1


def test_version_is_visible_only_after_publish(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.require()
    folder.draft().write({"t": spark.range(1)}).publish(kept="yes", n=1)
    draft = folder.draft().write({"t": spark.range(5)})
    assert folder.require().table("t").count() == 1
    draft.publish(n=2)
    assert folder.require().table("t").count() == 5
    assert folder.require().facts == {"kept": "yes", "n": 2}


def test_append_only_table_excludes_unpublished_appends(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for i in range(3):
        folder.draft().append({"t": spark.range(100, 105)})
        folder.draft().append({"t": spark.range(i, i + 1)}).publish()
    folder.draft().append({"t": spark.range(100, 105)})
    assert_rows(folder.accumulated("t"), [(0,), (1,), (2,)])
    folder.draft().publish()
    assert_rows(folder.accumulated("t", with_version=True), [(0, 1), (1, 2), (2, 3)])


def test_concurrent_publish_fails_for_second_writer(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    first_draft = folder.draft()
    second_draft = folder.draft()
    first_draft.publish(by="first")
    with pytest.raises(FileExistsError):
        second_draft.publish(by="second")
    assert folder.require().facts == {"by": "first"}


def test_version_numbers_increment_from_latest_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert [folder.draft().publish().number for _ in range(20)] == list(range(1, 21))


def test_compaction_limits_layer_count_without_data_loss(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    layer_weights = []
    for i in range(7):
        draft = folder.draft()
        draft.write({"t": draft.next_layer("t", spark.range(i, i + 1))})
        layer_weights.append(list(draft.publish().folders_of("t").values()))
    assert layer_weights == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    assert_rows(folder.require().table("t"), [(i,) for i in range(7)])


def test_failed_save_does_not_create_dataset(spark, tmp_path):
    datasets = DatasetStore(spark, str(tmp_path))
    failing_df = spark.range(100).withColumn("x", F.expr("1 div (id - 99)"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        datasets.save("a", failing_df)
    assert not datasets.exists("a")
    with pytest.raises(FileNotFoundError):
        datasets.load("a")
    datasets.save("a", spark.range(2))
    assert datasets.load("a").count() == 2


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_save_rejects_unsafe_dataset_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        DatasetStore(spark, str(tmp_path)).save(name, spark.range(1))


def test_missing_or_empty_input_raises(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="empty"):
        read_csv(spark, f"{tmp_path}/empty.csv")
    for reader in (read_csv, read_parquet):
        with pytest.raises(FileNotFoundError):
            reader(spark, f"{tmp_path}/absent")


def test_csv_schema_inference_widens_integers_to_bigint(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,x,note\n1,0.5,"a,""b"""\n2,,c')
    df = read_csv(spark, f"{tmp_path}/a.csv")
    assert df.dtypes == [("n", "bigint"), ("x", "double"), ("note", "string")]
    assert_rows(df, [(1, 0.5, 'a,"b"'), (2, None, "c")])


def test_batch_writes_merge_schemas_and_overwrite_only_their_partitions(
    spark, tmp_path
):
    store = PartitionedBatchStore(spark, str(tmp_path))
    timestamp = day(1, microseconds=7)
    store.write(
        table(
            spark,
            "batch_id string, at timestamp_ntz, a int",
            [("001", timestamp, 1)] * 2,
        )
    )
    original_files = sorted((tmp_path / "parquet" / "batch_id=001").iterdir())
    store.write(table(spark, "b double, batch_id string", [(0.1, "002"), (0.2, "003")]))
    store.write(table(spark, "batch_id string, a int, b double", [("002", 5, 1 / 3)]))

    expected = [("001", timestamp, 1, None)] * 2 + [
        ("002", None, 5, 1 / 3),
        ("003", None, None, 0.2),
    ]
    assert_rows(store.read(), expected)
    assert_rows(store.read_csv(), expected)
    assert sorted((tmp_path / "parquet" / "batch_id=001").iterdir()) == original_files
    with pytest.raises(ValueError, match="stored as int"):
        store.write(table(spark, "batch_id string, a string", [("004", "x")]))


def test_batch_store_is_readable_after_empty_write(spark, tmp_path):
    store = PartitionedBatchStore(spark, str(tmp_path))
    store.write(table(spark, "batch_id string, a int", []))
    assert store.read().count() == store.read_csv().count() == 0


def test_new_batches_are_shuffled_and_sorted_once_for_both_formats(spark, tmp_path):
    store = PartitionedBatchStore(spark, str(tmp_path))
    batches_df = spark.range(900).selectExpr("concat('day', id % 3) AS batch_id", "id")
    stages = collect_stage_metrics(
        spark, lambda: store.write(batches_df, ids=["day0", "day1", "day2"])
    )
    shuffle_stage, cache_stage, *write_stages = stages
    assert (
        shuffle_stage.shuffleWriteRecords() == cache_stage.shuffleReadRecords() == 900
    )
    write_metrics = [
        (stage.outputRecords(), stage.peakExecutionMemory()) for stage in write_stages
    ]
    assert write_metrics == [(900, 0), (900, 0)]


def test_batch_store_keeps_nulls_and_duplicates_and_withdraws_only_existing_batches(
    spark, tmp_path
):
    store = PartitionedBatchStore(spark, str(tmp_path))
    schema = "batch_id string, a int, b int"
    store.write(table(spark, schema, [("old", 0, 0)]))
    rows = [(None, 1, 1), ("new", None, 2), ("new", None, 2), (None, 1, 1)]
    store.write(table(spark, schema, [*rows, ("", 3, 3)]), ids=["old", "new", "never"])
    store.write(table(spark, schema, []), ids=["never"])
    for stored_df in (store.read(), store.read_csv()):
        assert_rows(stored_df.filter("batch_id IS NOT NULL"), rows[1:3])
    assert [path.rpartition("=")[2] for path in store.withdrawn_paths()] == [
        "old",
        "old",
    ]

    store.write(table(spark, schema, [("old", 4, 4)]))
    for stored_df in (store.read(), store.read_csv()):
        assert_rows(stored_df, [*rows, (None, 3, 3), ("old", 4, 4)])


def make_versions_df(spark):
    model_versions = [("m", 2), ("m", 10), ("m", 9), ("other", 40)]
    rows = [
        (f"{name}{n}", name, n, day(1), ["a"], [float(n)], 0.0)
        for name, n in model_versions
    ]
    return table(spark, REGISTRY_SCHEMA, rows)


def test_versions_are_ordered_numerically_per_model_name(spark):
    versions_df = make_versions_df(spark)
    assert load_model(versions_df, "m").version == 10
    assert load_model(versions_df, "m", 9).coefficients == [9.0]
    assert [model.version for model in load_models(versions_df, "m")] == [2, 9, 10]
    for name, version in [("absent", None), ("m", 40)]:
        with pytest.raises(LookupError):
            load_model(versions_df, name, version)


def test_registration_is_idempotent_and_preserves_earlier_versions(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.register("new", MODEL, "run-1", day(2)) == 1
    registry.adopt(make_versions_df(spark))
    registry.adopt(make_versions_df(spark))
    assert [
        registry.register("m", MODEL, run_id, day(2)) for run_id in ("a", "b", "a")
    ] == [11, 12, 11]
    assert registry.versions().count() == 7
    assert make_versions_df(spark).exceptAll(registry.versions()).isEmpty()
    assert load_model(registry.versions(), "m") == LogisticModel(
        ["b", "a"], [1.0, -2.0], 0.5, 12
    )
