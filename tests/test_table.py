"""Tests for atomic table writes and scratch storage in the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, raise_error, struct, when

from fanpulse import scratch
from fanpulse.folders import Folder
from fanpulse.sources.table import LoadId, Table, partition_by_day
from tests.support import Crash, crash, collect_sorted_tuples

MONDAY, TUESDAY = "2025-06-02", "2025-06-03"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        "id bigint, day string",
        partition_by_day("day"),
        serial="id",
    )


def rows(spark, *pairs):
    structs = (
        struct(lit(row_id).alias("id"), lit(day).cast("string").alias("day"))
        for row_id, day in pairs
    )
    return spark.range(1).select(inline(array(*structs)))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint"), ("day", "string")]
    assert table.read().count() == 0


def test_invalid_partition_values_round_trip_unchanged(spark, table):
    input_rows = [(1, None), (2, ""), (3, "a/b"), (4, MONDAY)]
    table.append(rows(spark, *input_rows))
    assert collect_sorted_tuples(table.read()) == input_rows
    assert table.contents().partitions() == {MONDAY, "undated"}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_many_input_partitions_produce_few_output_files(
    spark, configure, table, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    day = when(F.hash("id") > 0, MONDAY).otherwise(TUESDAY)
    table.append(spark.range(1_000, numPartitions=50).withColumn("day", day))
    assert table.read().count() == 1_000
    assert len(table.read().inputFiles()) < 10


def test_append_is_idempotent_only_with_load_id(spark, table):
    for load_id in (
        LoadId("a"),
        LoadId("a"),
        LoadId("a", 1),
        LoadId("a", 0),
        None,
        None,
    ):
        table.append(rows(spark, (1, MONDAY)), load_id)
    assert table.read().count() == 4


def test_rewrite_does_not_affect_other_partitions_or_open_readers(spark, table):
    table.append(rows(spark, (1, MONDAY), (9, TUESDAY)))
    snapshot_df = table.read()
    monday_files = table.read([MONDAY]).inputFiles()
    table.rewrite([TUESDAY], table.read([TUESDAY]).filter("id < 0"))
    assert table.read().inputFiles() == monday_files
    assert snapshot_df.count() == 2
    assert table.contents().last_serial == 9


def test_replace_clears_existing_rows_and_load_ids(spark, table):
    table.append(rows(spark, (1, MONDAY)), LoadId("a"))
    table.replace(rows(spark, (2, TUESDAY)))
    assert collect_sorted_tuples(table.read()) == [(2, TUESDAY)]
    assert not table.has(LoadId("a"))
    assert [Path(path).name for path in table.unused_paths()] == [f"part={MONDAY}"]


def test_failed_write_raises_and_leaves_table_unchanged(spark, table):
    table.append(rows(spark, (1, MONDAY)))
    failing_df = rows(spark, (2, TUESDAY)).withColumn(
        "id", raise_error("made-up failure").cast("long")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(1, MONDAY)]


def test_retried_tasks_write_and_count_each_row_once(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    flaky_df = spark.range(1_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    table.append(flaky_df.withColumn("day", lit(MONDAY)))
    materialized_df, metrics = scratch.materialize_with_metrics(
        flaky_df, rows=count("*")
    )
    assert (
        collect_sorted_tuples(table.read(), "id")
        == collect_sorted_tuples(materialized_df)
        == [(row_id,) for row_id in range(1_000)]
    )
    assert metrics == {"rows": 1_000}


def test_crash_before_commit_leaves_no_visible_rows(spark, table, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", crash)
        with pytest.raises(Crash):
            table.append(rows(spark, (1, MONDAY)), LoadId("a"))
    assert table.read().count() == 0
    table.append(rows(spark, (1, MONDAY)), LoadId("a"))
    assert collect_sorted_tuples(table.read()) == [(1, MONDAY)]


def test_write_is_rejected_when_concurrent_writer_commits_first(
    spark, table, monkeypatch
):
    original_write = Folder.write_new_text

    def write_after_concurrent_commit(folder, name, text):
        monkeypatch.undo()
        table.append(rows(spark, (2, TUESDAY)))
        original_write(folder, name, text)

    monkeypatch.setattr(Folder, "write_new_text", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(rows(spark, (1, MONDAY)))
    assert collect_sorted_tuples(table.read()) == [(2, TUESDAY)]


def test_rewrite_from_stale_snapshot_is_rejected(spark, table):
    table.append(rows(spark, (1, MONDAY)))
    stale_df = table.read([MONDAY]).filter("id > 1")
    Table(spark, table.path, table.schema, table.partition).append(
        rows(spark, (2, MONDAY))
    )
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite([MONDAY], stale_df)
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (2,)]


def test_compaction_preserves_rows_and_reduces_folder_count(spark, table):
    for i in range(3):
        table.append(rows(spark, (i, MONDAY)), LoadId("a", i))
    table.compact(max_folders=2)
    assert collect_sorted_tuples(table.read(), "id") == [(0,), (1,), (2,)]
    assert len(table.contents().folders) == 1
    assert table.has(LoadId("a", 2))


def test_compaction_can_aggregate_rows(spark, table):
    for row_id in (1, 2):
        table.append(rows(spark, (row_id, MONDAY)))
    table.compact(
        max_folders=1,
        condense=lambda df: df.groupBy("day").agg(F.sum("id").alias("id")),
    )
    assert collect_sorted_tuples(table.read()) == [(3, MONDAY)]


def test_compaction_skips_already_compacted_files(spark, table):
    compacted_files = []
    for _ in range(2):
        for row_id in range(2):
            table.append(rows(spark, (row_id, MONDAY)))
        table.compact(max_folders=1)
        compacted_files.append(set(table.read().inputFiles()))
    assert compacted_files[0] < compacted_files[1]
    assert collect_sorted_tuples(table.read(), "id") == [(0,), (0,), (1,), (1,)]


def test_scratch_tables_are_written_to_shared_dir(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    shared_uri = Folder(spark, scratch.get_shared_dir(spark)).uri()
    assert metrics == {"total": 10}
    assert all(
        Folder(spark, file).uri().startswith(shared_uri)
        for file in materialized_df.inputFiles()
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_dir(configured_spark) == "hdfs:///shared"


def test_reader_sees_new_commits_without_listing_version_history(
    spark, tmp_path, monkeypatch
):
    writer, reader = (
        Table(spark, str(tmp_path / "table"), "id bigint") for _ in range(2)
    )
    writer.append(spark.range(1))
    assert reader.contents().version == 1
    monkeypatch.setattr(
        "fanpulse.folders.Folder.find_last",
        lambda *_: pytest.fail("the history was listed"),
    )
    writer.replace(spark.range(5, 6))
    writer.append(spark.range(7, 8))
    assert collect_sorted_tuples(reader.read()) == [(5,), (7,)]
    assert (reader.contents().version, reader.contents(2).version) == (3, 2)
