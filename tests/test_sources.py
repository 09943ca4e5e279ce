"""Tests for CSV I/O, scratch directories and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.sources import folders, stored
from marquee.sources.csv_files import read_csv, read_typed_csv, write_csv
from marquee.sources.stored import Load, StoredTable
from tests.support import assert_rows_equal, make_dataframe

ID_VALUE_SCHEMA = "id bigint, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_csv_round_trip_preserves_quotes_spaces_line_breaks_and_precision(
    spark, tmp_path
):
    records = [(' a, "b" \\', 0.1 + 0.2), ("two\nlines", 5e-324), (None, None)]
    schema = "text string, number double"
    path = str(tmp_path / "out.csv")
    write_csv(make_dataframe(spark, records, schema).repartition(3), path)
    assert set(
        map(tuple, read_typed_csv(spark, path, schema, line_breaks=True).collect())
    ) == set(records)


def test_read_typed_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text("value,id\n1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_typed_csv(spark, str(tmp_path / "in.csv"), ID_VALUE_SCHEMA).collect()


def test_read_csv_parses_null_markers_and_infers_types(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'whole,gappy,stray,no.value,declared\n1,2,3,NA,007\n-4,n/a,"x, y",,8\n'
    )
    df = read_csv(spark, str(tmp_path / "in.csv"), {"declared": "string"})
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]
    assert_rows_equal(df, [(1, 2.0, "3", None, "007"), (-4, None, "x, y", None, "8")])


def test_scratch_dirs_are_unique_and_under_checkpoint_root(spark):
    first_dir, second_dir = (folders.scratch_folder(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert second_dir.startswith(folders.checkpoint_root(spark) + "/")


def test_staged_context_cleans_up_only_its_own_table(spark):
    retained_df = folders.stage(spark.range(3), "test")
    with folders.staged(spark.range(3), "test") as temp_df:
        files = temp_df.inputFiles()
        assert_rows_equal(temp_df, retained_df)
    assert not any(folders.exists(spark, file) for file in files)
    assert retained_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: conf.get(folders.CHECKPOINT_SETTING)
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        folders.checkpoint_root(
            make_cluster_session({folders.CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
        folders.checkpoint_root(make_cluster_session({}))


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    folder = folders.VersionedFolder(spark, str(tmp_path / "odd [name]"))
    folder.commit(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        folder.commit(1, {"writer": "second"})
    assert folder.latest() == (1, {"writer": "first"})


def test_replace_does_not_delete_existing_files(spark, table):
    table.replace(make_dataframe(spark, [(1, 1)], ID_VALUE_SCHEMA))
    original_paths = set(Path(table.path).rglob("*"))
    assert_rows_equal(
        table.replace(make_dataframe(spark, [(2, 2)], ID_VALUE_SCHEMA)), [(2, 2)]
    )
    assert original_paths < set(Path(table.path).rglob("*"))


def test_table_continues_from_latest_version_after_old_manifest_is_deleted(
    spark, table
):
    for row_id in range(3):
        table.replace(make_dataframe(spark, [(row_id, 0)], ID_VALUE_SCHEMA))
    min(Path(table.path, "manifests").glob("*.json")).unlink()
    table.append(make_dataframe(spark, [(3, 0)], ID_VALUE_SCHEMA))
    assert table.version() == 4
    assert_rows_equal(table.read(), [(2, 0), (3, 0)])


def test_apply_in_stages_retains_only_last_staged_table(spark):
    input_files_by_step = []

    def increment_id(df):
        input_files_by_step.append(df.inputFiles())
        return df.selectExpr("id + 1 AS id")

    assert_rows_equal(
        folders.apply_in_stages(spark.range(1), [increment_id] * 4, "test"), [(4,)]
    )
    assert [folders.exists(spark, files[0]) for files in input_files_by_step[1:]] == [
        False,
        False,
        True,
    ]


def test_append_is_idempotent_per_load(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.append(
            make_dataframe(spark, [(batch_id, 0)], ID_VALUE_SCHEMA),
            Load("feed", batch_id),
        )
    assert_rows_equal(table.read(), [(0, 0), (1, 0)])


@pytest.mark.parametrize("broadcast_limit", [0, stored.MAX_BROADCAST_IDS])
def test_append_unseen_skips_existing_ids(spark, table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(stored, "MAX_BROADCAST_IDS", broadcast_limit)
    for records in ([(1, 0), (5, 0)], [(5, 1), (3, 1)], []):
        table.append_unseen(make_dataframe(spark, records, ID_VALUE_SCHEMA), "id")
    assert_rows_equal(table.read(), [(1, 0), (5, 0), (3, 1)])


def test_merge_aggregates_across_compactions(spark, table, monkeypatch):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("value").alias("value"))

    monkeypatch.setattr(stored, "MAX_PARTS", 2)
    for batch_id in (0, 1, 2, 3, 4, 4, 1):
        changes_df = make_dataframe(spark, [(-1, 1), (batch_id, 10)], ID_VALUE_SCHEMA)
        table.merge(changes_df, ["id"], sum_by_id, Load(str(batch_id)))
    assert_rows_equal(
        table.read(), [(-1, 5), *((batch_id, 10) for batch_id in range(5))]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_compaction_does_not_rewrite_large_existing_part(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PARTS", 2)
    table.append(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    old_files = set(table.read().inputFiles())
    for i in range(3):
        table.append(make_dataframe(spark, [(-i, 0)], ID_VALUE_SCHEMA))
    assert old_files < set(table.read().inputFiles())
    assert table.read().count() == 50_003


def test_failed_upsert_leaves_table_readable_and_can_be_retried(spark, table):
    table.upsert(
        make_dataframe(spark, [(1, 1)], ID_VALUE_SCHEMA), ["id"], Load("first")
    )
    failing_df = spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('stopped'), id) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df, ["id"], Load("second"))
    assert_rows_equal(table.read(), [(1, 1)])
    table.upsert(
        make_dataframe(spark, [(1, 2)], ID_VALUE_SCHEMA), ["id"], Load("second")
    )
    assert_rows_equal(table.read(), [(1, 2)])


def test_append_rejects_schema_mismatch(spark, table):
    table.append(make_dataframe(spark, [(1, 1)], ID_VALUE_SCHEMA))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_dataframe(spark, [(1, "x")], "id bigint, value string"))
