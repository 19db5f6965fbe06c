"""Tests that store commits are atomic and never delete data files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tellerlake.sources.store import Layout, Store, save_table
from tests.support import stopping_before_commit, collect_sorted_rows

PARTITIONED_LAYOUT = Layout("part", ("id",))


def create_partitioned_df(spark, start, stop):
    return spark.range(start, stop).withColumn("part", expr("int(nullif(id % 3, 2))"))


def test_multi_table_commit_is_atomic(spark, tmp_path):
    def write(row_count):
        with Store(spark, tmp_path).commit() as commit:
            commit.replace("a", spark.range(row_count))
            commit.append("b", spark.range(row_count))
            commit.set_note("size", row_count)

    def read_state():
        store = Store(spark, tmp_path)
        return store.read("a").count(), store.read("b").count(), store.note("size")

    write(1)
    with stopping_before_commit():
        write(2)
    assert read_state() == (1, 1, 1)
    write(2)
    assert read_state() == (2, 3, 2)


def test_dataframe_reads_original_snapshot_after_overwrite(spark, tmp_path):
    snapshot_df = save_table(spark.range(3), tmp_path / "with space", "t")
    save_table(spark.range(5), tmp_path / "with space", "t")
    assert snapshot_df.count() == 3


def test_replace_overwrites_or_clears_selected_partitions(spark, tmp_path):
    save_table(create_partitioned_df(spark, 0, 6), tmp_path, "t", PARTITIONED_LAYOUT)
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace(
            "t",
            create_partitioned_df(spark, 8, 9),
            PARTITIONED_LAYOUT,
            commit.folders("t", [0, None]),
        )
    assert collect_sorted_rows(store.read("t")) == [(1, 1), (4, 1), (8, None)]

    unused_folders = [Path(folder) for folder in store.unused_folders()]
    assert [path.parent.name for path in unused_folders] == [
        "part=0",
        "part=__HIVE_DEFAULT_PARTITION__",
    ]
    assert all(folder.exists() for folder in unused_folders)


def test_compaction_preserves_rows_and_skips_single_folder_partitions(spark, tmp_path):
    with Store(spark, tmp_path).commit() as commit:
        commit.append("t", create_partitioned_df(spark, 0, 3), PARTITIONED_LAYOUT)
        commit.append("t", create_partitioned_df(spark, 0, 1), PARTITIONED_LAYOUT)
        folders_before = commit.folders("t", [1])
        rows_before = collect_sorted_rows(commit.read("t"))
        assert commit.merge_folders("t") == 2
        assert (len(commit.folders("t")), commit.folders("t", [1])) == (
            3,
            folders_before,
        )
        assert collect_sorted_rows(commit.read("t")) == rows_before


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with Store(spark, tmp_path).commit() as commit:
        commit.create("t", "id string")
        with pytest.raises(ValueError, match="do not fit"):
            commit.append("t", spark.range(1))


def test_concurrent_writer_fails_instead_of_overwriting_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(spark, tmp_path).commit() as slow_commit:
        slow_commit.set_note("writer", "slow")
        with Store(spark, tmp_path).commit() as fast_commit:
            fast_commit.set_note("writer", "fast")
    assert Store(spark, tmp_path).note("writer") == "fast"


def test_store_reads_latest_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(1, 20):
        with store.commit() as commit:
            commit.set_note("number", version)
        assert Store(spark, tmp_path).note("number") == version
