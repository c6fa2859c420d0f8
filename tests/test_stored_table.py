from os.path import relpath
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import create_df, collect_rows, settings, stopping_before_commit
from tillbook.sources.files import Location
from tillbook.sources.scratch import (
    condense,
    materialize,
    get_scratch_root,
    short_lived_scratch,
    make_iterative_materializer,
)


@pytest.fixture
def table(warehouse):
    return warehouse.table("letters")


@pytest.fixture
def letters(spark):
    return lambda *rows: create_df(spark, "part int, letter string", rows)


def contents(table):
    return set(collect_rows(table.read()))


def test_missing_table_error_includes_expected_path(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="tables/letters"):
        table.read()


def test_reads_have_snapshot_isolation(table, letters):
    table.replace(letters((1, "a")))
    original_df = table.read()
    table.replace(letters((2, "b")))
    assert collect_rows(original_df) == [(1, "a")]
    assert contents(table) == {(2, "b")}


def test_latest_version_lookup_ignores_unrelated_files(table, letters):
    (table.location / "versions" / "notes.txt").create("")
    for version_number in range(1, 19):
        table.link("anywhere", letters().schema)
        assert table.version().number == version_number


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, letters):
    table.replace(letters((1, "a")))
    failing_df = spark.range(99).selectExpr(
        "int(id) AS part", "if(id = 98, raise_error('bad row'), 'x') AS letter"
    )
    with pytest.raises(Exception, match="bad row"):
        table.append(failing_df)
    with stopping_before_commit(table):
        table.replace(letters((2, "b")))
    assert contents(table) == {(1, "a")}
    table.append(letters((3, "c")))
    assert contents(table) == {(1, "a"), (3, "c")}


def test_second_commit_fails_on_concurrent_write(
    warehouse, table, letters, monkeypatch
):
    original_create = Location.create

    def create_after_concurrent_commit(location, text):
        monkeypatch.undo()
        warehouse.table("letters").append(letters((2, "b")))
        original_create(location, text)

    monkeypatch.setattr(Location, "create", create_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(letters((1, "a")))
    assert contents(table) == {(2, "b")}


def test_replace_partitions_preserves_files_of_other_partitions(table, letters):
    table.replace(letters((1, "a"), (2, "b"), (None, "n")), partition_by="part")
    unaffected_files = {
        file for file in table.read().inputFiles() if "part=2" not in file
    }
    table.replace_partitions(letters((2, "B"), (3, "C")))
    assert contents(table) == {(1, "a"), (2, "B"), (3, "C"), (None, "n")}
    assert unaffected_files < set(table.read().inputFiles())


def test_empty_partitioned_table_preserves_schema(table, letters):
    table.replace(letters(), partition_by="part")
    assert (table.read().dtypes, contents(table)) == (letters().dtypes, set())


def test_linked_table_append_and_drop_leave_source_files_unchanged(
    table, letters, tmp_path
):
    source_dir = tmp_path / "source"
    letters((1, "a")).write.parquet(str(source_dir), partitionBy="part")
    source_files = set(source_dir.rglob("*"))
    table.link(relpath(source_dir), letters().schema)
    assert table.version().linked == f"file:{source_dir}"
    table.append(letters((2, "b")).selectExpr("*", "7 AS extra"))
    assert contents(table) == {(1, "a", None), (2, "b", 7)}
    table.drop()
    assert not table.exists()
    assert set(source_dir.rglob("*")) == source_files


def test_incremental_read_is_available_until_table_is_replaced(table, letters):
    table.replace(letters((1, "a")))
    first_version = table.version()
    table.append(letters((2, "b")))
    assert collect_rows(table.appended_between(first_version, table.version())) == [
        (2, "b")
    ]
    table.replace(letters((1, "a"), (2, "b")))
    assert table.appended_between(first_version, table.version()) is None


def test_rows_with_skips_files_written_before_column_was_added(table, letters):
    table.replace(letters((1, "a")), partition_by="part")
    original_files = set(table.read().inputFiles())
    table.append(letters((2, "b")).selectExpr("*", "7 AS extra"))
    table.append(letters((3, "c")))
    assert collect_rows(table.rows_with("extra")) == [(2, "b", 7)]
    assert original_files.isdisjoint(table.rows_with("extra").inputFiles())
    table.replace_partitions(letters((1, "A")).selectExpr("*", "8 AS extra"))
    assert sorted(collect_rows(table.rows_with("extra"))) == [(1, "A", 8), (2, "b", 7)]


def test_unused_folders_lists_folders_of_superseded_versions(table, letters):
    table.replace(letters((1, "a")))
    old_folders = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert table.unused_folders() == []
    table.replace(letters((2, "b")))
    assert set(table.unused_folders()) == old_folders


def test_catalog_entry_reflects_writes_and_is_dropped_with_table(
    spark, warehouse, table, letters
):
    table.replace(letters((1, "a")))
    table.publish()
    warehouse.table("letters").append(letters((2, "b")))
    warehouse.quarantine("letters").append(letters((3, "c")))
    assert set(collect_rows(spark.table("letters"))) == {(1, "a"), (2, "b")}
    table.drop()
    assert not spark.catalog.tableExists("letters")


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )


def test_short_lived_scratch_deletes_only_files_created_in_its_scope(spark):
    before_df = materialize(spark.range(3))
    with short_lived_scratch():
        scratch_files = materialize(before_df).inputFiles()
    after_df = materialize(before_df)
    assert scratch_files and not any(
        Location(spark, file).is_file() for file in scratch_files
    )
    assert before_df.count() == after_df.count() == 3


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_previous_iteration_is_deleted_and_retained_result_survives_cleanup(spark):
    def is_on_disk(df) -> bool:
        return Location(spark, df.inputFiles()[0]).exists()

    with short_lived_scratch() as retain:
        materialize_iteration = make_iterative_materializer()
        first_df = materialize_iteration(spark.range(3))
        second_df = materialize_iteration(first_df.where("id > 0"))
        assert not is_on_disk(first_df) and is_on_disk(second_df)
        retained_df = retain(second_df)
    assert not is_on_disk(second_df) and retained_df.count() == 2


def test_compacted_file_count_scales_with_data_size_not_tasks_or_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(n_cores * 80_000, numPartitions=n_cores * 8).selectExpr(
        "id", "xxhash64(id) AS noise"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        small_df = condense(df.where("id % 1000 = 0"))
        large_df = condense(df)
    assert (small_df.count(), large_df.distinct().count()) == (
        n_cores * 80,
        n_cores * 80_000,
    )
    assert len(small_df.inputFiles()) <= 2 and len(large_df.inputFiles()) >= n_cores * 3
