"""Tests for stored tables, warehouse publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_rows_equal
from tests.rows import make_df, trading_date
from tillbook.session import run_concurrently, using
from tillbook.sinks import stored
from tillbook.sinks.scratch import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    stage_and_clean_up,
    get_shared_folder,
    short_lived,
    stage,
)
from tillbook.sinks.stored import MissingTableError, StoredTable, month_partition
from tillbook.sinks.warehouse import ParquetPath, Warehouse


def numbers(*values):
    return make_df("n int", [(value,) for value in values])


def make_failing_df(spark):
    return spark.range(2).selectExpr("IF(id = 1, raise_error('lost'), 0) AS n")


def test_replace_can_read_from_same_table_and_change_schema(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(numbers(1, 2))
    table.replace(table.read().selectExpr("string(n + 1) AS text"))
    assert_rows_equal(StoredTable(spark, output_dir).read(), [("2",), ("3",)])


def test_failed_write_leaves_rows_and_marks_unchanged(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(numbers(1), {"load": 1})
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark), {"load": 2})
    reopened = StoredTable(spark, output_dir)
    assert reopened.marks == {"load": 1}
    assert_rows_equal(reopened.read(), [(1,)])


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, output_dir):
    table = StoredTable(spark, output_dir, month_partition("day"))
    table.replace(
        make_df(
            "day date, n int",
            [(trading_date(1, 5), 1), (trading_date(2, 5), 2), (None, 3)],
        )
    )
    january_files = table.read(["2016-01-01"]).inputFiles()
    updates_df = make_df("day date, n int", [(trading_date(2, 9), 4)])
    table.replace_parts(table.parts_of(updates_df), updates_df)
    assert_rows_equal(
        table.read(), [(trading_date(1, 5), 1), (trading_date(2, 9), 4), (None, 3)]
    )
    assert table.read(["2016-01-01"]).inputFiles() == january_files


def test_compaction_merges_files_and_preserves_rows_and_marks(spark, output_dir):
    table = StoredTable(spark, output_dir)
    for n in (1, 2, 3):
        table.append(numbers(n), {"batch": n})
    table.compact()
    assert (len(table.read().inputFiles()), table.marks) == (1, {"batch": 3})
    assert_rows_equal(table.read(), [(1,), (2,), (3,)])


def test_appends_trigger_tiered_compaction(spark, output_dir, monkeypatch):
    monkeypatch.setattr(stored, "MERGED_FOLDERS", 3)
    table = StoredTable(spark, output_dir)
    for n in range(13):
        table.append(numbers(n), {"batch": n})
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    assert_rows_equal(StoredTable(spark, output_dir).read(), [(n,) for n in range(13)])


def test_second_concurrent_writer_fails(spark, output_dir):
    first_writer = StoredTable(spark, output_dir)
    second_writer = StoredTable(spark, output_dir)
    first_writer.replace(numbers(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(numbers(2))
    assert_rows_equal(StoredTable(spark, output_dir).read(), [(1,)])


def test_writer_cleans_up_only_its_own_old_versions(spark, output_dir):
    previous_run_df = StoredTable(spark, output_dir).replace(numbers(0))
    table = StoredTable(spark, output_dir)
    for n in (1, 2, 3, 4):
        table.replace(numbers(n))
    assert_rows_equal(previous_run_df, [(0,)])
    assert len(table.unused_folders()) == 2


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(MissingTableError, match="output"):
        StoredTable(spark, output_dir).read()


def test_publish_preserves_types_and_accepts_dataframes_or_paths(spark, tmp_path):
    typed_df = make_df(
        "a int, b long, c double, d boolean, e string, f byte",
        [(1, 2**40, 1.5, True, "x", 3)],
    )
    numbers(7).write.parquet(str(tmp_path / "given"))
    warehouse = Warehouse(spark, str(tmp_path / "it's new" / "warehouse"))
    warehouse.publish(
        {"typed": typed_df, "given": ParquetPath(str(tmp_path / "given"))}
    )
    assert warehouse.table("typed").dtypes == typed_df.dtypes
    assert_rows_equal(warehouse.table("typed"), typed_df)
    assert_rows_equal(spark.sql(f"SELECT * FROM {warehouse.database}.given"), [(7,)])


def test_publish_partitioned_path_preserves_column_order(spark, tmp_path, output_dir):
    df = make_df("day long, n int", [(1, 7), (None, 8)])
    df.write.partitionBy("day").parquet(str(tmp_path / "given"))
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish({"given": ParquetPath(str(tmp_path / "given"), df.schema)})
    assert spark.table(f"{warehouse.database}.given").dtypes == df.dtypes
    assert_rows_equal(spark.table(f"{warehouse.database}.given"), df)


def test_republish_overwrites_table_and_preserves_other_tables_and_source_files(
    spark, tmp_path, output_dir
):
    source_path = str(tmp_path / "given")
    numbers(1, 2).write.parquet(source_path)
    Warehouse(spark, output_dir).publish(
        {"a": ParquetPath(source_path), "b": numbers(3)}
    )
    Warehouse(spark, output_dir).publish({"a": make_df("text string", [("x",)])})
    tables = Warehouse(spark, output_dir).open("a", "b")
    assert_rows_equal(tables["a"], [("x",)])
    assert_rows_equal(tables["b"], [(3,)])
    assert_rows_equal(spark.read.parquet(source_path), [(1,), (2,)])


def test_failed_publish_leaves_all_tables_unchanged(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish({"a": numbers(1), "b": numbers(2)})
    with pytest.raises(Exception, match="lost"):
        warehouse.publish({"a": numbers(9), "b": make_failing_df(spark)})
    assert_rows_equal(spark.table(f"{warehouse.database}.a"), [(1,)])
    assert_rows_equal(Warehouse(spark, output_dir).table("a"), [(1,)])


def test_session_with_empty_catalog_can_reopen_warehouse(spark, output_dir):
    Warehouse(spark, output_dir, "reopened").publish({"a": numbers(1)})
    spark.sql("DROP DATABASE reopened CASCADE")
    assert_rows_equal(
        Warehouse(spark.newSession(), output_dir, "reopened").table("a"), [(1,)]
    )


def test_stale_reader_does_not_restore_old_table_version(spark, output_dir):
    Warehouse(spark, output_dir).publish({"a": numbers(1)})
    reader = Warehouse(spark, output_dir)
    Warehouse(spark, output_dir).publish({"a": numbers(2)})
    assert_rows_equal(reader.table("a"), [(2,)])


def test_publish_does_not_overwrite_managed_table(spark, output_dir):
    spark.sql("CREATE DATABASE taken")
    numbers(1).write.saveAsTable("taken.a")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, output_dir, "taken").publish({"a": numbers(2)})
    assert_rows_equal(spark.table("taken.a"), [(1,)])


def test_table_names_are_validated_before_use_in_sql(spark, output_dir):
    with pytest.raises(ValueError, match="not a valid name"):
        Warehouse(spark, output_dir).publish({"a; b": numbers(1)})


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(shared_dir in path for path in stage(numbers(1)).inputFiles())
    checkpoints_before = set(Path(shared_dir).glob("*/rdd-*"))
    assert_rows_equal(checkpoint(numbers(1)), [(1,)])
    assert set(Path(shared_dir).glob("*/rdd-*")) - checkpoints_before


def test_cleanup_removes_temporary_results_and_keeps_final_result(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.glob("tillbook-*"))
    with short_lived(spark):
        run_concurrently(spark, stage, [numbers(1), numbers(2)])
    result_df = stage_and_clean_up(spark, lambda: stage(stage(numbers(3))))
    assert len(set(shared_dir.glob("tillbook-*")) - paths_before) == 1
    assert_rows_equal(result_df, [(3,)])


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_spark_conf_is_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with pytest.raises(ZeroDivisionError), using(spark, overrides):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
