"""Syncing a migrated table before cutover, and the list of folders to copy."""

import os

import pytest
from compare import assert_same
from small_metastore import SETTINGS, write_snapshot

from warehouse_migrate.operators.cutover import partition_changes, sync_partitions
from warehouse_migrate.plans import cutover, expected_sql
from warehouse_migrate.sources.staged_table import StagedTable

SCHEMA = "ds string, id bigint, note string"
SOURCE = [("a", 1, "x"), ("a", 1, "x"), ("b", 2, None), ("c", 3, "new"), ("", 4, "empty key"), ("same", 5, "s")]
TARGET = [("a", 1, "x"), ("b", 2, ""), ("gone", 9, "y"), ("same", 5, "s"), ("outside", 7, "z")]
CHANGES = {("a", "replace", 1, 2), ("b", "replace", 1, 1), ("c", "add", 0, 1), ("", "add", 0, 1), ("gone", "drop", 1, 0)}


def selected(rows):
    return rows.where("ds <> 'outside'")


@pytest.fixture()
def tables(spark, scratch_dir):
    source = spark.createDataFrame([r for r in SOURCE if r[0]], SCHEMA).repartition(3)
    target = StagedTable(spark, os.path.join(scratch_dir, "target"), SCHEMA, ["ds"])
    rows = spark.createDataFrame(TARGET, SCHEMA)
    target.switch(target.stage(rows, rows.selectExpr("ds", "'add' AS action", "0L AS rows_before", "1L AS rows_after")))
    return source, target


def content(df):
    return sorted(tuple(r) for r in df.select("ds", "id", df.note.isNull().alias("n"), "note").collect())


def test_sync_changes_only_what_differs(tables):
    source, target = tables
    changes = sync_partitions(source, target, selected)
    assert {tuple(r) for r in changes.collect()} == {c for c in CHANGES if c[0]}
    assert content(selected(target.rows())) == content(source)
    assert {r.ds: r.run for r in target.partitions().collect()} == {"a": 2, "b": 2, "c": 2, "same": 1, "outside": 1}
    assert sync_partitions(source, target, selected).count() == 0
    assert target.runs() == [1, 2]


def test_stop_between_staging_and_switch(tables):
    source, target = tables
    changes = partition_changes(source, selected(target.rows()), ["ds"])
    before = content(target.rows())
    run = target.stage(source.join(changes, "ds", "left_semi"), changes)
    assert content(target.rows()) == before
    # The next run finds the staged one whole, switches it, and has nothing left to do.
    assert sync_partitions(source, target, selected).count() == 0
    assert target.runs() == [1, run] and content(selected(target.rows())) == content(source)


def test_stop_while_staging(tables):
    source, target = tables
    source.write.parquet(f"{target.folder}/rows/run=2")
    assert target.finish() == []
    assert sync_partitions(source, target, selected).count() == 4
    assert target.runs() == [1, 3] and content(selected(target.rows())) == content(source)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copy_list_matches_expected_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(cutover.folder_copy_list(spark, path), path, expected_sql("folder_copy_list"))


def test_copy_list_on_nested_and_renamed_folders(spark, tmp_path):
    from small_metastore import ROWS

    top = "hdfs://old:8020/wh/t"
    places = {200: f"{top}/k=1", 201: f"{top}/k=10/", 202: "hdfs://old:8020/idx", 203: f"{top}/k=1/x_src_y", 204: f"{top}/k=1//", 205: "hdfs://archive:8020/ev"}
    folder = write_snapshot(spark, str(tmp_path), ROWS | {"ms_sds": list(places.items())})
    got = {tuple(r) for r in cutover.folder_copy_list(spark, folder, SETTINGS).collect()}
    new = "hdfs://new:9000/wh/t"
    assert got == {(f"{top}/k=1", f"{new}/k=1"), (f"{top}/k=10", f"{new}/k=10"), (f"{top}/k=1/x_src_y", f"{new}/k=1/x_dst_y")}
