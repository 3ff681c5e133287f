"""Changes of a source catalog brought to a target that changed too; all rows are made up for the tests."""

import copy
import os

from small_metastore import ROWS, SETTINGS, write_snapshot

from warehouse_migrate.operators import catalog_merge
from warehouse_migrate.plans.merge import catalog_merge_script
from warehouse_migrate.sources.catalog import read_catalog

VALUES = "kind string, tbl_id bigint, part_id bigint, column_name string, value string, place struct<idx:int,comment:string>"


def columns(spark, types):
    """Table 1 with the given columns and types."""
    rows = [("column", 1, None, name, value, (i, None)) for i, (name, value) in enumerate(types.items())]
    return spark.createDataFrame([("table", 1, None, None, "x", None), *rows], VALUES)


def test_a_change_of_one_side_is_brought_and_one_of_both_is_a_conflict(spark):
    base = columns(spark, {"same": "int", "retyped": "int", "both_alike": "int", "both": "int", "dropped": "int", "dropped_retyped": "int", "theirs": "int"})
    source = columns(spark, {"same": "int", "retyped": "long", "both_alike": "long", "both": "long", "theirs": "int", "new": "int", "new_both": "int"})
    target = columns(spark, {"same": "int", "retyped": "int", "both_alike": "long", "both": "text", "dropped": "int", "dropped_retyped": "text", "theirs": "text", "new_both": "text"})
    states = catalog_merge.compared_states(base, source, target).cache()
    assert {r.column_name: r.action for r in states.where("action IS NOT NULL").collect()} == {
        "retyped": "alter", "both": "conflict", "dropped": "drop", "dropped_retyped": "conflict", "new": "add", "new_both": "conflict",
    }
    left = catalog_merge.remaining_columns(states).first().column_list.split(", ")
    # Conflicts keep what the target has.
    assert sorted(left) == sorted(
        ["`same` int", "`retyped` long", "`both_alike` long", "`both` text", "`dropped_retyped` text", "`theirs` text", "`new` int", "`new_both` text"]
    )


def test_script_of_tables_and_partitions(spark, scratch_dir):
    def catalog(name, change):
        rows = copy.deepcopy(ROWS)
        change(rows)
        return read_catalog(spark, write_snapshot(spark, os.path.join(scratch_dir, name), rows))

    def moved(rows, sd_id, location):
        rows["ms_sds"] = [(i, location if i == sd_id else old) for i, old in rows["ms_sds"]]

    def on_source(rows):
        moved(rows, 200, "hdfs://old:8020/moved/F")
        moved(rows, 201, "hdfs://old:8020/here")
        moved(rows, 204, "hdfs://old:8020/late")
        rows["ms_tbls"] = [r for r in rows["ms_tbls"] if r[0] != 15] + [(17, 1, "fresh", "MANAGED_TABLE")]
        rows["ms_partitions"] = [r for r in rows["ms_partitions"] if r[0] != 103] + [(106, 11, 206)]
        rows["ms_partition_key_vals"].append((106, 0, "P"))
        rows["ms_sds"].append((206, "hdfs://old:8020/wh/sales_src_db.db/orders/status=P"))

    def on_target(rows):
        moved(rows, 201, "hdfs://old:8020/there")
        rows["ms_partitions"] = [r for r in rows["ms_partitions"] if r[0] != 104]

    sides = [catalog("base", lambda rows: None), catalog("source", on_source), catalog("target", on_target)]
    folder = os.path.join(scratch_dir, "merge")
    found = {(r.kind, r.part_id or r.tbl_id): (r.action, r.statement) for r in catalog_merge_script(*sides, SETTINGS, folder).collect()}
    assert {key: action for key, (action, _) in found.items()} == {
        ("table", 15): "drop", ("table", 17): "add", ("partition", 100): "alter", ("partition", 101): "conflict",
        ("partition", 103): "drop", ("partition", 104): "conflict", ("partition", 106): "add",
    }
    assert [r.value for r in spark.read.text(os.path.join(folder, "script")).collect()] == [
        "DROP TABLE IF EXISTS logs_dst_db.staging;",
        "CREATE TABLE `sales_dst_db`.`fresh`;",
        "ALTER TABLE logs_dst_db.events DROP IF EXISTS PARTITION (yr='2023',kind='o\\'b');",
        "ALTER TABLE sales_dst_db.orders ADD IF NOT EXISTS PARTITION (status='P') LOCATION 'hdfs://new:9000/wh/sales_dst_db.db/orders/status=P';",
        "ALTER TABLE sales_dst_db.orders PARTITION (status='F') SET LOCATION 'hdfs://new:9000/moved/F';",
    ]
    assert found["partition", 101][1] is None
