"""Golden results on a small metastore with edge cases (escaped values, index tables,
custom locations, keys without partitions, renames inside values)."""

import copy

import pytest
import os

from small_metastore import ROWS, SETTINGS, write_snapshot

from warehouse_migrate.plans import catalog_jobs, migration


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    return write_snapshot(spark, str(tmp_path_factory.mktemp("metastore")))


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_selection_and_inventories(spark, snapshot):
    assert ids(catalog_jobs.filter_databases(spark, snapshot, SETTINGS), "db_id") == [1, 2, 3]
    assert ids(catalog_jobs.table_inventory(spark, snapshot, SETTINGS), "tbl_id") == [10, 11, 12, 13, 14, 15]
    assert ids(catalog_jobs.exclude_index_tables(spark, snapshot, SETTINGS), "tbl_id") == [10, 11, 13, 14, 15]
    assert catalog_jobs.partition_inventory(spark, snapshot, SETTINGS).count() == 9
    assert catalog_jobs.partitioned_tables(spark, snapshot, SETTINGS).count() == 4
    assert ids(catalog_jobs.partitionless_tables(spark, snapshot, SETTINGS), "tbl_id") == [10, 13, 15]
    keys = {r.tbl: r.key_list for r in catalog_jobs.partition_key_lists(spark, snapshot, SETTINGS).collect()}
    assert keys == {"orders": "status", "orders_idx": "status", "events": "yr,kind"}


def test_partition_statements_of_the_plan(spark, snapshot):
    plan = migration.migration_plan(spark, snapshot, SETTINGS)
    rows = plan.filter("stage = 4").orderBy("stage", "db", "tbl", "part_spec").collect()
    assert [r.statement for r in rows] == [
        "USE logs_dst_db;  ALTER TABLE events ADD PARTITION (yr='2023',kind='o\\'b') LOCATION 'hdfs://archive:8020/ev/1'; ",
        "USE logs_dst_db;  ALTER TABLE events ADD PARTITION (yr='2024',kind='__HIVE_DEFAULT_PARTITION__') "
        "LOCATION 'hdfs://new:9000/ev/2'; ",
        "USE logs_dst_db;  ALTER TABLE events ADD PARTITION (yr='2024',kind='a_src_b') LOCATION 'hdfs://new:9000/ev/3'; ",
        "USE sales_dst_db;  ALTER TABLE orders ADD PARTITION (status='F') "
        "LOCATION 'hdfs://new:9000/wh/sales_dst_db.db/orders/status=F'; ",
        "USE sales_dst_db;  ALTER TABLE orders ADD PARTITION (status='O') LOCATION 'hdfs://new:9000/jobs/out7'; ",
    ]
    dbs = sorted(r.statement for r in plan.filter("stage = 1").collect())
    assert dbs == [
        "CREATE DATABASE IF NOT EXISTS empty_dst_db;",
        "CREATE DATABASE IF NOT EXISTS logs_dst_db;",
        "CREATE DATABASE IF NOT EXISTS sales_dst_db;",
    ]
    tables = {r.tbl: r.stage for r in plan.filter("stage in (2, 3)").collect()}
    assert tables == {"customer": 2, "orders": 2, "v_customer": 3, "events": 2, "staging": 2}


def test_count_queries_of_the_source(spark, snapshot):
    rows = sorted(r.statement for r in catalog_jobs.partition_count_queries(spark, snapshot, SETTINGS).collect())
    assert rows == [
        "SELECT 'logs_src_db', 'events', yr,kind, COUNT(*) FROM logs_src_db.events GROUP BY yr,kind ORDER BY yr,kind;",
        "SELECT 'sales_src_db', 'orders', status, COUNT(*) FROM sales_src_db.orders GROUP BY status ORDER BY status;",
    ]
    plain = sorted(r.tbl for r in catalog_jobs.table_count_queries(spark, snapshot, SETTINGS).collect())
    assert plain == ["customer", "staging", "v_customer"]


def test_case_insensitive_selection(spark, tmp_path):
    rows = copy.deepcopy(ROWS)
    rows["ms_dbs"].append((5, "SALES_SRC"))
    folder = write_snapshot(spark, str(tmp_path), rows)
    assert 5 not in ids(catalog_jobs.filter_databases(spark, folder, SETTINGS), "db_id")
    from dataclasses import replace

    loose = replace(SETTINGS, case_sensitive=False)
    assert 5 in ids(catalog_jobs.filter_databases(spark, folder, loose), "db_id")


def test_null_type_null_value_null_location_and_missing_storage(spark, tmp_path):
    rows = copy.deepcopy(ROWS)
    rows["ms_tbls"].append((17, 1, "untyped", None))
    rows["ms_partitions"] += [(106, 11, 206), (107, 11, 299), (108, 11, 207)]
    rows["ms_partition_key_vals"] += [(106, 0, None), (107, 0, "X"), (108, 0, "Y")]
    rows["ms_sds"] += [(206, "hdfs://old:8020/n/1"), (207, None)]
    folder = write_snapshot(spark, str(tmp_path), rows)
    assert 17 not in ids(catalog_jobs.exclude_index_tables(spark, folder, SETTINGS), "tbl_id")
    errors = {r.part_id: r.error for r in catalog_jobs.partition_spec_errors(spark, folder, SETTINGS).collect()}
    assert errors == {106: "null_value", 108: "null_location"}
    ddl = {r.part_id: r for r in catalog_jobs.add_partition_ddl(spark, folder, SETTINGS).collect()}
    assert ddl[106].statement is None and ddl[108].statement is None
    assert 107 not in ddl


def test_eleven_keys_keep_numeric_order(spark, tmp_path):
    rows = copy.deepcopy(ROWS)
    rows["ms_partition_keys"] += [(10, i, f"k{i}") for i in reversed(range(11))]
    rows["ms_partitions"].append((110, 10, 210))
    rows["ms_partition_key_vals"] += [(110, i, str(i)) for i in range(11)]
    rows["ms_sds"].append((210, "hdfs://old:8020/x"))
    folder = write_snapshot(spark, str(tmp_path), rows)
    spec = {r.part_id: r.part_spec for r in catalog_jobs.partition_specs(spark, folder, SETTINGS).collect()}[110]
    assert spec == ",".join(f"k{i}='{i}'" for i in range(11))
    keys = {r.tbl: r.keys for r in catalog_jobs.partition_key_lists(spark, folder, SETTINGS).collect()}["customer"]
    assert keys == [f"k{i}" for i in range(11)]


def test_identifiers_that_need_backticks(spark, tmp_path):
    rows = copy.deepcopy(ROWS)
    rows["ms_tbls"] += [(20, 1, "select", "MANAGED_TABLE"), (21, 1, "2024_load", "MANAGED_TABLE"),
                        (22, 1, "tbl-with-dash", "MANAGED_TABLE"), (23, 1, "o`k", "MANAGED_TABLE")]
    folder = write_snapshot(spark, str(tmp_path), rows)
    text = {r.tbl: r.statement for r in catalog_jobs.show_create_statements(spark, folder, SETTINGS).collect()}
    assert text["select"] == "SHOW CREATE TABLE sales_src_db.`select`;"
    assert text["2024_load"] == "SHOW CREATE TABLE sales_src_db.`2024_load`;"
    assert text["tbl-with-dash"] == "SHOW CREATE TABLE sales_src_db.`tbl-with-dash`;"
    assert text["o`k"] == "SHOW CREATE TABLE sales_src_db.`o``k`;"
    assert text["customer"] == "SHOW CREATE TABLE sales_src_db.customer;"


def test_catalog_driven_validation(spark, snapshot, scratch_dir):
    from warehouse_migrate.plans.validation import validate_migration
    from warehouse_migrate.sources.catalog import read_catalog

    # Made-up warehouse rows: orders lost one row of status 'O' on the target, events is
    # complete, customer is missing on the target.
    def rows(n, status):
        return spark.createDataFrame([(i, status) for i in range(n)], "id long, status string")

    source = {
        ("sales_src_db", "customer"): spark.createDataFrame([(1,), (2,)], "id long"),
        ("sales_src_db", "orders"): rows(3, "F").unionByName(rows(2, "O")),
        ("sales_src_db", "v_customer"): spark.createDataFrame([(1,), (2,)], "id long"),
        ("logs_src_db", "events"): spark.createDataFrame([("2024", "a")], "yr string, kind string"),
        ("logs_src_db", "staging"): spark.createDataFrame([], "yr string"),
    }
    target = {
        ("sales_dst_db", "orders"): rows(3, "F").unionByName(rows(1, "O")),
        ("sales_dst_db", "v_customer"): spark.createDataFrame([(1,), (2,)], "id long"),
        ("logs_dst_db", "events"): spark.createDataFrame([("2024", "a")], "yr string, kind string"),
        ("logs_dst_db", "staging"): spark.createDataFrame([], "yr string"),
    }
    loaded = []

    def validated(name, limit):
        loaded.clear()
        diff = validate_migration(
            read_catalog(spark, snapshot), SETTINGS, lambda d, t: loaded.append(t) or source.get((d, t)), lambda d, t: target.get((d, t)),
            os.path.join(scratch_dir, name), limit,
        )
        return {(r.db, r.tbl, r.part_spec, r.source_count, r.target_count, r.status) for r in diff.collect()}

    want = {
        ("sales_dst_db", "customer", None, 2, None, "missing_in_target"),
        ("sales_dst_db", "orders", "status='O'", 2, 1, "count_mismatch"),
    }
    assert validated("one batch", 1000) == want
    assert validated("batches", 3) == want and len(loaded) == 5
    batches = sorted(os.listdir(os.path.join(scratch_dir, "batches")))
    assert len(batches) > 1
    # A run that stopped before it had counted the second batch counts just that one.
    os.remove(os.path.join(scratch_dir, "batches", batches[1], "_SUCCESS"))
    for side in ("source", "target"):
        folder = os.path.join(scratch_dir, "batches", batches[1], f"side={side}")
        for file in os.listdir(folder) if os.path.isdir(folder) else []:
            os.remove(os.path.join(folder, file))
    assert validated("batches", 3) == want and 0 < len(loaded) < 5


def test_bucketed_table_ddl(spark, tmp_path):
    from warehouse_migrate.plans import migration as plans

    folder = write_snapshot(spark, str(tmp_path))
    # Made-up storage for customer: 4 buckets on id, sorted by name descending.
    spark.createDataFrame(
        [(10, 1, 310, "customer", "MANAGED_TABLE", None, 0, None, None)],
        "tbl_id bigint, db_id bigint, sd_id bigint, tbl_name string, tbl_type string, owner string, "
        "create_time int, view_original_text string, view_expanded_text string",
    ).write.parquet(os.path.join(folder, "extra_tbls.parquet"))
    spark.createDataFrame(
        [(310, None, None, "hdfs://old:8020/wh/c", None, None, False, 4)],
        "sd_id bigint, cd_id bigint, serde_id bigint, location string, input_format string, "
        "output_format string, is_compressed boolean, num_buckets int",
    ).write.parquet(os.path.join(folder, "extra_sds.parquet"))
    spark.createDataFrame([(310, 0, "id")], "sd_id bigint, integer_idx int, bucket_col_name string").write.mode("append").parquet(
        os.path.join(folder, "ms_bucketing_cols.parquet")
    )
    spark.createDataFrame([(310, 0, "name", 0)], "sd_id bigint, integer_idx int, column_name string, order int").write.mode("append").parquet(
        os.path.join(folder, "ms_sort_cols.parquet")
    )
    from warehouse_migrate.sources.catalog import Catalog

    cat = Catalog(spark, folder)
    cat._frames["ms_tbls"] = cat.relation("ms_tbls").filter("tbl_id <> 10").unionByName(
        spark.read.parquet(os.path.join(folder, "extra_tbls.parquet"))
    )
    cat._frames["ms_sds"] = cat.relation("ms_sds").unionByName(spark.read.parquet(os.path.join(folder, "extra_sds.parquet")))
    parts = plans.table_ddl.table_parts(cat, plans.inventory.kept_tables(cat, SETTINGS), SETTINGS.broadcast_max_rows)
    ddl = {r.tbl: r.statement for r in plans.table_ddl.render_table_ddl(parts).collect()}
    assert " CLUSTERED BY (`id`) SORTED BY (`name` DESC) INTO 4 BUCKETS" in ddl["customer"]
    assert "CLUSTERED BY" not in ddl["orders"]
