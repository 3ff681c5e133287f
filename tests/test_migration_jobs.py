"""Migration plan jobs: expected-result SQL where the text is fixed, structure where it is not."""

import pytest
from compare import assert_same

from warehouse_migrate.plans import migration, expected_sql

NAMES = [
    "order_statements",
    "script_sink",
    "incremental_partition_sync",
    "validation_plan",
    "view_dependency_order",
]


def test_view_depths_at_larger_scale(spark, data_root):
    import os

    sf = os.path.join(data_root, "sf0.1")
    assert_same(migration.view_dependency_order(spark, sf), sf, expected_sql("view_dependency_order"))


def test_migration_plan_tables_and_views(spark, sf001):
    plan = migration.migration_plan(spark, sf001)
    rows = plan.filter("stage in (2, 3)").collect()
    kept = migration.inventory.kept_tables(migration.read_catalog(spark, sf001), migration.DEFAULT).count()
    assert len(rows) == kept
    for r in rows:
        assert r.error is None and r.part_spec is None
        assert "_src_" not in r.db and "_src_" not in r.tbl
        assert "hdfs://nn1.corp.invalid:8020/" not in r.statement
        assert r.statement.startswith("CREATE ")
        assert r.statement.endswith(";")


def test_views_keep_columns_comments_and_properties(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.1")
    ddl = {(r.db, r.tbl): r.statement for r in migration.create_table_ddl(spark, folder).where("stage = 3").collect()}
    cat = migration.read_catalog(spark, folder)
    views = cat.ms_tbls.where("tbl_type LIKE '%VIEW'").join(cat.ms_dbs.withColumnRenamed("name", "db"), "db_id")
    columns = views.join(cat.ms_sds.select("sd_id", "cd_id"), "sd_id").join(cat.ms_columns, "cd_id").select("db", "tbl_name", "column_name").collect()
    properties = views.join(cat.ms_table_params, "tbl_id").where("param_key NOT IN ('EXTERNAL', 'comment')").select("db", "tbl_name", "param_key").collect()
    named = {(r.db, r.tbl_name) for r in columns if (r.db, r.tbl_name) in ddl}
    assert ddl and named == set(ddl)
    for r in columns:
        if (r.db, r.tbl_name) in ddl:
            assert f"`{r.column_name}`" in ddl[r.db, r.tbl_name].split(" AS ")[0]
    for r in properties:
        if (r.db, r.tbl_name) in ddl:
            assert f"'{r.param_key}'=" in ddl[r.db, r.tbl_name]


def test_table_ddl_escapes_delimiters(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.1")
    statements = [r.statement for r in migration.create_table_ddl(spark, folder).where("stage = 2").collect()]
    delimited = [s for s in statements if "'field.delim'='" in s]
    assert any("'field.delim'='\\u0" in s for s in delimited)
    assert all(s.split("'field.delim'='")[1].split("'")[0].isprintable() for s in delimited)


def test_create_table_ddl_keeps_column_names_and_types(spark, sf001):
    ddl = {(r.db, r.tbl): r.statement for r in migration.create_table_ddl(spark, sf001).collect()}
    cat = migration.read_catalog(spark, sf001)
    cols = (
        cat.ms_tbls.join(cat.ms_dbs.withColumnRenamed("name", "db"), "db_id")
        .join(cat.ms_sds.select("sd_id", "cd_id"), "sd_id")
        .join(cat.ms_columns, "cd_id")
        .select("db", "tbl_name", "column_name", "type_name")
        .collect()
    )
    checked = 0
    for c in cols:
        stmt = ddl.get((c.db, c.tbl_name))
        if stmt is not None:
            assert f"`{c.column_name}` {c.type_name}" in stmt
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_view_rename_hazards_matches_expected_sql(spark, data_root, sf):
    import os

    folder = os.path.join(data_root, sf)
    assert_same(migration.view_rename_hazards(spark, folder), folder, expected_sql("view_rename_hazards"))


def test_incremental_sync_appends_each_statement_once(spark, scratch_dir):
    schema = "part_id bigint, stage int, db string, tbl string, part_spec string, statement string, error string"

    def run(*rows):
        new = migration.append_new_statements(spark.createDataFrame([(i, 4, "d", "t", f"k='{i}'", text, error) for i, text, error in rows], schema), scratch_dir)
        return sorted(r.part_id for r in new.collect())

    def script():
        return sorted(r.value for r in spark.read.text(f"{scratch_dir}/script").collect())

    assert run((1, "one", None), (2, None, "null location")) == [1, 2]
    assert script() == ["one"]
    # The second partition has been repaired, the third is new.
    assert run((1, "one", None), (2, "two", None), (3, "three", None)) == [2, 3]
    assert script() == ["one", "three", "two"]
    assert run((1, "one", None)) == []


def test_incremental_sync_completes_a_stopped_script(spark, scratch_dir):
    row = spark.sql("SELECT 1L AS part_id, 4 AS stage, 'd' AS db, 't' AS tbl, 'k' AS part_spec, 'one' AS statement, CAST(NULL AS STRING) AS error")
    row.write.parquet(f"{scratch_dir}/statements/run=stopped")
    assert migration.append_new_statements(row, scratch_dir).count() == 0
    assert [r.value for r in spark.read.text(f"{scratch_dir}/script").collect()] == ["one"]
