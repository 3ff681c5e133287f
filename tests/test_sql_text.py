"""Names in view text told apart by the clause they stand in."""

from pyspark.sql import functions as F

from warehouse_migrate.functions.sql_text import renamed_sql, scanned, tables_read

# Text, the same renamed from _old_ to _new_, and the tables it reads; all made up.
CASES = [
    ("SELECT `a_old_`, `t_old_`.`b_old_` AS `c_old_` FROM `d_old_`.`t_old_`", "SELECT `a_old_`, `t_new_`.`b_old_` AS `c_old_` FROM `d_new_`.`t_new_`", ["`d_old_`.`t_old_`"]),
    ("SELECT EXTRACT(YEAR FROM `a_old_`) FROM `t_old_` JOIN `u` ON f(`a_old_`, 1), `v_old_`", "SELECT EXTRACT(YEAR FROM `a_old_`) FROM `t_new_` JOIN `u` ON f(`a_old_`, 1), `v_new_`", ["`t_old_`", "`u`", "`v_old_`"]),
    ("SELECT (SELECT max(`a_old_`) FROM `t_old_`), `b_old_` FROM (SELECT * FROM `u`) s", "SELECT (SELECT max(`a_old_`) FROM `t_new_`), `b_old_` FROM (SELECT * FROM `u`) s", ["`t_old_`", "`u`"]),
    ("SELECT 'it''s FROM _old_' -- FROM `x_old_`\nFROM /* , */ `select` WHERE `a_old_` > 0 UNION ALL SELECT `a_old_` FROM `from`", "SELECT 'it''s FROM _new_' -- FROM `x_new_`\nFROM /* , */ `select` WHERE `a_old_` > 0 UNION ALL SELECT `a_old_` FROM `from`", ["`select`", "`from`"]),
    ("CREATE VIEW `v_old_` AS WITH `c_old_` AS (SELECT 1) SELECT `x_old_` FROM `c_old_` ORDER BY `x_old_`", "CREATE VIEW `v_new_` AS WITH `c_new_` AS (SELECT 1) SELECT `x_old_` FROM `c_new_` ORDER BY `x_old_`", ["`c_old_`"]),
    ("it's `open", "it's `open", []),
    ("", "", []),
]


def test_rename_reaches_tables_but_not_columns(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(CASES)], "i int, text string").withColumn("p", scanned(F.col("text")))
    rows = df.select("*", renamed_sql(F.col("p"), "_old_", "_new_").alias("renamed"), tables_read(F.col("p")).alias("reads")).orderBy("i").collect()
    for r, (text, renamed, reads) in zip(rows, CASES, strict=True):
        assert "".join(p.piece for p in r.p) == text
        assert (r.renamed, r.reads) == (renamed, reads)


def test_migration_keeps_column_names_in_views(spark, tmp_path):
    from small_metastore import ROWS, SETTINGS, write_snapshot

    from warehouse_migrate.plans import migration
    from warehouse_migrate.sources.catalog import Catalog

    cat = Catalog(spark, write_snapshot(spark, str(tmp_path), ROWS))
    text = F.lit("SELECT `x_src_y` FROM `sales_src_db`.`customer` WHERE `x_src_y` = 'a_src_b'")
    cat._frames["ms_tbls"] = cat.relation("ms_tbls").withColumn("view_expanded_text", F.when(F.col("tbl_id") == 13, text))
    view = migration.target_tables(cat, SETTINGS).where("tbl = 'v_customer'").first()
    assert "SELECT `x_src_y` FROM `sales_dst_db`.`customer` WHERE `x_src_y` = 'a_dst_b'" in view.statement
