"""Captured DDL turned into the target's script, on a small dump made up for the test."""

from warehouse_migrate.operators.captured_script import captured_ddl_script
from warehouse_migrate.settings import MigrationSettings

LINES = [
    "skipped",
    "CREATE VIEW `top` AS SELECT `a_src_b`, `t_src_1`.`x` FROM `Ads_src_db`.`low`",
    "CREATE VIEW `low` AS SELECT `a_src_b` FROM `t_src_1`",
    "CREATE TABLE `t_src_1`(",
    "  `a_src_b` int COMMENT 'of _src_',",
    "CREATE marker inside a literal')",
    "LOCATION 'hdfs://nn1.corp.invalid:8020/ads_src_db/t'",
    "",
]


def test_rewrites_all_but_columns_and_orders_views(spark):
    dump = spark.createDataFrame([(d, i + 1, line) for d in (1, 2) for i, line in enumerate(LINES)], "dump_id long, line_no int, line string")
    databases = spark.createDataFrame([(1, "ads_src_db"), (2, "other")], "db_id long, name string")
    rows = captured_ddl_script(dump, databases, MigrationSettings()).orderBy("seq").collect()
    assert [(r.dump_id, r.line_no, r.seq, r.db) for r in rows] == [(1, 4, 1, "ads_dst_db"), (1, 3, 2, "ads_dst_db"), (1, 2, 3, "ads_dst_db")]
    use = "USE `ads_dst_db`; "
    assert rows[0].statement == use + (
        "CREATE TABLE `t_dst_1`(\n  `a_src_b` int COMMENT 'of _dst_',\nCREATE marker inside a literal')\n"
        "LOCATION 'hdfs://nn9.corp.invalid:9000/ads_dst_db/t';"
    )
    assert rows[1].statement == use + "CREATE VIEW `low` AS SELECT `a_src_b` FROM `t_dst_1`;"
    assert rows[2].statement == use + "CREATE VIEW `top` AS SELECT `a_src_b`, `t_dst_1`.`x` FROM `Ads_dst_db`.`low`;"


def test_views_with_awkward_names(spark):
    # Made-up views: one named like a keyword, one that groups by a column named like the view that reads it.
    lines = [
        "CREATE VIEW `aa` AS SELECT `x_src_y`, count(*) FROM `zz` GROUP BY `x_src_y`, `select`",
        "CREATE VIEW `select` AS SELECT `n_src_` FROM `aa`",
        "CREATE VIEW `zz` AS SELECT `x_src_y` FROM (SELECT `x_src_y` FROM `t_src_1`) `s`",
        "CREATE TABLE `t_src_1`(",
        "  `x_src_y` int)",
    ]
    dump = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], "dump_id long, line_no int, line string")
    databases = spark.createDataFrame([(1, "ads_src_db")], "db_id long, name string")
    rows = captured_ddl_script(dump, databases, MigrationSettings()).orderBy("seq").collect()
    assert [r.line_no for r in rows] == [4, 3, 1, 2]
    assert rows[1].statement == "USE `ads_dst_db`; CREATE VIEW `zz` AS SELECT `x_src_y` FROM (SELECT `x_src_y` FROM `t_dst_1`) `s`;"
    assert rows[3].statement == "USE `ads_dst_db`; CREATE VIEW `select` AS SELECT `n_src_` FROM `aa`;"
