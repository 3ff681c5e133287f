"""Operator edge cases: rewrites, DDL assembly, key ordering, counts, copies and diffs.

Rows are made up for the tests.
"""

import datetime
import decimal
import os

from warehouse_migrate.operators import counts, ddl_text, reconcile, rewrite
from warehouse_migrate.operators.counts import WarehouseTable
from warehouse_migrate.operators.inventory import filter_databases
from warehouse_migrate.sources.warehouse import copy_table, read_copy, TargetExistsError

import pytest


def test_literal_rewrite_does_not_treat_dots_as_patterns(spark):
    df = spark.createDataFrame([("hdfs://axb/t",), ("hdfs://a.b/t",), (None,)], "statement string")
    lit = [r.statement for r in rewrite.relocate_table_ddl(df, "hdfs://a.b/", "hdfs://n/").collect()]
    assert lit == ["hdfs://axb/t", "hdfs://n/t", None]
    rx = [r.statement for r in rewrite.relocate_table_ddl(df, "hdfs://a.b/", "hdfs://n/", regex=True).collect()]
    assert rx == ["hdfs://n/t", "hdfs://n/t", None]


def test_rename_with_equal_tokens_changes_nothing(spark):
    df = spark.createDataFrame([("a_src_b", "x")], "db string, tbl string")
    assert rewrite.rename_schemas(df, ["db", "tbl"], "_src_", "_src_").collect() == df.collect()


def test_like_keeps_wildcards_and_nulls_never_match(spark):
    dbs = spark.createDataFrame([(1, "a_src_b"), (2, "asrcb"), (3, None), (4, "xsrc")], "db_id long, name string")
    assert sorted(r.db_id for r in filter_databases(dbs, "%_src_%").collect()) == [1, 2]


def test_every_create_line_opens_a_statement(spark):
    lines = ["CREATE TABLE a (", "id int)", "CREATE VIEW v AS SELECT id FROM a", "CREATE TABLE b (", "id int)", "  ", ""]
    df = spark.createDataFrame([(7, i + 1, s) for i, s in enumerate(lines)], "dump_id long, line_no int, line string")
    got = [r.statement for r in ddl_text.assemble_ddl_statements(df).orderBy("stmt_no").collect()]
    assert got == ["CREATE TABLE a (\nid int);", "CREATE VIEW v AS SELECT id FROM a;", "CREATE TABLE b (\nid int);"]


def test_statement_numbering_across_blocks(spark):
    rows = [(1, i, "CREATE TABLE t (" if i % 3 == 1 else "x int)") for i in range(1, 31)]
    df = spark.createDataFrame(rows, "dump_id long, line_no int, line string")
    small_blocks = ddl_text.assemble_ddl_statements(df, block_lines=4).orderBy("stmt_no").collect()
    one_block = ddl_text.assemble_ddl_statements(df).orderBy("stmt_no").collect()
    assert small_blocks == one_block and len(one_block) == 10


def test_lines_before_the_first_create_and_empty_dumps(spark):
    df = spark.createDataFrame([(1, 1, "-- header"), (1, 2, "CREATE TABLE a (x int)"), (2, 1, "no create")],
                               "dump_id long, line_no int, line string")
    got = [(r.dump_id, r.stmt_no, r.statement) for r in ddl_text.assemble_ddl_statements(df).collect()]
    assert got == [(1, 1, "CREATE TABLE a (x int);")]


def test_integer_keys_sort_numerically(spark):
    df = spark.createDataFrame([(10, 5), (2, 7)], "k int, row_count long")
    assert [r.k for r in counts.order_partition_counts(df, ["k"]).orderBy("seq").collect()] == [2, 10]


def test_null_and_empty_keys_share_the_default_partition(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "k string")
    got = {r.part_spec: r.row_count for r in counts.partition_row_counts([WarehouseTable("d", "t", df, ["k"])]).collect()}
    assert got == {"k='__HIVE_DEFAULT_PARTITION__'": 2, "k='a'": 1}


def test_empty_table_counts(spark):
    empty = spark.createDataFrame([], "k string, v int")
    t = WarehouseTable("d", "t", empty, ["k"])
    assert [r.row_count for r in counts.table_row_counts([t]).collect()] == [0]
    assert counts.partition_row_counts([t]).count() == 0


def test_partition_counts_sum_to_the_table_count(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "transfers_raw.parquet"))
    t = WarehouseTable("d", "t", df, ["ds", "region"])
    total = counts.table_row_counts([t]).collect()[0].row_count
    assert sum(r.row_count for r in counts.partition_row_counts([t]).collect()) == total == df.count()


def test_diff_of_a_side_with_itself_is_empty_and_order_free(spark):
    rows = [("d_src_x", "t", None, 5), ("d_src_x", "t", "k='1'", 3), ("d_src_x", "u", "k='2'", 0)]
    src = spark.createDataFrame(rows, "db string, tbl string, part_spec string, row_count long")
    assert reconcile.count_diff(src, src).count() == 0
    shuffled = spark.createDataFrame(list(reversed(rows)), src.schema).repartition(3)
    assert reconcile.count_diff(src, shuffled).count() == 0


def test_diff_statuses(spark):
    schema = "db string, tbl string, part_spec string, row_count long"
    from warehouse_migrate.settings import MigrationSettings

    src = spark.createDataFrame([("a_src_", "t", "k='1'", 5), ("a_src_", "t", "k='2'", 4), ("a_src_", "t", None, 9)], schema)
    tgt = spark.createDataFrame([("a_dst_", "t", "k='1'", 5), ("a_dst_", "t", "k='3'", 1), ("a_dst_", "t", None, 6)], schema)
    got = {(r.part_spec, r.status) for r in reconcile.count_diff(src, tgt, MigrationSettings()).collect()}
    assert got == {("k='2'", "missing_in_target"), ("k='3'", "missing_in_source"), (None, "count_mismatch")}


def test_copy_keeps_rows_types_and_text_keys(spark, scratch_dir):
    schema = ("id long, amount decimal(12,2), ts timestamp_ntz, tags array<float>, m map<string,int>, "
              "s struct<a:int>, ds string")
    rows = [
        (1, decimal.Decimal("1.25"), datetime.datetime(2026, 5, 1, 1, 2, 3, 456789), [1.5], {"a": 1}, (1,), "01"),
        (2, decimal.Decimal("-3.00"), None, None, None, None, "1"),
        (2, decimal.Decimal("-3.00"), None, None, None, None, "1"),
        (3, None, None, [], {}, (None,), ""),
    ]
    df = spark.createDataFrame(rows, schema)
    target = os.path.join(scratch_dir, "copy")
    copy_table(df, ["ds"], target)
    back = read_copy(spark, target, schema)
    expected = [tuple(r) if r.ds != "" else tuple(r)[:-1] + (None,) for r in df.collect()]
    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(repr(e) for e in expected)
    assert sorted(r.ds for r in back.select("ds").distinct().collect() if r.ds) == ["01", "1"]
    assert not os.path.exists(os.path.join(target, "data"))
    with pytest.raises(TargetExistsError):
        copy_table(df, ["ds"], target)


def test_rerun_of_a_copy_leaves_each_partition_once(spark, scratch_dir):
    df = spark.createDataFrame([(i, str(i % 3)) for i in range(30)], "id long, ds string")
    target = os.path.join(scratch_dir, "copy")
    copy_table(df.filter("ds = '0'"), ["ds"], target)
    copy_table(df, ["ds"], target, resume=True)
    copy_table(df, ["ds"], target, resume=True)
    assert sorted(r.id for r in read_copy(spark, target, df.schema).collect()) == list(range(30))


def test_counting_in_batches_equals_counting_at_once(spark, scratch_dir):
    from warehouse_migrate.plans.validation import count_in_batches

    tables = [
        WarehouseTable("d", f"t{i}", spark.createDataFrame([(j % 3,) for j in range(i * 5)], "k long"), ["k"] if i % 2 else [])
        for i in range(1, 6)
    ]
    batched = count_in_batches(tables, {("d", "t1"): 1, ("d", "t2"): 1, ("d", "t3"): 2}, os.path.join(scratch_dir, "r"))
    at_once = counts.warehouse_counts(tables)
    assert sorted(map(tuple, batched.collect())) == sorted(map(tuple, at_once.collect()))


def test_row_diff_limited_to_changed_partitions_equals_the_full_diff(spark, sf001):
    from pyspark.sql import functions as F

    from warehouse_migrate.operators.content import row_level_diff

    src = spark.read.parquet(os.path.join(sf001, "transfers_raw.parquet"))
    tgt = src.filter(~F.coalesce((F.col("region") == "emea") & (F.col("transfer_id") % 7 == 0), F.lit(False)))
    full = sorted(repr(tuple(r)) for r in row_level_diff(src, tgt).collect())
    pruned = sorted(repr(tuple(r)) for r in row_level_diff(src, tgt, ["ds", "region"]).collect())
    assert full == pruned and full


def test_global_positions_and_running_sums_match_a_sequential_scan(spark):
    import random

    from pyspark.sql import functions as F

    from warehouse_migrate.functions.ordering import with_position, with_running_sum

    rng = random.Random(4)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None]), rng.randint(1, 9)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, w long").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("w").asc()]
    seq = [(r.seq, r.k, r.s, r.w) for r in with_position(df, order, "seq").collect()]
    seq.sort()
    assert [p for p, *_ in seq] == list(range(1, 501))
    keyed = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or ""), r[2]))
    assert [tuple(x[1:]) for x in seq] == keyed
    run = sorted((r.pos, r.total) for r in with_running_sum(df, order, "w", "pos", "total").collect())
    expected, acc = [], 0
    for i, r in enumerate(keyed, 1):
        acc += r[2]
        expected.append((i, acc))
    assert run == expected


def test_spark_table_loader(spark):
    from warehouse_migrate.plans.validation import spark_table_loader

    spark.sql("CREATE DATABASE IF NOT EXISTS loader_src_db")
    spark.createDataFrame([(1,)], "id long").createOrReplaceTempView("ignored_view")
    spark.sql("CREATE TABLE IF NOT EXISTS loader_src_db.t (id long) USING parquet")
    load = spark_table_loader(spark)
    assert load("loader_src_db", "t") is not None
    assert load("loader_src_db", "absent") is None


def test_fingerprints_tell_apart_null_positions(spark):
    from warehouse_migrate.operators.content import partition_checksum_diff

    schema = "k string, a string, b string, tags array<string>, s struct<x:string,y:string>"
    base = [("p", "x", None, ["a", None], ("1", None))]
    variants = [
        [("p", None, "x", ["a", None], ("1", None))],
        [("p", "x", None, [None, "a"], ("1", None))],
        [("p", "x", None, ["a", ""], ("1", None))],
        [("p", "x", None, ["a", None], (None, "1"))],
        [("p", "x", None, ["a, null"], ("1", None))],
    ]
    src = spark.createDataFrame(base, schema)
    assert partition_checksum_diff(src, spark.createDataFrame(base, schema), ["k"]).count() == 0
    for v in variants:
        got = partition_checksum_diff(src, spark.createDataFrame(v, schema), ["k"]).collect()
        assert [r.status for r in got] == ["content_mismatch"], v
    text_null, null_text = ([("p", "x", None, tags, ("1", None))] for tags in (["null", None], [None, "null"]))
    got = partition_checksum_diff(spark.createDataFrame(text_null, schema), spark.createDataFrame(null_text, schema), ["k"])
    assert got.count() == 1
