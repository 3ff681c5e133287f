"""Count lines and reports at their limits; all lines are made up."""

import os

from warehouse_migrate.operators import reconcile
from warehouse_migrate.operators.counts import WarehouseTable
from warehouse_migrate.plans.report_jobs import write_side_reports
from warehouse_migrate.plans.validation import validate_warehouse
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.reports import read_side_report


def test_every_count_that_fits_a_long_is_read(spark):
    values = ["1000000000000000000", "9223372036854775807", "0000000000000000000000005", "9223372036854775808", "-1", "1.5", ""]
    lines = [(1, "source", "count_non_part.txt", i, f"a_src_db\tt{i}\t{v}") for i, v in enumerate(values)]
    lines = spark.createDataFrame(lines, "report_id long, side string, file_name string, line_no int, line string")
    keys = spark.createDataFrame([], "db string, tbl string, keys array<string>")
    split = reconcile.split_count_lines(lines, keys, MigrationSettings(), 1)
    counts = {r.tbl: r.row_count for r in reconcile.counts_from_split(split).collect()}
    assert counts == {"t0": 10**18, "t1": 2**63 - 1, "t2": 5}


def test_a_side_without_counts_reads_as_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reports")
    write_side_reports(spark.createDataFrame([("source", "d", "t", None, 3)], "side string, db string, tbl string, part_spec string, row_count long"), path)
    assert [r.row_count for r in read_side_report(spark, path, "source").collect()] == [3]
    assert read_side_report(spark, path, "target").count() == 0


def test_an_empty_target_is_reported(spark, scratch_dir):
    rows = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "k string, v int")
    source, target = (WarehouseTable(f"a_{side}_db", "t", df, ["k"]) for side, df in (("src", rows), ("dst", rows.where("false"))))
    found = validate_warehouse([source], [target], MigrationSettings(), os.path.join(scratch_dir, "reports")).collect()
    assert found and {r.status for r in found} == {"missing_in_target"}
