"""Plan checks: built-in expressions only, no Cartesian products, pruned scans, and one
scan per table per side when counting."""

import pytest

from warehouse_migrate.operators import counts
from warehouse_migrate.operators.counts import WarehouseTable
from warehouse_migrate.plans import catalog_jobs, migration, report_jobs, warehouse_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

JOBS = [
    catalog_jobs.partition_specs,
    catalog_jobs.add_partition_ddl,
    catalog_jobs.shared_partition_locations,
    catalog_jobs.metastore_integrity_check,
    catalog_jobs.custom_partition_locations,
    catalog_jobs.rename_conflicts,
    catalog_jobs.assemble_ddl_statements,
    migration.create_table_ddl,
    migration.validation_plan,
    report_jobs.parse_count_reports,
    report_jobs.reconcile_count_reports,
    warehouse_jobs.partition_row_counts,
    warehouse_jobs.duplicate_rows_per_partition,
    warehouse_jobs.late_rows_per_partition,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_products_or_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, node


def test_partition_counts_read_only_key_columns(spark, sf001):
    text = plan_text(warehouse_jobs.partition_row_counts(spark, sf001))
    assert "ReadSchema: struct<ds:string,region:string>" in text
    assert "partial_count" in text


def test_one_scan_per_table_per_side(spark, sf001):
    source = warehouse_jobs.transfers_table(spark, sf001)
    target = WarehouseTable("ledger_dst_db", "transfers", source.df.filter("region <> 'emea'"), ["ds", "region"])
    text = plan_text(counts.warehouse_counts([source, target]))
    assert text.count("FileScan parquet") == 2


def test_filters_reach_the_catalog_scan(spark, sf001):
    text = plan_text(catalog_jobs.filter_databases(spark, sf001))
    assert "PushedFilters: [IsNotNull(name), StringContains(name,src)]" in text
