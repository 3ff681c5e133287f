"""Results do not depend on the order rows are stored in: a snapshot whose rows are shuffled
gives the same answers."""

import os

import pytest
from pyspark.sql import functions as F

from warehouse_migrate.plans import catalog_jobs, migration, report_jobs

SHUFFLED = [
    "ms_dbs", "ms_tbls", "ms_sds", "ms_serdes", "ms_columns", "ms_table_params", "ms_partition_keys",
    "ms_partitions", "ms_partition_key_vals", "ms_serde_params",
    "ms_bucketing_cols", "ms_sort_cols", "ddl_dump", "count_lines",
]


@pytest.fixture(scope="module")
def shuffled(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shuffled"))
    for name in SHUFFLED:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        df.orderBy(F.rand(seed=13)).repartition(5).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize(
    "job",
    [
        catalog_jobs.partition_specs,
        catalog_jobs.add_partition_ddl,
        catalog_jobs.partition_key_lists,
        catalog_jobs.assemble_ddl_statements,
        catalog_jobs.count_batches,
        report_jobs.parse_count_reports,
        report_jobs.reconcile_count_reports,
        migration.order_statements,
        migration.create_table_ddl,
    ],
    ids=lambda j: j.__name__,
)
def test_same_answer_from_shuffled_rows(spark, sf001, shuffled, job):
    assert rows(job(spark, shuffled)) == rows(job(spark, sf001))
