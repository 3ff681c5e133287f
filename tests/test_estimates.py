"""Estimates against exact answers: sampled partition sizes, distinct counts, percentiles."""

import os

from pyspark.sql import functions as F

from warehouse_migrate.operators.profiling import partition_sizes
from warehouse_migrate.plans import catalog_jobs, warehouse_jobs
from warehouse_migrate.sources.warehouse import TRANSFERS_KEYS


def test_sampled_partition_sizes(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    exact = {(r.ds, r.region): r.row_count for r in partition_sizes(warehouse_jobs.transfers(spark, sf), TRANSFERS_KEYS).collect()}
    est = {(r.ds, r.region): r.est_rows for r in warehouse_jobs.approx_partition_row_counts(spark, sf).collect()}
    assert set(est) <= set(exact)
    for key, n in exact.items():
        if n >= 10_000:
            assert key in est and abs(est[key] - n) <= 0.1 * n
        elif key in est:
            assert abs(est[key] - n) <= 1000


def test_distinct_accounts_per_day(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    df = warehouse_jobs.transfers(spark, sf).filter(F.col("ds").isNotNull())
    exact = {r.ds: r.n for r in df.groupBy("ds").agg(F.countDistinct("account_id").alias("n")).collect()}
    est = {r.ds: r.est_accounts for r in warehouse_jobs.approx_distinct_accounts_per_day(spark, sf).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_distinct_partition_values(spark, sf001):
    rows = catalog_jobs.partition_inventory(spark, sf001)
    exact = {(r.tbl, r.key): r.n for r in rows.groupBy("tbl", "key").agg(F.countDistinct("value").alias("n")).collect()}
    est = {(r.tbl, r.key): r.est_distinct for r in catalog_jobs.approx_distinct_partition_values(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())
