"""The command-line runner writes a job's result as Parquet."""

import os

from warehouse_migrate.__main__ import jobs, main


def test_every_listed_job_takes_spark_and_a_folder():
    listed = jobs()
    assert {"migration_plan", "validate_warehouse"} & set(listed) == {"migration_plan"}
    assert "reconcile_count_reports" in listed and "streaming_partition_counts" in listed


def test_runner_writes_the_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    main(["create_database_ddl", sf001, out, "--pattern", "%src%"])
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "ms_dbs.parquet")).filter(
        "name like '%src%'"
    ).count()
