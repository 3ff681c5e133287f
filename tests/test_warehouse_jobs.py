"""Warehouse data jobs against their expected-result SQL, on sf0.01 and on the odd copy."""

import pytest
from compare import assert_same

from warehouse_migrate.plans import expected_sql, warehouse_jobs
from warehouse_migrate.sources.warehouse import TargetExistsError

NAMES = [
    "table_row_counts",
    "partition_row_counts",
    "order_partition_counts",
    "largest_partitions",
    "duplicate_rows_per_partition",
    "late_rows_per_partition",
    "empty_registered_partitions",
    "unregistered_partitions",
    "copy_table_data",
    "copy_and_verify",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, sf001, name):
    assert_same(getattr(warehouse_jobs, name)(spark, sf001), sf001, expected_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(warehouse_jobs, name)(spark, odd), odd, expected_sql(name))


def test_copy_to_a_chosen_target_is_refused_or_resumed(spark, sf0001, scratch_dir):
    source = warehouse_jobs.transfers(spark, sf0001).count()
    assert warehouse_jobs.copy_table_data(spark, sf0001, target_root=scratch_dir).count() == source
    with pytest.raises(TargetExistsError):
        warehouse_jobs.copy_table_data(spark, sf0001, target_root=scratch_dir)
    assert warehouse_jobs.copy_and_verify(spark, sf0001, target_root=scratch_dir, resume=True).count() == 0
    assert warehouse_jobs.copy_table_data(spark, sf0001, target_root=scratch_dir, resume=True).count() == source
