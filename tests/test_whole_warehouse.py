"""Counts over all tables of a warehouse against their expected-result SQL."""

import os

import pytest
from compare import assert_same

from warehouse_migrate.plans import expected_sql, whole_warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["validate_warehouse", "batched_partition_counts"])
def test_matches_expected_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_same(getattr(whole_warehouse, name)(spark, path), path, expected_sql(name))
