"""Partitions in shared folders, against the list of all pairs."""

import pytest

from warehouse_migrate.operators.catalog_checks import partitions_in_shared_folders, shared_partition_locations
from warehouse_migrate.sources.catalog import read_catalog


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_same_partitions_as_in_the_pairs(spark, request, folder):
    catalog = read_catalog(spark, request.getfixturevalue(folder))
    pairs = shared_partition_locations(catalog).select("part_id", "other_part_id").collect()
    assert pairs
    assert sorted(r.part_id for r in partitions_in_shared_folders(catalog).collect()) == sorted({x for pair in pairs for x in pair})
