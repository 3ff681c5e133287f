"""Next-fit count batches against the expected-result SQL and a brute-force sequential packer."""

import random

import pytest
from compare import assert_same

from warehouse_migrate.operators.batching import next_fit_batches
from warehouse_migrate.plans import catalog_jobs, expected_sql


def sequential(weights, limit):
    out, batch, total = [], 1, 0
    for w in weights:
        if total > 0 and total + w > limit:
            batch, total = batch + 1, 0
        total += w
        out.append(batch)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_count_batches_matches_expected_sql(spark, data_root, sf):
    import os

    folder = os.path.join(data_root, sf)
    assert_same(catalog_jobs.count_batches(spark, folder), folder, expected_sql("count_batches"))


@pytest.mark.parametrize("seed,limit", [(1, 50), (2, 7), (3, 1000), (4, 1)])
def test_next_fit_matches_sequential_packing(spark, seed, limit):
    rng = random.Random(seed)
    weights = [rng.choice([1, 1, 2, 3, 5, 8, 40, 60]) for _ in range(300)]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "k long, weight long").repartition(5)
    got = {r.k: r.batch for r in next_fit_batches(df, ["k"], "weight", limit).collect()}
    assert [got[i] for i in range(len(weights))] == sequential(weights, limit)


def test_next_fit_on_empty_and_single(spark):
    empty = spark.createDataFrame([], "k long, weight long")
    assert next_fit_batches(empty, ["k"], "weight", 10).count() == 0
    one = spark.createDataFrame([(1, 99)], "k long, weight long")
    assert [r.batch for r in next_fit_batches(one, ["k"], "weight", 10).collect()] == [1]
