"""Differing rows from two summaries."""

import os

import numpy as np
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from warehouse_migrate.operators import row_sketch
from warehouse_migrate.plans import expected_sql, whole_warehouse


def test_hash_equals_the_column_function(spark):
    values = np.array([[0, -1, 2**63 - 1, -(2**63), 7], [5, 6, -7, 8, 0]])
    rows = spark.createDataFrame([(i, *map(int, v)) for i, v in enumerate(values.T)], "i int, a bigint, b bigint").orderBy("i")
    want = [r[0] for r in rows.select(F.xxhash64(F.lit(9).cast("bigint"), "a", "b")).collect()]
    assert row_sketch.hashed(values, 9).tolist() == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_whole_rows(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(whole_warehouse.sketch_row_diff(spark, path), path, expected_sql("sketch_row_diff"))


def test_reports_a_summary_that_is_too_small(spark):
    source = spark.range(20_000).select(F.lit(1).cast("bigint").alias("t"), "id", F.lit("x").alias("note"))
    target = source.where("id % 5 <> 0").withColumn("note", F.when(F.col("id") % 1000 == 1, "y").otherwise("x"))
    sides = [row_sketch.items(side, "t", "id") for side in (source, target)]

    def differences(parts):
        summaries = [row_sketch.summary(side, parts) for side in sides]
        assert max(s.count() for s in summaries) <= 3 * row_sketch.CELLS * parts
        return row_sketch.differing_rows(row_sketch.differing_items(*summaries))

    with pytest.raises(row_sketch.SummaryTooSmall):
        differences(1)
    assert {r.status: r["count"] for r in differences(4).groupBy("status").count().collect()} == {"missing_in_target": 4000, "changed": 20}
    assert row_sketch.differing_rows(row_sketch.differing_items(*[row_sketch.summary(sides[0], 1)] * 2)).count() == 0


def test_items_of_a_part_lie_in_one_partition(spark):
    rows = spark.range(20_000).select(F.lit(1).cast("bigint").alias("t"), "id", F.lit("x").alias("note"))
    parts = row_sketch.items(rows, "t", "id").select(row_sketch.part_of(row_sketch.GROUPS).alias("part"), F.spark_partition_id().alias("at"))
    assert parts.distinct().groupBy("part").count().where("count > 1").count() == 0
