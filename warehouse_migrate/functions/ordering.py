"""Global 1-based positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned by the sort, each row takes its partition id and its index inside the
partition (``monotonically_increasing_id`` keeps both), the result is checkpointed so the
numbering is fixed, and each partition's offset comes from the row counts of the partitions
before it. Only one row per partition reaches the offset window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_migrate.session import checkpointed


def with_position(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Sort ``df`` by ``order`` and add ``name``, the 1-based position in that order."""
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    tagged = checkpointed(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # One offset row per partition of the sort: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + local + 1).cast("int")
    )
    return out.select(name, *df.columns)


def with_running_sum(df: DataFrame, order: list[Column], value: str, pos: str = "pos", total: str = "running") -> DataFrame:
    """Sort ``df`` and add its 1-based position and the inclusive running sum of ``value``.

    Same scheme as ``with_position``: each range partition sums its own rows, one row per
    partition gives the offsets, and a window per partition finishes the sums.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    tagged = checkpointed(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"),
    )
    local = Window.partitionBy("_pid").orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_pid").select(
        *df.columns,
        (F.col("_off_n") + F.row_number().over(Window.partitionBy("_pid").orderBy("_mono"))).cast("long").alias(pos),
        (F.col("_off_s") + F.sum(value).over(local)).alias(total),
    )
    return out
