"""Profiles of a partitioned table that size and steer a migration.

Every profile is a two-phase aggregation on partition keys (partial on the map side), so a
partition holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warehouse_migrate.functions.text import partition_value

# Sampling rate of the quick partition-size estimate. At this rate a partition of 10,000 rows
# is estimated within 10% with probability above 0.999, and the standard error of any
# estimate is 3 * sqrt(rows).
SAMPLE_FRACTION = 0.1


def partition_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*[partition_value(k).alias(k) for k in keys]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def largest_partitions(df: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The ``n`` partitions with most rows, ties by key ascending; ``rank`` from 1.

    The top ``n`` is a distributed take-ordered (each task keeps its best ``n``); only those
    rows are numbered.
    """
    sizes = partition_sizes(df, keys)
    order = [F.col("row_count").desc()] + [F.col(k).asc() for k in keys]
    top = sizes.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, F.col("row_count").cast("long"))


def valid_date(c: str) -> F.Column:
    """The date of a 'yyyy-MM-dd' string, null when the text is not such a valid date."""
    text = F.col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def late_rows_per_partition(df: DataFrame, ds: str, event_ts: str, other_keys: list[str]) -> DataFrame:
    """Rows whose event date is before their partition date, per partition, with the largest lag."""
    ds_date = valid_date(ds)
    event_date = F.to_date(F.col(event_ts))
    late = df.select(
        F.col(ds),
        *[partition_value(k).alias(k) for k in other_keys],
        F.datediff(ds_date, event_date).alias("_lag"),
    ).filter(F.col("_lag") > 0)
    return late.groupBy(ds, *other_keys).agg(
        F.count(F.lit(1)).cast("long").alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def approx_partition_row_counts(df: DataFrame, keys: list[str], fraction: float = SAMPLE_FRACTION, seed: int = 7) -> DataFrame:
    """Estimated rows per partition from a Bernoulli sample: sampled rows divided by the rate."""
    sample = df.select(*[partition_value(k).alias(k) for k in keys]).sample(fraction=fraction, seed=seed)
    return sample.groupBy(*keys).agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("est_rows"))


def approx_distinct_per_group(df: DataFrame, group: list[str], value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per group (relative sd ``rsd``)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))
