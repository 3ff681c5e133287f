"""Profiles of a number column per partition, stored small and merged later.

A profile holds the row count, the exact extremes and a quantile sketch. Profiles of partitions
merge into that of their table, so the rows are read once per side, and a side can be compared
with one that was profiled elsewhere or earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches of this size miss a rank by well under 1 % of the values; up to about as many values are kept exactly.
SKETCH_SIZE = 1000
#: Amounts have two decimals; sketches hold them in hundredths.
UNIT = 100


def partition_profiles(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, n, least, most, sketch``, combined before the shuffle; a sketch is null without values."""
    units = (F.col(value) * UNIT).cast("bigint")
    sketch = F.when(F.count(value) > 0, F.kll_sketch_agg_bigint(units, SKETCH_SIZE))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("least"), F.max(value).alias("most"), sketch.alias("sketch"))


def merged_profiles(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """Profiles of larger groups from those of their parts."""
    sketch = F.when(F.count("sketch") > 0, F.kll_merge_agg_bigint("sketch", SKETCH_SIZE))
    return profiles.groupBy(*keys).agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"), sketch.alias("sketch"))


def median(sketch: Column) -> Column:
    """One of the values near the middle, null for a null sketch."""
    return (F.when(sketch.isNotNull(), F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.5))) / UNIT).cast("decimal(12,2)")


def compared_profiles(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with rows, extremes and median of both sides, told apart by ``side``."""
    measures = {"rows": F.col("n"), "min": F.col("least"), "max": F.col("most"), "median": median(F.col("sketch"))}
    flat = profiles.select(*keys, "side", *[c.alias(name) for name, c in measures.items()])
    found = flat.groupBy(*keys).agg(*[F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{name}") for name in measures for side in ("source", "target")])
    return found.fillna(0, ["source_rows", "target_rows"])
