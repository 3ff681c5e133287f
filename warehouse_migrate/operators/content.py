"""Row-content comparisons beyond counts: exact row differences, checksums and repeats.

All of them group on whole rows. Grouping is null-safe and works on lists and structs, and its
partial aggregation collapses a large group of identical copies on the map side, so a group
holding a third of a table still shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import partition_value


def row_level_diff(
    source: DataFrame, target: DataFrame, changed_partitions_of: list[str] | None = None, max_rows: int = 1_000_000
) -> DataFrame:
    """Distinct rows with more copies on one side: ``side`` and the surplus ``n``.

    Both sides are tagged and unioned, then grouped on every column once: one shuffle, no join.

    With ``changed_partitions_of`` (the partition keys), only partitions whose fingerprints
    differ (see ``partition_checksum_diff``) are compared row by row, so a migration where
    few partitions changed shuffles only those. This trades exactness for the 2^-128 chance
    that a changed partition keeps its fingerprint; without it the comparison is exact.
    """
    if changed_partitions_of:
        keys = changed_partitions_of
        changed = partition_checksum_diff(source, target, keys).select(*[F.col(k).alias(f"_c_{k}") for k in keys])
        changed = bounded_broadcast(changed, max_rows)

        def only_changed(df: DataFrame) -> DataFrame:
            tagged = df.select("*", *[partition_value(k).alias(f"_c_{k}") for k in keys])
            return tagged.join(changed, [f"_c_{k}" for k in keys], "left_semi").select(*df.columns)

        source, target = only_changed(source), only_changed(target)
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    diff = counts.filter(F.col("_s") != F.col("_t"))
    return diff.select(
        F.when(F.col("_s") > F.col("_t"), F.lit("source_only")).otherwise(F.lit("target_only")).alias("side"),
        *cols,
        F.abs(F.col("_s") - F.col("_t")).cast("long").alias("n"),
    )


def _hash_inputs(c: Column, dtype: DataType) -> list[Column]:
    """Expressions whose hash tells apart values that Spark's hash would confuse.

    Spark's hash skips nulls, so ``(null, 'a')`` and ``('a', null)`` would collide. A null
    flag per value and per struct field keeps those positions; a list or map also adds its
    JSON text, where nulls stay in place and differ from the text "null".
    All of it is built-in, code-generated expressions (no per-element lambdas).
    """
    flag = c.isNull()
    if isinstance(dtype, StructType):
        out = [flag]
        for f in dtype.fields:
            out.extend(_hash_inputs(c[f.name], f.dataType))
        return out
    if isinstance(dtype, (ArrayType, MapType)):
        return [flag, F.size(c), c, F.to_json(c, {"ignoreNullFields": "false"})]
    return [flag, c]


def row_fingerprint(df: DataFrame, seed: int) -> Column:
    inputs: list[Column] = []
    for f in df.schema.fields:
        inputs.extend(_hash_inputs(F.col(f.name), f.dataType))
    return F.xxhash64(F.lit(seed), *inputs)


# Bit ranges a 64-bit hash is cut into before summing, so each sum stays a plain long:
# terms below 2^22 overflow only past 2^41 rows in one partition.
HASH_CHUNKS = ((43, 21), (22, 21), (0, 22))


def _chunk_sums(h: Column, name: str) -> list[Column]:
    return [
        F.sum(F.shiftrightunsigned(h, shift).bitwiseAND(F.lit((1 << bits) - 1))).alias(f"{name}_{shift}")
        for shift, bits in HASH_CHUNKS
    ]


FINGERPRINT_COLUMNS = [f"{name}_{shift}" for name in ("_h1", "_h2") for shift, _ in HASH_CHUNKS]


def partition_fingerprints(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per partition: row count and order-independent sums of two independent 64-bit row
    hashes, each summed in three bit ranges (exact long sums, no decimal arithmetic)."""
    hashed = df.select(
        *[partition_value(k).alias(k) for k in keys],
        row_fingerprint(df, 17).alias("_h1"),
        row_fingerprint(df, 1_000_003).alias("_h2"),
    )
    return hashed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), *_chunk_sums(F.col("_h1"), "_h1"), *_chunk_sums(F.col("_h2"), "_h2")
    )


def partition_checksum_diff(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Partitions whose multisets of rows differ, even where counts agree.

    Each side is reduced to one fingerprint per partition in a single scan (two 64-bit hash
    sums and a count), so only one small row per partition and task is shuffled. Two
    different partitions agree on both sums with probability about 2^-128.
    """
    s = partition_fingerprints(source, keys).select(
        *keys, F.col("row_count").alias("source_count"), *[F.col(c).alias(f"s{c}") for c in FINGERPRINT_COLUMNS]
    )
    t = partition_fingerprints(target, keys).select(
        *keys, F.col("row_count").alias("target_count"), *[F.col(c).alias(f"t{c}") for c in FINGERPRINT_COLUMNS]
    )
    joined = s.join(t, keys, "full_outer")
    differs = F.col("source_count") != F.col("target_count")
    for c in FINGERPRINT_COLUMNS:
        differs = differs | (F.col(f"s{c}") != F.col(f"t{c}"))
    status = (
        F.when(F.col("target_count").isNull(), F.lit("missing_in_target"))
        .when(F.col("source_count").isNull(), F.lit("missing_in_source"))
        .when(differs, F.lit("content_mismatch"))
    )
    return joined.select(
        *keys, F.col("source_count").cast("long"), F.col("target_count").cast("long"), status.alias("status")
    ).filter(F.col("status").isNotNull())


def exact_partition_diff(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """The exact form of ``partition_checksum_diff``: compares whole rows instead of hashes.

    Costs one shuffle of the distinct rows; use it to confirm a checksum finding.
    """
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    per_part = per_row.select(
        *[partition_value(k).alias(k) for k in keys], "_s", "_t"
    ).groupBy(*keys).agg(
        F.sum("_s").alias("source_count"),
        F.sum("_t").alias("target_count"),
        F.max((F.col("_s") != F.col("_t")).cast("int")).alias("_differs"),
    )
    status = (
        F.when(F.col("target_count") == 0, F.lit("missing_in_target"))
        .when(F.col("source_count") == 0, F.lit("missing_in_source"))
        .when(F.col("_differs") == 1, F.lit("content_mismatch"))
    )
    return per_part.select(
        *keys,
        F.when(F.col("source_count") > 0, F.col("source_count")).cast("long").alias("source_count"),
        F.when(F.col("target_count") > 0, F.col("target_count")).cast("long").alias("target_count"),
        status.alias("status"),
    ).filter(F.col("status").isNotNull())


def duplicate_rows_per_partition(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per partition with repeats: distinct rows having copies, and the surplus copies."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return copies.select(*[partition_value(k).alias(k) for k in keys], "_n").groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("repeated_rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("extra_copies"),
    )
