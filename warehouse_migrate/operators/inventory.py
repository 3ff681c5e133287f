"""Catalog inventories: selected databases, their tables, partitions, keys and specs.

Sizes, for a warehouse at scale: databases and tables are catalog-sized (thousands to
millions of rows); partitions, their key values and storage descriptors are the large
relations, and one table may own a large share of all partitions. Joins therefore put the
table-sized side behind a size-checked broadcast, so the partition relations are never
shuffled on ``tbl_id``; they are shuffled once on ``sd_id`` and once on ``part_id``, keys with
no skew. The spec aggregation groups on ``part_id`` and reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import like, spec_from_pairs
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog

INDEX_TABLE = "INDEX_TABLE"
VIEW_TYPES = ("VIRTUAL_VIEW", "MATERIALIZED_VIEW")
TABLE_TYPES = ("MANAGED_TABLE", "EXTERNAL_TABLE")


def filter_databases(dbs: DataFrame, pattern: str, case_sensitive: bool = True) -> DataFrame:
    """Databases whose name matches a LIKE pattern; a null name never matches."""
    return dbs.filter(like("name", pattern, case_sensitive)).select("db_id", "name")


def table_inventory(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """Every table, view and index of the selected databases, with database name and type."""
    dbs = filter_databases(catalog.ms_dbs, settings.pattern, settings.case_sensitive)
    tbls = catalog.ms_tbls.select("tbl_id", "db_id", "sd_id", "tbl_name", "tbl_type")
    dbs = bounded_broadcast(dbs, settings.broadcast_max_rows, catalog.row_count("ms_dbs"))
    return tbls.join(dbs, "db_id").select(
        "tbl_id",
        F.col("name").alias("db"),
        F.col("tbl_name").alias("tbl"),
        "tbl_type",
        "sd_id",
    )


def exclude_index_tables(tables: DataFrame) -> DataFrame:
    """Drop index tables and tables of unknown (null) type; views stay."""
    return tables.filter(F.col("tbl_type").isNotNull() & (F.col("tbl_type") != INDEX_TABLE))


def kept_tables(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    return exclude_index_tables(table_inventory(catalog, settings))


def partitioned_table_ids(catalog: Catalog) -> DataFrame:
    """Distinct ids of tables with at least one registered partition (partial aggregation)."""
    return catalog.ms_partitions.select("tbl_id").distinct()


def partitioned_tables(tables: DataFrame, catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """One row per (table, key) of tables that have at least one registered partition."""
    keys = catalog.ms_partition_keys.select(
        "tbl_id", F.col("integer_idx").alias("idx"), F.col("pkey_name").alias("key")
    )
    with_parts = tables.join(partitioned_table_ids(catalog), "tbl_id", "left_semi")
    return with_parts.join(keys, "tbl_id").select("tbl_id", "db", "tbl", "tbl_type", "idx", "key")


def partitionless_tables(tables: DataFrame, catalog: Catalog) -> DataFrame:
    """Tables with no registered partition: views and keyed but empty tables included."""
    return tables.join(partitioned_table_ids(catalog), "tbl_id", "left_anti")


def partition_inventory(
    tables: DataFrame,
    catalog: Catalog,
    settings: MigrationSettings,
    partitions: DataFrame | None = None,
    partitions_bound: int | None = None,
) -> DataFrame:
    """One row per (partition, key ordinal) with key name, value and the partition's location.

    Inner joins throughout: a partition without a storage descriptor, a key without a value
    and a value without a key give no row. ``partitions`` restricts the partitions considered
    (default: all of them); with ``partitions_bound``, a proven row bound of ``partitions``
    (a micro-batch of new partitions, say), they are broadcast into the joins with the storage
    descriptors and key values when small enough, so those large relations are scanned but
    not shuffled.
    """
    table_keys = tables.join(
        catalog.ms_partition_keys.select(
            "tbl_id", F.col("integer_idx").alias("idx"), F.col("pkey_name").alias("key")
        ),
        "tbl_id",
    ).select("tbl_id", "db", "tbl", "tbl_type", "idx", "key")
    table_ids = bounded_broadcast(tables.select("tbl_id"), settings.broadcast_max_rows, catalog.row_count("ms_tbls"))
    source = catalog.ms_partitions if partitions is None else partitions
    parts = source.select("part_id", "tbl_id", "sd_id").join(table_ids, "tbl_id", "left_semi")
    if partitions_bound is not None:
        parts = bounded_broadcast(parts, settings.broadcast_max_rows, partitions_bound)
    located = parts.join(catalog.ms_sds.select("sd_id", "location"), "sd_id")
    if partitions_bound is not None:
        located = bounded_broadcast(located, settings.broadcast_max_rows, partitions_bound)
    vals = catalog.ms_partition_key_vals.select(
        "part_id", F.col("integer_idx").alias("idx"), F.col("part_key_val").alias("value")
    )
    with_vals = located.join(vals, "part_id")
    table_keys = bounded_broadcast(table_keys, settings.broadcast_max_rows, catalog.row_count("ms_partition_keys"))
    return with_vals.join(table_keys, ["tbl_id", "idx"]).select(
        "part_id", "tbl_id", "db", "tbl", "tbl_type", "idx", "key", "value", "location"
    )


def partition_specs(part_values: DataFrame) -> DataFrame:
    """One row per partition: its (idx, key, value) pairs in ordinal order and the rendered spec."""
    # Grouped on part_id alone (the other columns depend on it), so the shuffle that the
    # key-value join already did on part_id is reused.
    grouped = part_values.groupBy("part_id").agg(
        *[F.first(c).alias(c) for c in ("tbl_id", "db", "tbl", "tbl_type", "location")],
        F.array_sort(F.collect_list(F.struct("idx", "key", "value"))).alias("pairs"),
    )
    return grouped.withColumn("part_spec", spec_from_pairs("pairs"))


def partition_key_lists(part_keys: DataFrame) -> DataFrame:
    """One row per partitioned table: key names in ordinal order, and joined by ','."""
    grouped = part_keys.groupBy("tbl_id", "db", "tbl", "tbl_type").agg(
        F.array_sort(F.collect_list(F.struct("idx", "key"))).alias("_pairs")
    )
    keys = F.transform("_pairs", lambda p: p["key"])
    return grouped.select(
        "tbl_id", "db", "tbl", "tbl_type", keys.alias("keys"), F.array_join(keys, ",").alias("key_list")
    )
