"""Exact row counts of warehouse tables, per table and per partition.

Each table is scanned once. A whole-table count reads no columns; a partition count reads the
key columns only and aggregates in two phases, so a partition holding a large share of a table
is combined on the map side and only one row per key and task is shuffled. Tables are combined
with ``unionByName`` so their scans run as one job.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.ordering import with_position
from warehouse_migrate.functions.text import partition_value, spec_from_columns

COUNT_COLUMNS = ["db", "tbl", "part_spec", "row_count"]
COUNT_REPORT_DDL = "db string, tbl string, part_spec string, row_count bigint"


@dataclass
class WarehouseTable:
    """One table of a warehouse: its names, its partition keys in order, and its rows."""

    db: str
    tbl: str
    df: DataFrame
    keys: list[str] = field(default_factory=list)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: list[WarehouseTable]) -> DataFrame:
    """``COUNT(*)`` per table, labelled with its names; an empty table gives 0."""
    frames = [
        t.df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.db).alias("db"),
            F.lit(t.tbl).alias("tbl"),
            F.lit(None).cast("string").alias("part_spec"),
            F.col("row_count").cast("long").alias("row_count"),
        )
        for t in tables
    ]
    return _union(frames)


def key_values(keys: list[str]) -> list[Column]:
    """Key columns as the text a partition folder would hold: null and '' become the default token."""
    return [partition_value(k).alias(k) for k in keys]


def grouped_partition_counts(table: WarehouseTable) -> DataFrame:
    """Rows per key combination of one table, keys as text, before the spec is rendered."""
    return table.df.select(*key_values(table.keys)).groupBy(*table.keys).agg(F.count(F.lit(1)).alias("row_count"))


def partition_row_counts(tables: list[WarehouseTable]) -> DataFrame:
    """``COUNT(*)`` per key combination present in the data; empty combinations give no row."""
    frames = []
    for t in tables:
        grouped = grouped_partition_counts(t)
        frames.append(
            grouped.select(
                F.lit(t.db).alias("db"),
                F.lit(t.tbl).alias("tbl"),
                spec_from_columns(t.keys, [F.col(k) for k in t.keys]).alias("part_spec"),
                F.col("row_count").cast("long"),
            )
        )
    return _union(frames)


def warehouse_counts(tables: list[WarehouseTable]) -> DataFrame:
    """Whole-table counts for tables without keys, partition counts for the others."""
    plain = [t for t in tables if not t.keys]
    keyed = [t for t in tables if t.keys]
    frames = []
    if plain:
        frames.append(table_row_counts(plain))
    if keyed:
        frames.append(partition_row_counts(keyed))
    return _union(frames)


def order_partition_counts(counts: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Number one table's grouped counts 1.. by its typed keys, ascending, nulls first."""
    order = [(F.col(k) if isinstance(k, str) else k).asc_nulls_first() for k in keys]
    return with_position(counts, order, "seq")
