"""The metastore as DataFrames.

A snapshot holds one Parquet file per metastore relation (``ms_dbs.parquet`` and so on, with
lower-case column names). Each relation is read with its declared schema, never inferred, so
ids stay 64-bit and strings stay strings. ``read_metastore_jdbc`` reads the same relations
straight from the live metastore database, split on their ids for parallel reads.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schema of each metastore relation, as read from a snapshot.
RELATION_SCHEMAS: dict[str, str] = {
    "ms_dbs": "db_id bigint, name string, db_desc string, db_location_uri string, owner_name string",
    "ms_tbls": (
        "tbl_id bigint, db_id bigint, sd_id bigint, tbl_name string, tbl_type string, owner string, "
        "create_time int, view_original_text string, view_expanded_text string"
    ),
    "ms_sds": (
        "sd_id bigint, cd_id bigint, serde_id bigint, location string, input_format string, "
        "output_format string, is_compressed boolean, num_buckets int"
    ),
    "ms_serdes": "serde_id bigint, name string, slib string",
    "ms_columns": "cd_id bigint, integer_idx int, column_name string, type_name string, comment string",
    "ms_table_params": "tbl_id bigint, param_key string, param_value string",
    "ms_partition_keys": (
        "tbl_id bigint, integer_idx int, pkey_name string, pkey_type string, pkey_comment string"
    ),
    "ms_partitions": "part_id bigint, tbl_id bigint, sd_id bigint, part_name string, create_time int",
    "ms_partition_key_vals": "part_id bigint, integer_idx int, part_key_val string",
    "ms_bucketing_cols": "sd_id bigint, integer_idx int, bucket_col_name string",
    "ms_sort_cols": "sd_id bigint, integer_idx int, column_name string, order int",
    "ms_serde_params": "serde_id bigint, param_key string, param_value string",
}

# Metastore table and id column behind each relation, for reads from the live database.
JDBC_SOURCES: dict[str, tuple[str, str]] = {
    "ms_dbs": ("DBS", "DB_ID"),
    "ms_tbls": ("TBLS", "TBL_ID"),
    "ms_sds": ("SDS", "SD_ID"),
    "ms_serdes": ("SERDES", "SERDE_ID"),
    "ms_columns": ("COLUMNS_V2", "CD_ID"),
    "ms_table_params": ("TABLE_PARAMS", "TBL_ID"),
    "ms_partition_keys": ("PARTITION_KEYS", "TBL_ID"),
    "ms_partitions": ("PARTITIONS", "PART_ID"),
    "ms_partition_key_vals": ("PARTITION_KEY_VALS", "PART_ID"),
    "ms_bucketing_cols": ("BUCKETING_COLS", "SD_ID"),
    "ms_sort_cols": ("SORT_COLS", "SD_ID"),
    "ms_serde_params": ("SERDE_PARAMS", "SERDE_ID"),
}


def relation_schema(name: str) -> StructType:
    return StructType.fromDDL(RELATION_SCHEMAS[name])


def read_relation(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read one relation of a snapshot with its declared schema."""
    path = os.path.join(snapshot_dir, f"{name}.parquet")
    return spark.read.schema(relation_schema(name)).parquet(path)


# Row counts of snapshot relations, by (snapshot folder, relation).
_SNAPSHOT_ROW_COUNTS: dict[tuple[str, str], int] = {}


@dataclass
class Catalog:
    """Lazily read metastore relations; attribute access returns a DataFrame."""

    spark: SparkSession
    snapshot_dir: str
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RELATION_SCHEMAS:
            return self.relation(name)
        raise AttributeError(name)

    def relation(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_relation(self.spark, self.snapshot_dir, name)
        return self._frames[name]

    def row_count(self, name: str) -> int:
        """Rows of one relation; an upper bound for its filtered projections when deciding
        what may be broadcast. Snapshots are written once and never changed, so each
        relation of a snapshot is counted once per process."""
        key = (self.snapshot_dir, name)
        if key not in _SNAPSHOT_ROW_COUNTS:
            _SNAPSHOT_ROW_COUNTS[key] = self.relation(name).count()
        return _SNAPSHOT_ROW_COUNTS[key]


def read_catalog(spark: SparkSession, snapshot_dir: str) -> Catalog:
    return Catalog(spark, snapshot_dir)


def write_snapshot(catalog: Catalog, target_dir: str, names: list[str] | None = None) -> Catalog:
    """Keep a consistent copy of the relations for later jobs and return it as a catalog."""
    for name in names or list(RELATION_SCHEMAS):
        catalog.relation(name).write.mode("errorifexists").parquet(os.path.join(target_dir, f"{name}.parquet"))
    return Catalog(catalog.spark, target_dir)


# Id column each relation is split on when it is extracted.
SPLIT_COLUMNS: dict[str, str] = {name: id_col.lower() for name, (_, id_col) in JDBC_SOURCES.items()}


def extract_relations(
    reader: Callable[[str], DataFrame], target_dir: str, names: list[str] | None = None, splits: int = 64
) -> DataFrame:
    """Copy metastore relations into a snapshot folder, each range-split on its id column.

    ``reader(name)`` returns one relation (``read_metastore_jdbc`` for the live database, or
    a snapshot reader). Each relation is written once, ``splits`` files cut on id ranges, so
    later jobs read and join it in parallel. Returns a manifest with the rows and id range of
    every written relation, read back from the snapshot.
    """
    names = names or list(RELATION_SCHEMAS)
    spark: SparkSession | None = None
    manifests = []
    for name in names:
        df = reader(name)
        spark = df.sparkSession
        id_col = SPLIT_COLUMNS[name]
        path = os.path.join(target_dir, f"{name}.parquet")
        df.repartitionByRange(splits, id_col).write.mode("errorifexists").parquet(path)
        written = read_relation(spark, target_dir, name)
        manifests.append(
            written.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min(id_col).alias("min_id"),
                F.max(id_col).alias("max_id"),
                F.count_distinct(F.col("_metadata.file_path")).alias("files"),
            ).select(F.lit(name).alias("relation"), "row_count", "min_id", "max_id", "files")
        )
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


def read_metastore_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    name: str,
    num_partitions: int = 64,
) -> DataFrame:
    """Read one relation from the live metastore database, split into id ranges.

    The id bounds come from one ``MIN``/``MAX`` query; each of ``num_partitions`` tasks then
    reads one range. Columns are renamed to the lower-case snapshot names and cast to the
    declared schema.
    """
    table, id_col = JDBC_SOURCES[name]
    schema = relation_schema(name)
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({id_col}) lo, MAX({id_col}) hi FROM {table}) b", properties=properties)
        .collect()[0]
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column=id_col,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=num_partitions,
            properties=properties,
        )
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        [
            (F.col(by_lower[f.name]) if f.name in by_lower else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
