"""Jobs around the cutover: what to copy, what to bring up to date, what must move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.operators import copy_list, inventory
from warehouse_migrate.operators.cutover import sync_partitions
from warehouse_migrate.plans.whole_warehouse import partition_of
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import read_catalog
from warehouse_migrate.sources.staged_table import StagedTable

DEFAULT = MigrationSettings()

#: Rows of a migrated warehouse; ``partition`` is the JSON list of their partition values, "null" for tables without keys.
MIGRATED_ROWS = "tbl_id bigint, partition string, row_id bigint, amount decimal(12,2), note string"
MIGRATED_KEYS = ["tbl_id", "partition"]


def side_rows(spark: SparkSession, warehouse_dir: str, side: str) -> DataFrame:
    """All rows of one side of ``warehouse_rows`` as ``MIGRATED_ROWS``."""
    schema = "row_id bigint, side string, tbl_id bigint, key_vals array<string>, amount decimal(12,2), note string"
    rows = spark.read.schema(schema).parquet(f"{warehouse_dir}/warehouse_rows.parquet").where(F.col("side") == side)
    return rows.select("tbl_id", F.coalesce(F.to_json(partition_of("key_vals")), F.lit("null")).alias("partition"), "row_id", "amount", "note")


def cutover_sync(spark: SparkSession, warehouse_dir: str, target: StagedTable, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Make the kept tables of ``target`` equal to the source's; one row per partition that changed.

    Tables outside the migration are neither compared nor changed.
    """
    cat = read_catalog(spark, warehouse_dir)
    kept = inventory.kept_tables(cat, settings).select("tbl_id").distinct()
    kept = bounded_broadcast(kept, settings.broadcast_max_rows, cat.row_count("ms_tbls"))

    def selected(rows: DataFrame) -> DataFrame:
        return rows.join(kept, "tbl_id", "left_semi")

    changes = sync_partitions(selected(side_rows(spark, warehouse_dir, "source")), target, selected)
    return changes.select("tbl_id", F.from_json("partition", "array<string>").alias("key_vals"), "action", "rows_before", "rows_after")


def folder_copy_list(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """The fewest folders whose copies put all data of the kept tables where the target looks for it."""
    cat = read_catalog(spark, snapshot_dir)
    return copy_list.folder_copy_list(cat, inventory.kept_tables(cat, settings), settings)
