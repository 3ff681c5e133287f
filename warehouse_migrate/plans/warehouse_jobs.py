"""Jobs that read warehouse data: counts, copies, content checks and profiles.

The warehouse at hand is a folder of tables, one Parquet file each. Its largest table is the
ledger transfers table (``transfers_raw``), partitioned by ``ds`` and ``region``; the other
tables stand for the sales, logs and corpus databases of the source warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.operators import content, counts, profiling
from warehouse_migrate.operators.counts import WarehouseTable
from warehouse_migrate.session import run_folder
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import replace_literal
from warehouse_migrate.sources.catalog import read_catalog
from warehouse_migrate.plans.validation import validate_warehouse
from warehouse_migrate.sources.warehouse import (
    TRANSFERS_KEYS,
    TRANSFERS_SCHEMA,
    copy_table,
    read_copy,
    read_table,
)

DEFAULT = MigrationSettings()
TRANSFERS_DB = "ledger_src_db"
TRANSFERS_TBL = "transfers"


def transfers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows of ``ledger_src_db.transfers`` read with their declared schema."""
    return read_table(spark, warehouse_dir, "transfers_raw", TRANSFERS_SCHEMA)


def transfers_table(spark: SparkSession, warehouse_dir: str, db: str = TRANSFERS_DB) -> WarehouseTable:
    return WarehouseTable(db, TRANSFERS_TBL, transfers(spark, warehouse_dir), list(TRANSFERS_KEYS))


def table_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Exact whole-table counts of the partitionless warehouse tables."""
    def t(db: str, tbl: str, name: str) -> WarehouseTable:
        return WarehouseTable(db, tbl, read_table(spark, warehouse_dir, name))

    return counts.table_row_counts(
        [
            t("sales_src_db", "customer", "customer"),
            t("sales_src_db", "supplier", "supplier"),
            t("sales_src_db", "nation", "nation"),
            t("other", "region", "region"),
            t("corpus_src_db", "embeddings", "embeddings"),
            t(TRANSFERS_DB, "transfers_all", "transfers_raw"),
        ]
    )


def partitioned_warehouse(spark: SparkSession, warehouse_dir: str) -> list[WarehouseTable]:
    return [
        transfers_table(spark, warehouse_dir),
        WarehouseTable("sales_src_db", "orders", read_table(spark, warehouse_dir, "orders"), ["o_orderstatus"]),
        WarehouseTable(
            "sales_src_db", "lineitem", read_table(spark, warehouse_dir, "lineitem"), ["l_returnflag", "l_linestatus"]
        ),
    ]


def partition_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Exact counts per key combination of the partitioned warehouse tables, one scan each."""
    return counts.partition_row_counts(partitioned_warehouse(spark, warehouse_dir))


def order_partition_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Counts of ``logs_src_db.events`` per (day of ``ts``, ``event_type``) in typed key order."""
    events = read_table(spark, warehouse_dir, "events")
    grouped = events.groupBy(F.to_date("ts").alias("ymd"), "event_type").agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    return counts.order_partition_counts(grouped, ["ymd", "event_type"])


def largest_partitions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The 20 largest partitions of the transfers table."""
    return profiling.largest_partitions(transfers(spark, warehouse_dir), TRANSFERS_KEYS, 20)


def duplicate_rows_per_partition(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Exact repeated rows per partition of the transfers table."""
    return content.duplicate_rows_per_partition(transfers(spark, warehouse_dir), TRANSFERS_KEYS)


def late_rows_per_partition(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows that landed in a later partition than their event date."""
    return profiling.late_rows_per_partition(transfers(spark, warehouse_dir), "ds", "event_ts", ["region"])


def approx_partition_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Quick partition-size estimates from a 10% sample."""
    return profiling.approx_partition_row_counts(transfers(spark, warehouse_dir), TRANSFERS_KEYS)


def approx_distinct_accounts_per_day(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Approximate distinct accounts per day, a cheap content fingerprint."""
    df = transfers(spark, warehouse_dir).filter(F.col("ds").isNotNull())
    return profiling.approx_distinct_per_group(df, ["ds"], "account_id", "est_accounts")


def planned_location(
    spark: SparkSession, snapshot_dir: str, db: str, tbl: str, settings: MigrationSettings = DEFAULT
) -> str | None:
    """The target location the migration plan gives a table: its source location relocated
    and renamed."""
    cat = read_catalog(spark, snapshot_dir)
    row = (
        cat.ms_tbls.filter(F.col("tbl_name") == tbl)
        .join(cat.ms_dbs.filter(F.col("name") == db).select("db_id"), "db_id")
        .join(cat.ms_sds.select("sd_id", "location"), "sd_id")
        .select(
            replace_literal(replace_literal("location", settings.old_uri, settings.new_uri), settings.old_name, settings.new_name)
        )
        .limit(1)
        .collect()
    )
    return row[0][0] if row else None


def local_root_for(location: str | None, root: str) -> str:
    """``location`` laid out below ``root`` (scheme dropped, host kept as a folder), for
    copies that must not write to the real target cluster."""
    if not location:
        return f"{root}/data"
    rest = location.split("://", 1)[-1]
    return f"{root}/" + rest.replace(":", "_")


def copy_table_data(
    spark: SparkSession,
    warehouse_dir: str,
    settings: MigrationSettings = DEFAULT,
    target_root: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Copy the transfers table, partitioned by ds and region, to its planned target location
    below ``target_root`` (a new folder of the checkpoint folder without it), and read it back.

    An existing copy is refused, unless ``resume`` says to finish one that was stopped: every
    partition is then written anew and is there exactly once.
    """
    target = planned_location(spark, warehouse_dir, TRANSFERS_DB, TRANSFERS_TBL, settings)
    location = local_root_for(target, target_root or run_folder(spark, "transfers-copy"))
    copy_table(transfers(spark, warehouse_dir), TRANSFERS_KEYS, location, resume=resume)
    return read_copy(spark, location, TRANSFERS_SCHEMA)


class CopyVerificationError(RuntimeError):
    """Raised when a copied table does not match its source partition by partition."""


def verify_copy(
    source: WarehouseTable, target: WarehouseTable, settings: MigrationSettings, report_dir: str
) -> DataFrame:
    """Count both sides per partition, store both reports, and return the differing partitions."""
    return validate_warehouse([source], [target], settings, report_dir)


def copy_and_verify(
    spark: SparkSession,
    warehouse_dir: str,
    settings: MigrationSettings = DEFAULT,
    target_root: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Copy the transfers table, then prove by per-partition counts that it arrived intact.

    ``target_root`` and ``resume`` are those of ``copy_table_data``; reports go below the checkpoint folder.
    Returns the differing partitions, which is empty for a good copy; raises if any exist.
    """
    folder = run_folder(spark, "copy-and-verify")
    source = transfers_table(spark, warehouse_dir)
    copied = copy_table_data(spark, warehouse_dir, settings, target_root, resume)
    target_db = TRANSFERS_DB.replace(settings.old_name, settings.new_name)
    target = WarehouseTable(target_db, TRANSFERS_TBL, copied, TRANSFERS_KEYS)
    diff = verify_copy(source, target, settings, f"{folder}/reports")
    if diff.limit(1).count():
        raise CopyVerificationError(f"copy differs from its source; reports in {folder}/reports")
    return diff


def catalog_partitions_of(spark: SparkSession, snapshot_dir: str, db: str, tbl: str, keys: list[str]) -> DataFrame:
    """Registered partitions of one table with its key values (by ordinal) and location."""
    cat = read_catalog(spark, snapshot_dir)
    table = (
        cat.ms_tbls.filter(F.col("tbl_name") == tbl)
        .join(cat.ms_dbs.filter(F.col("name") == db).select("db_id"), "db_id")
        .select("tbl_id")
    )
    table = bounded_broadcast(table, DEFAULT.broadcast_max_rows, cat.row_count("ms_tbls"))
    parts = cat.ms_partitions.join(table, "tbl_id").select("part_id", "sd_id")
    vals = cat.ms_partition_key_vals.filter(F.col("integer_idx") < len(keys)).join(
        parts.select("part_id"), "part_id", "left_semi"
    )
    pivot = vals.groupBy("part_id").agg(
        *[F.max(F.when(F.col("integer_idx") == i, F.col("part_key_val"))).alias(k) for i, k in enumerate(keys)]
    )
    return (
        parts.join(pivot, "part_id", "left")
        .join(cat.ms_sds.select("sd_id", "location"), "sd_id", "left")
        .select("part_id", *keys, "location")
    )


def empty_registered_partitions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Registered partitions of the transfers table that hold no rows."""
    registered = catalog_partitions_of(spark, warehouse_dir, TRANSFERS_DB, TRANSFERS_TBL, TRANSFERS_KEYS)
    present = profiling.partition_sizes(transfers(spark, warehouse_dir), TRANSFERS_KEYS)
    cond = [registered[k] == present[k] for k in TRANSFERS_KEYS]
    return registered.join(present, cond, "left_anti").select("part_id", *TRANSFERS_KEYS, "location")


def unregistered_partitions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Data partitions of the transfers table with rows but no catalog registration."""
    registered = catalog_partitions_of(spark, warehouse_dir, TRANSFERS_DB, TRANSFERS_TBL, TRANSFERS_KEYS)
    present = profiling.partition_sizes(transfers(spark, warehouse_dir), TRANSFERS_KEYS)
    cond = [present[k] == registered[k] for k in TRANSFERS_KEYS]
    return present.join(registered, cond, "left_anti").select(*TRANSFERS_KEYS, F.col("row_count").cast("long"))
