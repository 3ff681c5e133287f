"""The migration itself: target DDL script, count-query scripts, ordering and sinks.

``migration_plan`` is one lazy plan over the whole catalog (no per-table loops): database,
table, view and partition statements for the selected databases, relocated and renamed. A
script is only written when no statement carries an error; otherwise the errors are written
instead, so nothing half-built reaches the target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from warehouse_migrate.operators import inventory, statements, table_ddl, views
from warehouse_migrate.operators.rewrite import rename_schemas, relocate_partitions
from warehouse_migrate.operators.statements import STATEMENT_COLUMNS
from warehouse_migrate.session import checkpointed, run_folder
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog, read_catalog
from warehouse_migrate.sources.reports import read_script, write_script
from warehouse_migrate.sources.warehouse import path_exists

DEFAULT = MigrationSettings()


def _relocated_renamed(df: DataFrame, settings: MigrationSettings, names: list[str], locations: list[str]) -> DataFrame:
    df = relocate_partitions(df, locations, settings.old_uri, settings.new_uri)
    return rename_schemas(df, names + locations, settings.old_name, settings.new_name)


def target_databases(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """Stage 1: CREATE DATABASE for each selected database under its target name."""
    dbs = inventory.filter_databases(catalog.ms_dbs, settings.pattern, settings.case_sensitive)
    return statements.create_database_ddl(_relocated_renamed(dbs, settings, ["name"], []))


def target_partitions(
    catalog: Catalog,
    settings: MigrationSettings,
    partitions: DataFrame | None = None,
    partitions_bound: int | None = None,
) -> DataFrame:
    """Stage 4 rows with ``part_id``: ADD PARTITION per kept partition, relocated and renamed.

    ``part_spec`` (keys and values) is never renamed.
    """
    tables = inventory.kept_tables(catalog, settings)
    specs = inventory.partition_specs(
        inventory.partition_inventory(tables, catalog, settings, partitions, partitions_bound)
    )
    return statements.add_partition_ddl(_relocated_renamed(specs, settings, ["db", "tbl"], ["location"]))


def target_tables(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """Stages 2 and 3: full CREATE TABLE and CREATE VIEW text under target names and paths."""
    parts = table_ddl.table_parts(catalog, inventory.kept_tables(catalog, settings), settings.broadcast_max_rows)
    change = (settings.old_uri, settings.new_uri, settings.old_name, settings.new_name)
    rendered = table_ddl.render_table_ddl(parts, table_ddl.migration_rewrite(*change), table_ddl.migration_rewrite_view(*change))
    return rendered.withColumn(
        "statement", F.replace("statement", F.lit(settings.old_uri), F.lit(settings.new_uri))
    )


def plan(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """All target DDL of a migration: stages 1 to 4."""
    return (
        target_databases(catalog, settings)
        .unionByName(target_tables(catalog, settings))
        .unionByName(target_partitions(catalog, settings).select(*STATEMENT_COLUMNS))
    )


def write_plan(stmts: DataFrame, folder: str) -> bool:
    """Write ``folder/script`` if no statement has an error, else ``folder/errors``.

    Returns whether the script was written.
    """
    errors = stmts.filter(F.col("error").isNotNull() | F.col("statement").isNull())
    if errors.limit(1).count():
        errors.write.mode("errorifexists").parquet(f"{folder}/errors")
        return False
    write_script(stmts, f"{folder}/script")
    return True


def migration_plan(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Ordered target DDL script for the selected databases, relocated and renamed.

    The script is written below the checkpoint folder when no row has an error; otherwise
    the rows with errors are written there instead.
    """
    stmts = checkpointed(plan(read_catalog(spark, snapshot_dir), settings))
    write_plan(stmts, run_folder(spark, "migration-plan"))
    return stmts


def create_table_ddl(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Full CREATE TABLE or CREATE VIEW text for each kept table, as on the source."""
    cat = read_catalog(spark, snapshot_dir)
    parts = table_ddl.table_parts(cat, inventory.kept_tables(cat, settings), settings.broadcast_max_rows)
    return table_ddl.render_table_ddl(parts)


def run_order_rows(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """Stage 1 and 4 rows of the migration plan."""
    return target_databases(catalog, settings).unionByName(
        target_partitions(catalog, settings).select(*STATEMENT_COLUMNS)
    )


def order_statements(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Database and partition statements without errors, numbered in run order."""
    rows = run_order_rows(read_catalog(spark, snapshot_dir), settings).filter(F.col("error").isNull())
    return statements.order_statements(rows)


def script_sink(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Write database and partition statements as a script and read it back with line numbers.

    Rows with an error are not written; they go to an ``errors`` report beside the script.
    """
    folder = run_folder(spark, "script")
    rows = checkpointed(run_order_rows(read_catalog(spark, snapshot_dir), settings))
    rows.filter(F.col("error").isNotNull()).write.mode("errorifexists").parquet(f"{folder}/errors")
    write_script(rows.filter(F.col("error").isNull()), f"{folder}/script")
    return read_script(spark, f"{folder}/script")


def validation_rows(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """Count queries for both sides: source as generated, target renamed."""
    kept = inventory.kept_tables(catalog, settings)
    source = statements.table_count_queries(inventory.partitionless_tables(kept, catalog)).unionByName(
        statements.partition_count_queries(
            inventory.partition_key_lists(inventory.partitioned_tables(kept, catalog, settings))
        )
    )
    source = source.select(F.lit("source").alias("side"), "stage", "db", "tbl", "statement")
    target = rename_schemas(source, ["statement", "db", "tbl"], settings.old_name, settings.new_name).withColumn(
        "side", F.lit("target")
    )
    return source.unionByName(target)


def validation_plan(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Count queries for source and target; each side is also written as its own script."""
    rows = checkpointed(validation_rows(read_catalog(spark, snapshot_dir), settings))
    folder = run_folder(spark, "validation-plan")
    for side in ("source", "target"):
        side_rows = rows.filter(F.col("side") == side).select(
            "stage", "db", "tbl", F.lit(None).cast("string").alias("part_spec"), "statement",
            F.lit(None).cast("string").alias("error"),
        )
        write_script(side_rows, f"{folder}/{side}")
    return rows


def append_new_statements(rows: DataFrame, folder: str) -> DataFrame:
    """Append the statements that ``folder`` does not hold yet to its script; return the new rows.

    Every run first stores its statements (``statements/run=...``), then writes them as text
    (``script/run=...``). A run that was stopped in between is completed by the next one. Rows
    with an error are returned but not remembered, so that they appear once they are repaired.
    """
    spark = rows.sparkSession
    store = f"{folder}/statements"
    stored_schema = StructType([*rows.schema.fields, StructField("run", StringType())])
    if path_exists(spark, store):
        stored = spark.read.schema(stored_schema).parquet(store)
        rows = rows.join(stored.select("part_id"), "part_id", "left_anti").select(*rows.columns)
    new = checkpointed(rows)
    run = uuid.uuid4().hex
    new.filter(F.col("error").isNull()).write.parquet(f"{store}/run={run}")
    stored = spark.read.schema(stored_schema).parquet(store)
    for name in [r.run for r in stored.select("run").distinct().collect()]:
        target = f"{folder}/script/run={name}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            own = stored.filter(F.col("run") == name).orderBy("db", "tbl", "part_spec")
            own.select("statement").write.mode("overwrite").text(target)
    return new


def incremental_partition_sync(
    spark: SparkSession,
    snapshot_dir: str,
    settings: MigrationSettings = DEFAULT,
    cutoff: int = 1_767_225_600,
    folder: str | None = None,
) -> DataFrame:
    """ADD PARTITION rows for partitions registered at or after ``cutoff`` (seconds, UTC).

    ``folder`` keeps the target script from run to run; without it the run starts a new one. The
    cutoff is applied to the partition relation before any join.
    """
    cat = read_catalog(spark, snapshot_dir)
    recent = cat.ms_partitions.filter(F.col("create_time") >= cutoff)
    return append_new_statements(target_partitions(cat, settings, recent), folder or run_folder(spark, "incremental-sync"))


def view_dependency_order(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Dependency depth of every view of the selected databases (null on a cycle)."""
    cat = read_catalog(spark, snapshot_dir)
    depths = views.view_depths(cat)
    selected = inventory.table_inventory(cat, settings).select("tbl_id", "db", "tbl")
    return selected.join(depths, "tbl_id").select("tbl_id", "db", "tbl", "depth")


def view_rename_hazards(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Kept views whose text the rename would change outside the names they reference."""
    cat = read_catalog(spark, snapshot_dir)
    kept_views = inventory.kept_tables(cat, settings).filter(F.col("tbl_type").isin(*inventory.VIEW_TYPES))
    return views.view_rename_hazards(cat, kept_views, settings.old_name)
