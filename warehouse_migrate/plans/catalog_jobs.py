"""Jobs over a metastore snapshot: inventories, statements and rewrites.

Each job takes ``(spark, snapshot_dir)``, reads the relations it needs from the snapshot and
returns a DataFrame; ``settings`` carries the migration's pattern, URIs and rename.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.operators import batching, catalog_checks, ddl_text, inventory, rewrite, statements
from warehouse_migrate.operators import captured_script
from warehouse_migrate.operators.storage_settings import storage_settings
from warehouse_migrate.session import run_folder
from warehouse_migrate.functions.text import replace_literal
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import extract_relations, read_catalog, read_relation, write_snapshot

DEFAULT = MigrationSettings()


def filter_databases(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Databases selected for migration by the LIKE pattern, empty ones included."""
    cat = read_catalog(spark, snapshot_dir)
    return inventory.filter_databases(cat.ms_dbs, settings.pattern, settings.case_sensitive)


def table_inventory(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Tables, views and indexes of the selected databases."""
    cat = read_catalog(spark, snapshot_dir)
    return inventory.table_inventory(cat, settings).select("tbl_id", "db", "tbl", "tbl_type")


def exclude_index_tables(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """The tables and views a migration recreates: index tables and unknown types dropped."""
    cat = read_catalog(spark, snapshot_dir)
    return inventory.kept_tables(cat, settings).select("tbl_id", "db", "tbl", "tbl_type")


def partition_inventory(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Each partition's keys paired with values by ordinal, with its location."""
    cat = read_catalog(spark, snapshot_dir)
    tables = inventory.table_inventory(cat, settings)
    return inventory.partition_inventory(tables, cat, settings).drop("tbl_id")


def partitioned_tables(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Keys of the selected tables that have at least one registered partition."""
    cat = read_catalog(spark, snapshot_dir)
    return inventory.partitioned_tables(inventory.table_inventory(cat, settings), cat, settings)


def partitionless_tables(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Selected tables without any registered partition."""
    cat = read_catalog(spark, snapshot_dir)
    return inventory.partitionless_tables(inventory.table_inventory(cat, settings), cat).select(
        "tbl_id", "db", "tbl", "tbl_type"
    )


def _specs(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings, kept_only: bool) -> DataFrame:
    cat = read_catalog(spark, snapshot_dir)
    tables = inventory.table_inventory(cat, settings)
    if kept_only:
        tables = inventory.exclude_index_tables(tables)
    return inventory.partition_specs(inventory.partition_inventory(tables, cat, settings))


def partition_specs(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Each partition's ordered pairs and its ``k='v',...`` spec."""
    return _specs(spark, snapshot_dir, settings, kept_only=False).select(
        "part_id", "db", "tbl", "pairs", "part_spec", "location"
    )


def partition_key_lists(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Each partitioned table's key names in ordinal order."""
    cat = read_catalog(spark, snapshot_dir)
    keys = inventory.partitioned_tables(inventory.table_inventory(cat, settings), cat, settings)
    return inventory.partition_key_lists(keys).select("tbl_id", "db", "tbl", "keys", "key_list")


def create_database_ddl(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """One idempotent CREATE DATABASE per selected database."""
    cat = read_catalog(spark, snapshot_dir)
    return statements.create_database_ddl(inventory.filter_databases(cat.ms_dbs, settings.pattern, settings.case_sensitive))


def show_create_statements(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """SHOW CREATE TABLE requests for every kept table and view, to run on the source."""
    cat = read_catalog(spark, snapshot_dir)
    return statements.show_create_statements(inventory.kept_tables(cat, settings))


def add_partition_rows(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """ADD PARTITION rows of kept tables with ``part_id``, before relocation and renaming."""
    return statements.add_partition_ddl(_specs(spark, snapshot_dir, settings, kept_only=True))


def add_partition_ddl(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """One ADD PARTITION statement with explicit location per partition of the kept tables."""
    return add_partition_rows(spark, snapshot_dir, settings)


def partition_spec_errors(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Partitions whose ADD PARTITION statement cannot be built (null value or location)."""
    rows = add_partition_rows(spark, snapshot_dir, settings)
    return rows.filter(F.col("error").isNotNull()).select("part_id", "db", "tbl", "error")


def table_count_queries(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Whole-table count queries for kept tables without registered partitions."""
    cat = read_catalog(spark, snapshot_dir)
    return statements.table_count_queries(inventory.partitionless_tables(inventory.kept_tables(cat, settings), cat))


def partition_count_queries(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """One grouped count query per kept table with registered partitions."""
    cat = read_catalog(spark, snapshot_dir)
    keys = inventory.partitioned_tables(inventory.kept_tables(cat, settings), cat, settings)
    return statements.partition_count_queries(inventory.partition_key_lists(keys))


def relocate_partitions(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Every storage location with the old cluster URI replaced by the new one."""
    cat = read_catalog(spark, snapshot_dir)
    return rewrite.relocate_partitions(cat.ms_sds.select("sd_id", "location"), ["location"], settings.old_uri, settings.new_uri)


def assemble_ddl_statements(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Captured DDL dump lines turned into terminated statements."""
    return ddl_text.assemble_ddl_statements(spark.read.parquet(f"{snapshot_dir}/ddl_dump.parquet"))


def relocate_table_ddl(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Captured table DDL with the old cluster URI replaced throughout."""
    stmts = assemble_ddl_statements(spark, snapshot_dir)
    return rewrite.relocate_table_ddl(stmts, settings.old_uri, settings.new_uri)


def captured_ddl_script(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Captured DDL of the selected databases as the target's script, which is also written as text."""
    dump = spark.read.parquet(f"{snapshot_dir}/ddl_dump.parquet")
    rows = captured_script.captured_ddl_script(dump, read_relation(spark, snapshot_dir, "ms_dbs"), settings)
    rows.orderBy("seq").select("statement").write.mode("errorifexists").text(run_folder(spark, "captured-ddl-script"))
    return rows


def ddl_dump_anomalies(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Captured DDL lines that assembly would misread or carry over verbatim."""
    return ddl_text.ddl_dump_anomalies(spark.read.parquet(f"{snapshot_dir}/ddl_dump.parquet"))


def rename_schemas(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Partition inventory with the database-name fragment renamed in db, tbl and location."""
    rows = partition_inventory(spark, snapshot_dir, settings)
    return rewrite.rename_schemas(rows, ["db", "tbl", "location"], settings.old_name, settings.new_name)


def relocate_table_params(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Table property values of kept tables that name the old URI, rewritten."""
    cat = read_catalog(spark, snapshot_dir)
    return rewrite.relocate_table_params(
        cat.ms_table_params, inventory.kept_tables(cat, settings), settings.old_uri, settings.new_uri
    )


def metastore_integrity_check(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Broken references and partition arities over the whole catalog.

    The relations are first kept as a snapshot copy below the checkpoint folder, so later
    jobs of the same migration read the state that was checked.
    """
    snapshot = write_snapshot(
        read_catalog(spark, snapshot_dir),
        run_folder(spark, "catalog-snapshot"),
        ["ms_dbs", "ms_tbls", "ms_partition_keys", "ms_partitions", "ms_partition_key_vals", "ms_sds"],
    )
    return catalog_checks.metastore_integrity_check(snapshot, settings.broadcast_max_rows)


def custom_partition_locations(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Kept-table partitions stored outside the standard key=value folder of their table."""
    cat = read_catalog(spark, snapshot_dir)
    return catalog_checks.custom_partition_locations(cat, inventory.kept_tables(cat, settings), settings.broadcast_max_rows)


def unrelocated_locations(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Table and partition locations of the migration that the URI rewrite will not move."""
    cat = read_catalog(spark, snapshot_dir)
    return catalog_checks.unrelocated_locations(
        cat, inventory.kept_tables(cat, settings), settings.old_uri, settings.broadcast_max_rows
    )


def shared_partition_locations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Partitions sharing a folder or nested in another partition's folder, all databases."""
    return catalog_checks.shared_partition_locations(read_catalog(spark, snapshot_dir), DEFAULT.broadcast_max_rows)


def rename_conflicts(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Renames that would map two source databases or tables onto one target name."""
    return catalog_checks.rename_conflicts(read_catalog(spark, snapshot_dir), settings)


def partition_stats_per_table(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Per selected table with partitions: partition and folder counts, first and last created."""
    cat = read_catalog(spark, snapshot_dir)
    return catalog_checks.partition_stats_per_table(
        cat, inventory.table_inventory(cat, settings), settings.broadcast_max_rows
    )


def database_summary(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Per selected database: tables by kind and registered partitions."""
    return catalog_checks.database_summary(read_catalog(spark, snapshot_dir), settings)


def approx_distinct_partition_values(
    spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT
) -> DataFrame:
    """Approximate distinct values per partition key of each selected table (HyperLogLog++)."""
    cat = read_catalog(spark, snapshot_dir)
    rows = inventory.partition_inventory(inventory.table_inventory(cat, settings), cat, settings)
    return rows.groupBy("tbl_id", "db", "tbl", "key").agg(
        F.approx_count_distinct("value", 0.01).cast("double").alias("est_distinct")
    )


def count_batches(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Kept tables split, in name order, into count batches of at most 20000 partitions each."""
    return batching.count_batches(read_catalog(spark, snapshot_dir), settings)


def metastore_extract(spark: SparkSession, snapshot_dir: str, splits: int = 16) -> DataFrame:
    """Extract every metastore relation into a new snapshot, range-split on its ids.

    Reads the given snapshot; pointed at the live metastore, pass ``read_metastore_jdbc`` as
    the reader of ``sources.catalog.extract_relations`` instead.
    """
    return extract_relations(
        lambda name: read_relation(spark, snapshot_dir, name), run_folder(spark, "metastore-extract"), splits=splits
    )


def partition_name_mismatch(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Kept-table partitions whose registered folder name disagrees with their key values."""
    cat = read_catalog(spark, snapshot_dir)
    return catalog_checks.partition_name_mismatch(cat, inventory.kept_tables(cat, settings), settings.broadcast_max_rows)


# Issues that stop a migration until they are fixed, and issues to review.
BLOCKING_ISSUES = ("spec_errors", "rename_conflicts")
REVIEW_ISSUES = ("custom_locations", "unrelocated_locations", "shared_locations", "name_mismatches")


def migration_readiness(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """One row per selected database: its size and the number of issues of each kind.

    ``ready`` is true when no blocking issue (a partition statement that cannot be built, or
    a rename onto an existing name) remains. Each issue list is one of the checks of this
    module, so the report is a small aggregation over their results.
    """
    cat = read_catalog(spark, snapshot_dir)
    kept = inventory.kept_tables(cat, settings)
    max_rows = settings.broadcast_max_rows
    rename = catalog_checks.rename_conflicts(cat, settings)
    db_of_target = inventory.filter_databases(cat.ms_dbs, settings.pattern, settings.case_sensitive).select(
        F.col("name").alias("db"), replace_literal("name", settings.old_name, settings.new_name).alias("_target")
    )
    shared = catalog_checks.partitions_in_shared_folders(cat)
    part_db = cat.ms_partitions.select("part_id", "tbl_id").join(kept.select("tbl_id", "db"), "tbl_id")
    issues = (
        add_partition_rows(spark, snapshot_dir, settings)
        .filter(F.col("error").isNotNull())
        .select("db", F.lit("spec_errors").alias("issue"))
        .unionByName(rename.join(db_of_target, rename["db"] == db_of_target["_target"]).select(
            db_of_target["db"], F.lit("rename_conflicts").alias("issue")))
        .unionByName(catalog_checks.custom_partition_locations(cat, kept, max_rows).select(
            "db", F.lit("custom_locations").alias("issue")))
        .unionByName(catalog_checks.unrelocated_locations(cat, kept, settings.old_uri, max_rows).select(
            "db", F.lit("unrelocated_locations").alias("issue")))
        .unionByName(part_db.join(shared, "part_id", "left_semi").select("db", F.lit("shared_locations").alias("issue")))
        .unionByName(catalog_checks.partition_name_mismatch(cat, kept, max_rows).select(
            "db", F.lit("name_mismatches").alias("issue")))
    )
    per_db = issues.groupBy("db").agg(
        *[F.count(F.when(F.col("issue") == k, 1)).alias(k) for k in BLOCKING_ISSUES + REVIEW_ISSUES]
    )
    sizes = kept.groupBy("db").agg(F.count(F.lit(1)).alias("n_tables")).join(
        part_db.groupBy("db").agg(F.count(F.lit(1)).alias("n_partitions")), "db", "left"
    )
    dbs = inventory.filter_databases(cat.ms_dbs, settings.pattern, settings.case_sensitive).select(
        F.col("name").alias("db")
    )
    counted = dbs.join(sizes, "db", "left").join(per_db, "db", "left")
    cols = ["n_tables", "n_partitions", *BLOCKING_ISSUES, *REVIEW_ISSUES]
    filled = counted.select("db", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    ready = F.lit(True)
    for k in BLOCKING_ISSUES:
        ready = ready & (F.col(k) == 0)
    return filled.withColumn("ready", ready)


def custom_table_locations(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Kept tables stored outside their database's default folder."""
    cat = read_catalog(spark, snapshot_dir)
    return catalog_checks.custom_table_locations(cat, inventory.kept_tables(cat, settings), settings.broadcast_max_rows)


def mixed_format_partitions(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Kept-table partitions stored in another format or SerDe than their table."""
    cat = read_catalog(spark, snapshot_dir)
    return catalog_checks.mixed_format_partitions(cat, inventory.kept_tables(cat, settings), settings.broadcast_max_rows)


def migration_size(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Per kept table: partitions, recorded rows and bytes, to schedule the copies."""
    cat = read_catalog(spark, snapshot_dir)
    return catalog_checks.migration_size(cat, inventory.kept_tables(cat, settings), settings.broadcast_max_rows)


def table_storage_settings(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Each kept table's formats, SerDe properties, buckets and sort columns, as the target needs them."""
    cat = read_catalog(spark, snapshot_dir)
    return storage_settings(cat, inventory.kept_tables(cat, settings), settings)
