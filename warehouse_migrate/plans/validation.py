"""Validation of migrated data: counts per partition, content checks, and copy resumption.

``validate_warehouse`` counts every table of both sides in one scan per table, stores both
count reports, reads them back and compares them; the comparison never touches table data
again. The content checks compare whole rows where counts cannot see a change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import partition_value
from warehouse_migrate.operators import batching, counts, inventory, reconcile
from warehouse_migrate.operators.batching import BATCH_LIMIT
from warehouse_migrate.operators.counts import WarehouseTable
from warehouse_migrate.operators.profiling import partition_sizes
from warehouse_migrate.session import checkpointed
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog
from warehouse_migrate.sources.reports import PARSED_REPORT_SCHEMA, read_count_report, read_side_report, write_count_report
from warehouse_migrate.sources.warehouse import copy_table, path_exists


def validate_warehouse(
    source: list[WarehouseTable], target: list[WarehouseTable], settings: MigrationSettings, report_dir: str
) -> DataFrame:
    """Differences between source and target counts, per table and per partition.

    Both sides' reports are written under ``report_dir`` (``source`` and ``target``) before
    they are compared; source database names are renamed to target names for the match.
    """
    spark = source[0].df.sparkSession
    write_side_reports(counts.warehouse_counts(source), counts.warehouse_counts(target), report_dir)
    return reconcile.count_diff(
        read_side_report(spark, report_dir, "source"),
        read_side_report(spark, report_dir, "target"),
        settings,
    )


def write_side_reports(source_counts: DataFrame, target_counts: DataFrame, report_dir: str, resume: bool = False) -> None:
    """Both sides' counts in one job, one report folder per side (``side=source``,
    ``side=target``); the scans of both sides run in that one job. With ``resume`` the folder
    may exist, as a job that was stopped before it ended leaves it."""
    both = source_counts.select(F.lit("source").alias("side"), *counts.COUNT_COLUMNS).unionByName(
        target_counts.select(F.lit("target").alias("side"), *counts.COUNT_COLUMNS)
    )
    both.write.mode("append" if resume else "errorifexists").partitionBy("side").parquet(report_dir)


Loader = Callable[[str, str], "DataFrame | None"]


def spark_table_loader(spark) -> Loader:
    """Load ``db.tbl`` from the session's catalog, or None when it does not exist."""
    def load(db: str, tbl: str) -> DataFrame | None:
        name = f"`{db.replace('`', '``')}`.`{tbl.replace('`', '``')}`"
        if not spark.catalog.tableExists(name):
            return None
        return spark.table(name)

    return load


def loaded_tables(rows: list[Row], settings: MigrationSettings, load: Loader, rename: bool = False) -> list[WarehouseTable]:
    """The tables named by ``rows`` (db, tbl, keys) that ``load(db, tbl)`` finds.

    A table that does not exist is left out, so that its counts show up as missing on that side.
    With ``rename`` the loader gets the target names.
    """
    tables = []
    for r in rows:
        db, target_tbl = r.db, r.tbl
        if settings.renames:
            target_tbl = r.tbl.replace(settings.old_name, settings.new_name)
            db = r.db.replace(settings.old_name, settings.new_name) if rename else r.db
        df = load(db, target_tbl if rename else r.tbl)
        if df is not None:
            # Both sides carry the target's table name, so that their counts meet.
            tables.append(WarehouseTable(db, target_tbl, df, list(r["keys"] or [])))
    return tables


def validate_migration(
    catalog: Catalog, settings: MigrationSettings, load_source: Loader, load_target: Loader, report_dir: str, batch_partitions: int = BATCH_LIMIT
) -> DataFrame:
    """Count every kept table of both warehouses (per partition where it has keys, whole
    otherwise) and report the differences; empty means the migration arrived intact.

    Tables are counted in batches of at most ``batch_partitions`` registered partitions, one job
    and one stored report each, so neither a plan nor the driver ever holds more tables than one
    batch. Called again with the same ``report_dir`` after a stop, it counts only the batches that
    have no report yet; take a new folder to count all anew.
    """
    spark = catalog.spark
    kept = inventory.kept_tables(catalog, settings)
    keys = inventory.partition_key_lists(inventory.partitioned_tables(kept, catalog, settings)).select("tbl_id", "keys")
    tables = checkpointed(batching.count_batches(catalog, settings, batch_partitions).join(keys, "tbl_id", "left"))
    empty = spark.createDataFrame([], counts.COUNT_REPORT_DDL)
    for batch in range(1, (tables.agg(F.max("batch")).first()[0] or 0) + 1):
        folder = f"{report_dir}/batch={batch}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            continue
        rows = tables.where(F.col("batch") == batch).select("db", "tbl", "keys").collect()
        source, target = loaded_tables(rows, settings, load_source), loaded_tables(rows, settings, load_target, rename=True)
        write_side_reports(
            counts.warehouse_counts(source) if source else empty, counts.warehouse_counts(target) if target else empty, folder, resume=True
        )
    stored = spark.read.schema(PARSED_REPORT_SCHEMA).parquet(report_dir) if path_exists(spark, report_dir) else spark.createDataFrame([], PARSED_REPORT_SCHEMA)
    source_counts, target_counts = (stored.where(F.col("side") == side).select(*counts.COUNT_COLUMNS) for side in ("source", "target"))
    return reconcile.count_diff(source_counts, target_counts, settings)


def count_in_batches(
    tables: list[WarehouseTable], batch_of: dict[tuple[str, str], int], report_dir: str
) -> DataFrame:
    """Count tables batch by batch and store one report per batch, then read them all back.

    ``batch_of`` maps ``(db, tbl)`` to a batch number, as ``count_batches`` assigns them, so
    no single job plans or scans more than one batch of partitions. Tables without a batch
    number go into batch 0. A failed run can be resumed by counting only the batches whose
    report folder is missing.
    """
    spark = tables[0].df.sparkSession
    groups: dict[int, list[WarehouseTable]] = {}
    for t in tables:
        groups.setdefault(batch_of.get((t.db, t.tbl), 0), []).append(t)
    for batch, members in sorted(groups.items()):
        write_count_report(counts.warehouse_counts(members), f"{report_dir}/batch={batch}")
    return read_count_report(spark, report_dir).select(*counts.COUNT_COLUMNS)


def incomplete_partitions(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source partitions whose target row count differs; ``target_count`` is 0 when absent."""
    s = partition_sizes(source, keys).withColumnRenamed("row_count", "source_count")
    t = partition_sizes(target, keys).withColumnRenamed("row_count", "target_count")
    j = s.join(t, keys, "left").withColumn("target_count", F.coalesce("target_count", F.lit(0)))
    return j.filter(F.col("source_count") != F.col("target_count")).select(
        *keys, F.col("source_count").cast("long"), F.col("target_count").cast("long")
    )


def resume_copy(source: DataFrame, target: DataFrame, keys: list[str], location: str, max_rows: int) -> DataFrame:
    """List the partitions a stopped copy left missing or incomplete, then recopy exactly those.

    The list is checkpointed first, so it still shows what was repaired after the recopy has
    replaced those partitions (dynamic partition overwrite leaves the others untouched).
    """
    todo = checkpointed(incomplete_partitions(source, target, keys))
    normalized = source.select("*", *[partition_value(k).alias(f"_pv_{k}") for k in keys])
    wanted = bounded_broadcast(todo.select(*[F.col(k).alias(f"_pv_{k}") for k in keys]), max_rows)
    redo = normalized.join(wanted, [f"_pv_{k}" for k in keys], "left_semi").select(*source.columns)
    copy_table(redo, keys, location, resume=True)
    return todo
