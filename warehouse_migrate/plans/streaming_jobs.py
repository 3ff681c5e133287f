"""Streaming jobs: each reads its table as a file stream, runs until it has caught up with
everything that has arrived, and returns the current result from its sink.

A rerun with the same ``work_dir`` resumes from the query checkpoints; a new ``work_dir``
(the default, below the checkpoint folder) starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_migrate.operators import reconcile
from warehouse_migrate.session import run_folder
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import read_catalog, relation_schema
from warehouse_migrate.sources.warehouse import TRANSFERS_KEYS, TRANSFERS_SCHEMA
from warehouse_migrate.streaming import catalog as catalog_stream
from warehouse_migrate.streaming import counts as count_stream
from warehouse_migrate.streaming import rows as row_stream
from warehouse_migrate.streaming.sinks import run_until_caught_up

DEFAULT = MigrationSettings()
COUNT_LINES_SCHEMA = "report_id bigint, side string, file_name string, line_no int, line string"


def stream_of(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Files of table ``name`` in ``folder`` (``name.parquet`` and any later arrivals) as a stream."""
    return spark.readStream.schema(schema).parquet(f"{folder}/{name}.parquet*")


def streaming_partition_counts(spark: SparkSession, warehouse_dir: str, work_dir: str | None = None) -> DataFrame:
    """Exact per-partition row counts of the transfers table, maintained as rows arrive."""
    work = work_dir or run_folder(spark, "stream-partition-counts")
    rows = stream_of(spark, warehouse_dir, "transfers_raw", TRANSFERS_SCHEMA)
    query = count_stream.start_partition_counts(
        rows, "ledger_src_db", "transfers", list(TRANSFERS_KEYS), f"{work}/counts", f"{work}/checkpoint"
    )
    run_until_caught_up(query)
    return count_stream.current_partition_counts(spark, f"{work}/counts")


def streaming_count_reconcile(
    spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT, work_dir: str | None = None
) -> DataFrame:
    """Source-target count differences, kept current as count-report lines arrive."""
    work = work_dir or run_folder(spark, "stream-reconcile")
    lines = stream_of(spark, snapshot_dir, "count_lines", COUNT_LINES_SCHEMA)
    cat = read_catalog(spark, snapshot_dir)
    counts_q, bad_q = count_stream.start_count_reconcile(
        lines,
        reconcile.catalog_key_lists(cat),
        settings,
        f"{work}/state",
        f"{work}/quarantine",
        f"{work}/checkpoint",
        key_bound=cat.row_count("ms_tbls"),
    )
    run_until_caught_up(counts_q)
    run_until_caught_up(bad_q)
    return count_stream.current_count_diff(spark, f"{work}/state")


def streaming_add_partition_ddl(
    spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT, work_dir: str | None = None
) -> DataFrame:
    """Target ADD PARTITION rows for partitions as they are registered on the source."""
    work = work_dir or run_folder(spark, "stream-add-partition")
    parts = stream_of(spark, snapshot_dir, "ms_partitions", relation_schema("ms_partitions"))
    query = catalog_stream.start_add_partition_ddl(
        parts, read_catalog(spark, snapshot_dir), settings, f"{work}/ddl", f"{work}/checkpoint"
    )
    run_until_caught_up(query)
    return catalog_stream.emitted_add_partition_ddl(spark, f"{work}/ddl")


def partitions_created_per_day(
    spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT, work_dir: str | None = None
) -> DataFrame:
    """New partitions per selected table and UTC day of creation, from a partition stream."""
    work = work_dir or run_folder(spark, "stream-per-day")
    parts = stream_of(spark, snapshot_dir, "ms_partitions", relation_schema("ms_partitions"))
    query = catalog_stream.start_partitions_per_day(
        parts, read_catalog(spark, snapshot_dir), settings, f"{work}/per_day", f"{work}/checkpoint"
    )
    run_until_caught_up(query)
    return catalog_stream.current_partitions_per_day(spark, f"{work}/per_day")


def streaming_row_reconcile(
    source: DataFrame, target: DataFrame, key: str, event: str, shown: str, work: str, patience: str = "2 days"
) -> DataFrame:
    """Source rows, by ``key`` and ``event`` time, that the target stream has not shown within ``patience``.

    Both arguments are streams. A rerun with the same ``work`` folder goes on where the last one stopped.
    """
    spark = source.sparkSession
    schema = ", ".join(f"{name} {source.schema[name].dataType.simpleString()}" for name in (key, event))
    run_until_caught_up(row_stream.start_row_ledger(source, target, key, event, shown, patience, work))
    row_stream.list_unshown(spark, key, event, schema, patience, work)
    return row_stream.unshown_rows(spark, key, event, schema, work)
