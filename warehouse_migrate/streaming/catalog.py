"""Streaming jobs over newly registered partitions.

``start_add_partition_ddl`` turns each micro-batch of new partitions into relocated and
renamed ADD PARTITION rows, joining the batch with the static catalog relations; each batch
is written once to its own folder, so every partition is emitted exactly once across restarts.

``start_partitions_per_day`` counts new partitions per table in tumbling one-day windows of
creation time. It sets no watermark, so partitions arriving late or out of order still count;
its state holds one row per (day, table), which the catalog bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.operators import inventory
from warehouse_migrate.operators.statements import STATEMENT_COLUMNS
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog
from warehouse_migrate.streaming.sinks import batch_upsert, latest_per_key

ADD_PARTITION_SCHEMA = (
    "part_id bigint, stage int, db string, tbl string, part_spec string, statement string, error string"
)
PER_DAY_SCHEMA = "day date, tbl_id bigint, db string, tbl string, n_partitions bigint"
SECONDS_PER_DAY = 86_400


def start_add_partition_ddl(
    partitions: DataFrame,
    catalog: Catalog,
    settings: MigrationSettings,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit target ADD PARTITION rows for partitions as they are registered."""
    from warehouse_migrate.plans.migration import target_partitions

    def rows_for(batch: DataFrame) -> DataFrame:
        # A micro-batch is small next to the catalog: counted, it is broadcast into the joins.
        return target_partitions(catalog, settings, batch, batch.count()).select("part_id", *STATEMENT_COLUMNS)

    writer = partitions.writeStream.foreachBatch(batch_upsert(out_dir, rows_for)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def emitted_add_partition_ddl(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, ["part_id"], ADD_PARTITION_SCHEMA)


def start_partitions_per_day(
    partitions: DataFrame,
    catalog: Catalog,
    settings: MigrationSettings,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count registered partitions per selected table and UTC day of creation."""
    tables = bounded_broadcast(
        inventory.table_inventory(catalog, settings).select("tbl_id", "db", "tbl"),
        settings.broadcast_max_rows,
        catalog.row_count("ms_tbls"),
    )
    stamped = partitions.select("tbl_id", F.timestamp_seconds("create_time").alias("created")).join(tables, "tbl_id")
    counts = stamped.groupBy(F.window("created", "1 day"), "tbl_id", "db", "tbl").agg(
        F.count(F.lit(1)).alias("n_partitions")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / SECONDS_PER_DAY).cast("int"))
    out = counts.select(day.alias("day"), "tbl_id", "db", "tbl", F.col("n_partitions").cast("long"))
    writer = out.writeStream.outputMode("update").foreachBatch(batch_upsert(out_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_partitions_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, ["day", "tbl_id"], PER_DAY_SCHEMA)
