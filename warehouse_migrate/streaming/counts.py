"""Streaming count maintenance: per-partition row counts and the count reconciliation.

Both are update-mode aggregations over a file stream. State lives in the query's checkpoint,
results go through an exactly-once upsert sink, so a stopped query resumes where it left off
and counts no row or line twice. Arrival order and batch sizes do not matter: counts add up
and maxima are order-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warehouse_migrate.functions.text import replace_literal, spec_from_columns
from warehouse_migrate.operators import reconcile
from warehouse_migrate.operators.counts import key_values
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.streaming.sinks import batch_upsert, latest_per_key

PARTITION_COUNT_SCHEMA = "db string, tbl string, part_spec string, row_count bigint"
RECONCILE_STATE_SCHEMA = "db string, tbl string, part_spec string, source_count bigint, target_count bigint"


def start_partition_counts(
    rows: DataFrame, db: str, tbl: str, keys: list[str], out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining exact row counts per partition of a streamed table."""
    counts = rows.select(*key_values(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    labelled = counts.select(
        F.lit(db).alias("db"),
        F.lit(tbl).alias("tbl"),
        spec_from_columns(keys, [F.col(k) for k in keys]).alias("part_spec"),
        F.col("row_count").cast("long"),
    )
    writer = labelled.writeStream.outputMode("update").foreachBatch(batch_upsert(out_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_partition_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, ["db", "tbl", "part_spec"], PARTITION_COUNT_SCHEMA)


def start_count_reconcile(
    lines: DataFrame,
    key_lists: DataFrame,
    settings: MigrationSettings,
    out_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
    key_bound: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start reconciling streamed count-report lines; returns the count and quarantine queries.

    Lines are parsed against the static key lists (a stream-static join). The count query
    keeps, per target key, the largest count seen on each side; the quarantine query appends
    skipped lines as they arrive.
    """
    split = reconcile.split_count_lines(lines, key_lists, settings, key_bound)
    bad = split.filter(F.col("reason").isNotNull()).select(*reconcile.QUARANTINE_COLUMNS)
    good = split.filter(F.col("reason").isNull())
    keyed = reconcile.render_parsed(good).withColumn(
        "db",
        F.when(F.col("side") == "source", replace_literal("db", settings.old_name, settings.new_name)).otherwise(
            F.col("db")
        ),
    )
    state = keyed.groupBy("db", "tbl", "part_spec").agg(
        F.max(F.when(F.col("side") == "source", F.col("row_count"))).alias("source_count"),
        F.max(F.when(F.col("side") == "target", F.col("row_count"))).alias("target_count"),
    )
    counts_writer = state.writeStream.outputMode("update").foreachBatch(batch_upsert(out_dir)).option(
        "checkpointLocation", f"{checkpoint}/counts"
    )
    bad_writer = bad.writeStream.outputMode("append").format("parquet").option("path", quarantine_dir).option(
        "checkpointLocation", f"{checkpoint}/quarantine"
    )
    if available_now:
        counts_writer = counts_writer.trigger(availableNow=True)
        bad_writer = bad_writer.trigger(availableNow=True)
    return counts_writer.start(), bad_writer.start()


def current_count_diff(spark: SparkSession, out_dir: str) -> DataFrame:
    """Keys whose latest source and target counts differ or that one side lacks."""
    state = latest_per_key(spark, out_dir, ["db", "tbl", "part_spec"], RECONCILE_STATE_SCHEMA)
    status = (
        F.when(F.col("target_count").isNull(), F.lit("missing_in_target"))
        .when(F.col("source_count").isNull(), F.lit("missing_in_source"))
        .when(F.col("source_count") != F.col("target_count"), F.lit("count_mismatch"))
    )
    return state.select(
        "db", "tbl", "part_spec", "source_count", "target_count", status.alias("status")
    ).filter(F.col("status").isNotNull())
