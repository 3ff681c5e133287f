"""Rows that a target has not shown in time, while source and target both keep receiving rows.

A join of two streams forgets rows behind its watermark, and a row that arrives late would be
lost or wrongly reported. Here the keys of both streams are stored by event day instead, and only
days that new rows or the passing of time have touched are compared again. So the result doesn't
depend on order or size of the batches, and no state grows in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.session import checkpointed
from warehouse_migrate.sources.warehouse import path_exists
from warehouse_migrate.streaming.sinks import batch_upsert

#: Files that one batch writes for one day at most, so that a day with most of the rows is written by many tasks.
FILES_PER_DAY = 16
MOST_DAYS = 100_000


def start_row_ledger(source: DataFrame, target: DataFrame, key: str, event: str, shown: str, patience: str, folder: str) -> StreamingQuery:
    """Start storing ``key`` and ``event`` of both streams below ``folder``, each batch exactly once.

    A target row is in time if its ``shown`` is at most ``patience`` (an interval such as
    '2 days') after its ``event``; others don't count. Rows without key or event time are never due.
    """
    in_time = F.col(shown) <= F.col(event) + F.expr(f"INTERVAL {patience}")
    both = source.select(key, event, F.lit(True).alias("on_source")).unionByName(
        target.where(in_time).select(key, event, F.lit(False).alias("on_source"))
    )
    rows = both.where(F.col(key).isNotNull() & F.col(event).isNotNull()).withColumn("day", F.to_date(event))

    def spread(batch: DataFrame) -> DataFrame:
        return batch.repartition("day", F.pmod(F.hash(key), F.lit(FILES_PER_DAY)))

    writer = rows.writeStream.foreachBatch(batch_upsert(f"{folder}/rows", spread, ["day"]))
    return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


def list_unshown(spark: SparkSession, key: str, event: str, schema: str, patience: str, folder: str) -> None:
    """Bring the list of unshown rows up to date with everything that ``start_row_ledger`` has stored.

    A row is due once ``patience`` has passed since its event, by the latest event of the source.
    Of the stored rows only new batches are read, and then the days that have new rows or were
    not wholly due before. A stopped run leaves no trace: its rows count only once its days are noted.
    """
    if not path_exists(spark, f"{folder}/rows"):
        return
    rows = spark.read.schema(f"{schema}, on_source boolean, batch_id bigint, day date").parquet(f"{folder}/rows")
    noted = compared_days(spark, folder)
    before = noted.agg(F.max("batch").alias("batch"), F.max("latest").alias("latest")).first()
    added = rows.where(F.col("batch_id") > (-1 if before.batch is None else before.batch)).groupBy("day").agg(
        F.max("batch_id").alias("batch"), F.max(F.when(F.col("on_source"), F.col(event))).alias("latest")
    )
    added = checkpointed(added)
    now = added.agg(F.max("batch").alias("batch"), F.max("latest").alias("latest")).first()
    latest = max((time for time in (before.latest, now.latest) if time is not None), default=None)
    if now.batch is None or latest is None:
        return
    run, latest = uuid.uuid4().hex, F.lit(latest).cast("timestamp_ntz")
    due = latest - F.expr(f"INTERVAL {patience}")
    days = added.select("day").union(noted.where("NOT whole").select("day")).distinct()
    days = checkpointed(days.select(
        "day", F.lit(now.batch).cast("long").alias("batch"), latest.alias("latest"),
        (F.date_add("day", 1) <= F.to_date(due)).alias("whole"), F.lit(run).alias("run"),
    ))
    touched = rows.join(bounded_broadcast(days.select("day"), MOST_DAYS), "day", "left_semi").where(F.col(event) < due)
    unshown = touched.groupBy(key, event).agg(F.min("on_source").alias("_unshown")).where("_unshown")
    unshown.select(key, event, F.to_date(event).alias("day")).write.parquet(f"{folder}/unshown/run={run}")
    days.coalesce(1).write.parquet(f"{folder}/days/{run}")


def compared_days(spark: SparkSession, folder: str) -> DataFrame:
    """The last comparison of each day: its ``run``, the last ``batch`` and ``latest`` event by then, and whether the day was wholly due."""
    schema = "day date, batch bigint, latest timestamp_ntz, whole boolean, run string"
    if not path_exists(spark, f"{folder}/days"):
        return spark.createDataFrame([], schema)
    noted = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/days")
    return noted.groupBy("day").agg(F.max(F.struct("batch", "latest", "whole", "run")).alias("last")).select("day", "last.*")


def unshown_rows(spark: SparkSession, key: str, event: str, schema: str, folder: str) -> DataFrame:
    """The current list: distinct ``key`` and ``event`` of due source rows that the target hasn't shown in time."""
    if not path_exists(spark, f"{folder}/days"):
        return spark.createDataFrame([], schema)
    listed = spark.read.schema(f"{schema}, day date, run string").parquet(f"{folder}/unshown")
    current = compared_days(spark, folder).select("day", "run")
    return listed.join(bounded_broadcast(current, MOST_DAYS), ["day", "run"], "left_semi").select(key, event)
