"""Counts of all tables of a warehouse that keeps its rows in one relation.

``warehouse_rows`` holds the rows of both sides: ``side``, ``tbl_id`` (the source table) and
``key_vals`` (the partition values in key order). One scan counts every table, partial counts are
combined before the shuffle, and the counts are stored before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import partition_value, replace_literal
from warehouse_migrate.operators import inventory, row_sketch
from warehouse_migrate.operators.profiles import compared_profiles, merged_profiles, partition_profiles
from warehouse_migrate.plans.catalog_jobs import count_batches
from warehouse_migrate.plans.warehouse_jobs import TRANSFERS_DB, TRANSFERS_TBL, transfers
from warehouse_migrate.session import checkpointed, run_folder
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import read_catalog

DEFAULT = MigrationSettings()


def read_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return spark.read.schema("side string, tbl_id bigint, key_vals array<string>").parquet(f"{warehouse_dir}/warehouse_rows.parquet")


def partition_of(key_vals: str) -> Column:
    """Partition values as a Hive write names them; a null list stays null."""
    return F.transform(key_vals, partition_value)


def validate_warehouse(spark: SparkSession, warehouse_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Every table or partition count that differs between source and target.

    Tables without registered partitions are counted whole, 0 when empty; the others per partition
    found in their rows. An empty side is a result, not an error.
    """
    cat = read_catalog(spark, warehouse_dir)
    bound = cat.row_count("ms_tbls")
    parted = inventory.partitioned_table_ids(cat).withColumn("parted", F.lit(True))
    kept = inventory.kept_tables(cat, settings).select("tbl_id", "db", "tbl").join(parted, "tbl_id", "left")
    tables = bounded_broadcast(kept.select("tbl_id", "parted").distinct(), settings.broadcast_max_rows, bound)
    rows = read_rows(spark, warehouse_dir).where(F.col("side").isin("source", "target")).join(tables, "tbl_id")
    found = rows.select("side", "tbl_id", F.when(F.col("parted"), partition_of("key_vals")).alias("key_vals"), F.lit(1).alias("n"))
    whole = kept.where("parted IS NULL").select("tbl_id").distinct()
    empty = whole.select(F.explode(F.array(F.lit("source"), F.lit("target"))).alias("side"), "tbl_id", F.lit(None).cast("array<string>").alias("key_vals"), F.lit(0).alias("n"))
    counts = found.unionByName(empty).groupBy("side", "tbl_id", "key_vals").agg(F.sum("n").alias("row_count"))
    folder = run_folder(spark, "warehouse-counts")
    counts.write.mode("errorifexists").partitionBy("side").parquet(folder)
    stored = spark.read.schema(counts.schema).parquet(folder)

    def count_of(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("row_count"))).alias(f"{side}_count")

    compared = stored.groupBy("tbl_id", "key_vals").agg(count_of("source"), count_of("target"))
    differing = compared.where("NOT source_count <=> target_count").join(bounded_broadcast(kept.drop("parted"), settings.broadcast_max_rows, bound), "tbl_id")
    status = F.when(F.col("target_count").isNull(), "missing_in_target").when(F.col("source_count").isNull(), "missing_in_source").otherwise("count_mismatch")
    names = [replace_literal(c, settings.old_name, settings.new_name).alias(c) for c in ("db", "tbl")]
    return differing.select("tbl_id", *names, "key_vals", "source_count", "target_count", status.alias("status"))


def batched_partition_counts(spark: SparkSession, warehouse_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Rows per partition of every source table with registered partitions, one stored report per count batch."""
    cat = read_catalog(spark, warehouse_dir)
    batches = count_batches(spark, warehouse_dir, settings).select("batch", "tbl_id", "db", "tbl")
    counted = batches.join(inventory.partitioned_table_ids(cat), "tbl_id", "left_semi")
    counted = bounded_broadcast(counted, settings.broadcast_max_rows, cat.row_count("ms_tbls"))
    ledger = counted.where((F.col("db") == TRANSFERS_DB) & (F.col("tbl") == TRANSFERS_TBL)).select("tbl_id")
    keyed = transfers(spark, warehouse_dir).select(F.array("ds", "region").alias("key_vals"))
    rows = read_rows(spark, warehouse_dir).where("side = 'source'").select("tbl_id", "key_vals")
    # One table at most has this name, so each of its rows is paired once.
    rows = rows.unionByName(keyed.join(F.broadcast(ledger.limit(1)), F.lit(True)).select("tbl_id", "key_vals"))
    counts = rows.select("tbl_id", partition_of("key_vals").alias("key_vals")).groupBy("tbl_id", "key_vals").agg(F.count(F.lit(1)).alias("row_count"))
    report = counts.join(counted, "tbl_id").select("batch", "tbl_id", "db", "tbl", "key_vals", "row_count")
    folder = run_folder(spark, "batched-counts")
    report.write.mode("errorifexists").partitionBy("batch").parquet(folder)
    return spark.read.schema(report.schema).parquet(folder).select(*report.columns)


def stored_column_profiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Amounts of every partition and table on both sides, from profiles stored per side.

    Changed amounts show in the extremes and the median even where row counts agree.
    """
    schema = "side string, tbl_id bigint, key_vals array<string>, amount decimal(12,2)"
    rows = spark.read.schema(schema).parquet(f"{warehouse_dir}/warehouse_rows.parquet")
    rows = rows.select("side", "tbl_id", partition_of("key_vals").alias("key_vals"), "amount")
    profiles = partition_profiles(rows, ["side", "tbl_id", "key_vals"], "amount")
    folder = run_folder(spark, "column-profiles")
    profiles.write.mode("errorifexists").partitionBy("side").parquet(folder)
    stored = spark.read.schema(profiles.schema).parquet(folder)
    whole = merged_profiles(stored, ["side", "tbl_id"]).select("*", F.lit("table").alias("scope"), F.lit(None).cast("array<string>").alias("key_vals"))
    every = stored.withColumn("scope", F.lit("partition")).unionByName(whole)
    return compared_profiles(every, ["scope", "tbl_id", "key_vals"])


def sketch_row_diff(spark: SparkSession, warehouse_dir: str, parts: int = 1) -> DataFrame:
    """The row ids whose rows differ between the sides, from one stored summary per side.

    If the summaries turn out too small, they are made anew with eight times as many parts.
    """
    schema = "side string, tbl_id bigint, row_id bigint, key_vals array<string>, amount decimal(12,2), note string"
    rows = spark.read.schema(schema).parquet(f"{warehouse_dir}/warehouse_rows.parquet")
    # A copy turns empty key values into nulls.
    rows = rows.withColumn("key_vals", F.transform("key_vals", lambda v: F.coalesce(v, F.lit(""))))
    sides = [checkpointed(row_sketch.items(rows.where(F.col("side") == side).drop("side"), "tbl_id", "row_id")) for side in ("source", "target")]
    while True:
        summaries = [checkpointed(row_sketch.summary(side, parts)) for side in sides]
        try:
            found = row_sketch.differing_rows(checkpointed(row_sketch.differing_items(*summaries)))
            return found.select(F.col("id").alias("tbl_id"), F.col("sub_id").alias("row_id"), "status")
        except row_sketch.SummaryTooSmall:
            parts *= 8
