"""Jobs over the raw count reports of both sides of a migration.

The reports are the lines printed by the generated count queries (``count_lines``: one row per
line, with side, file name and line number). Parsing looks up each table's partition keys in
the catalog snapshot; skipped lines are written to a quarantine folder with their file name
and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.operators import drift, reconcile
from warehouse_migrate.session import checkpointed, run_folder
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import read_catalog
from warehouse_migrate.sources.reports import PARSED_REPORT_SCHEMA, read_count_report, read_side_report

DEFAULT = MigrationSettings()


def read_count_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return spark.read.schema(
        "report_id bigint, side string, file_name string, line_no int, line string"
    ).parquet(f"{snapshot_dir}/count_lines.parquet")


def parsed_counts(
    spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT, quarantine_path: str | None = None
) -> DataFrame:
    """Typed counts of both sides; skipped lines go to ``quarantine_path`` when given."""
    cat = read_catalog(spark, snapshot_dir)
    split = reconcile.split_count_lines(
        read_count_lines(spark, snapshot_dir), reconcile.catalog_key_lists(cat), settings, cat.row_count("ms_tbls")
    )
    if quarantine_path is not None:
        # Parse once: the quarantine and the counts both come from the stored split lines.
        split = checkpointed(split)
        reconcile.quarantined(split).write.mode("errorifexists").parquet(quarantine_path)
    return reconcile.counts_from_split(split)


def parse_count_reports(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Both sides' report lines as typed per-table and per-partition counts.

    Lines that are not counts are quarantined in a new folder below the checkpoint folder.
    """
    return parsed_counts(spark, snapshot_dir, settings, run_folder(spark, "count-quarantine"))


def _stored_sides(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings) -> tuple[DataFrame, DataFrame]:
    """Parse, quarantine, write each side's counts as a report, and read both reports back."""
    folder = run_folder(spark, "count-reports")
    counts = parsed_counts(spark, snapshot_dir, settings, f"{folder}/quarantine")
    # One job writes both reports, one folder per side.
    write_side_reports(counts, f"{folder}/reports")
    return (
        read_side_report(spark, f"{folder}/reports", "source"),
        read_side_report(spark, f"{folder}/reports", "target"),
    )


def write_side_reports(counts: DataFrame, path: str) -> None:
    """Write parsed counts as one report folder per side (``side=source``, ``side=target``)."""
    counts.select("side", "db", "tbl", "part_spec", "row_count").write.mode("errorifexists").partitionBy(
        "side"
    ).parquet(path)


def table_count_diff(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Tables whose whole-table counts differ or that exist on one side only."""
    counts = parsed_counts(spark, snapshot_dir, settings)
    return reconcile.table_count_diff(reconcile.side(counts, "source"), reconcile.side(counts, "target"), settings)


def partition_count_diff(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Partitions whose counts differ or that exist on one side only."""
    counts = parsed_counts(spark, snapshot_dir, settings)
    return reconcile.partition_count_diff(reconcile.side(counts, "source"), reconcile.side(counts, "target"), settings)


def reconcile_count_reports(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Every table and partition whose counts differ between the two sides' reports."""
    source, target = _stored_sides(spark, snapshot_dir, settings)
    return reconcile.count_diff(source, target, settings)


def count_report_roundtrip(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Parsed counts written as one report per side and read back with the declared schema."""
    folder = run_folder(spark, "count-roundtrip")
    counts = parsed_counts(spark, snapshot_dir, settings)
    write_side_reports(counts, folder)
    return read_count_report(spark, folder, PARSED_REPORT_SCHEMA).select(*reconcile.PARSED_COLUMNS)


def source_partition_counts(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings) -> DataFrame:
    counts = parsed_counts(spark, snapshot_dir, settings)
    return counts.filter((F.col("side") == "source") & F.col("part_spec").isNotNull())


def partition_key_skew(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Per partitioned source table: partitions, rows, and the largest partition's share."""
    counts = source_partition_counts(spark, snapshot_dir, settings)
    agg = counts.groupBy("db", "tbl").agg(
        F.count(F.lit(1)).alias("n_partitions"),
        F.sum("row_count").cast("long").alias("total_rows"),
        F.max("row_count").alias("max_rows"),
    )
    share = F.when(F.col("total_rows") == 0, F.lit(None)).otherwise(F.col("max_rows") / F.col("total_rows"))
    return agg.withColumn("max_share", share.cast("double"))


def partition_size_quantiles(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Spread of source partition sizes: exact count and maximum, approximate percentiles.

    ``percentile_approx`` keeps a bounded sketch per task (accuracy 10000, a rank error under
    0.01% of n), so the summary never gathers the counts in one place.
    """
    counts = source_partition_counts(spark, snapshot_dir, settings)
    q = F.percentile_approx("row_count", [0.5, 0.9, 0.99], 10000)
    agg = counts.agg(
        F.count(F.lit(1)).alias("n"),
        q.alias("_q"),
        F.max("row_count").alias("max_rows"),
    )
    return agg.select(
        F.col("n").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_rows").cast("long"),
    )


def count_drift_anomalies(spark: SparkSession, snapshot_dir: str, settings: MigrationSettings = DEFAULT) -> DataFrame:
    """Partitions and tables whose source-target count gap is anomalous for their table."""
    counts = parsed_counts(spark, snapshot_dir, settings)
    return drift.count_drift_anomalies(reconcile.side(counts, "source"), reconcile.side(counts, "target"), settings)
