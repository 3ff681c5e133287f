"""Count reports: parse raw report lines and compare the two sides of a migration.

Raw report lines are what the count queries print: tab-separated ``db, tbl, values..., count``.
Parsing needs each table's partition keys, a catalog-sized lookup that is broadcast behind a
size check, so the report lines (one per partition and side) are never shuffled by table.

Comparison is a full outer join on ``(db, tbl, part_spec)`` with a null-safe ``part_spec``,
after renaming the source databases to their target names. Counts are one row per partition,
so the join keys carry no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import DEFAULT_PARTITION, escape_value, replace_literal
from warehouse_migrate.operators.inventory import partition_key_lists
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog

DIFF_COLUMNS = ["db", "tbl", "part_spec", "source_count", "target_count", "status"]
PARSED_COLUMNS = ["side", "db", "tbl", "part_spec", "row_count"]
QUARANTINE_COLUMNS = ["side", "file_name", "line_no", "line", "reason"]

REPORT_FILE_SUFFIXES = ("count_part.txt", "count_non_part.txt")
# Text a report prints for a null key value.
NULL_TEXT = "NULL"
# The count field: digits only. It must also fit a 64-bit integer.
COUNT_FIELD = r"^[0-9]+\z"


def catalog_key_lists(catalog: Catalog) -> DataFrame:
    """Key names in ordinal order for every keyed table of the whole catalog, by names."""
    tables = catalog.ms_tbls.select("tbl_id", "db_id", F.col("tbl_name").alias("tbl")).join(
        catalog.ms_dbs.select("db_id", F.col("name").alias("db")), "db_id"
    )
    keys = catalog.ms_partition_keys.select(
        "tbl_id", F.col("integer_idx").alias("idx"), F.col("pkey_name").alias("key")
    )
    part_keys = tables.join(keys, "tbl_id").withColumn("tbl_type", F.lit(None).cast("string"))
    return partition_key_lists(part_keys).select("db", "tbl", "keys").dropDuplicates(["db", "tbl"])


def split_count_lines(
    lines: DataFrame, key_lists: DataFrame, settings: MigrationSettings, key_bound: int | None = None
) -> DataFrame:
    """Each report line with its fields, the matched table's keys and the reason it is skipped.

    ``key_bound`` is an upper bound on the rows of ``key_lists`` (the catalog's table count).
    """
    relevant = lines.filter(
        F.col("file_name").endswith(REPORT_FILE_SUFFIXES[0]) | F.col("file_name").endswith(REPORT_FILE_SUFFIXES[1])
    )
    fields = F.split(F.col("line"), "\t", -1)
    n = F.size("_f")
    parts = relevant.select(
        "side", "file_name", "line_no", "line", fields.alias("_f")
    ).select(
        "*",
        F.get("_f", 0).alias("db"),
        F.get("_f", 1).alias("tbl"),
        F.element_at("_f", -1).alias("_count"),
        F.when(n >= 3, F.slice("_f", 3, n - 3)).alias("_values"),
    )
    # Target lines carry renamed databases; look their keys up under the source name.
    lookup_db = F.when(
        F.col("side") == "target", replace_literal("db", settings.new_name, settings.old_name)
    ).otherwise(F.col("db"))
    keyed = parts.withColumn("_lookup_db", lookup_db)
    lookup = bounded_broadcast(
        key_lists.select(F.col("db").alias("_lookup_db"), F.col("tbl").alias("_ktbl"), "keys"),
        settings.broadcast_max_rows,
        key_bound,
    )
    joined = keyed.join(
        lookup, (keyed["_lookup_db"] == lookup["_lookup_db"]) & (keyed["tbl"] == lookup["_ktbl"]), "left"
    ).drop(lookup["_lookup_db"])
    keys = F.coalesce(F.col("keys"), F.array().cast("array<string>"))
    reason = (
        F.when(F.trim(F.col("line")) == "", F.lit("empty"))
        .when(n < 3, F.lit("too_few_fields"))
        .when(~F.col("_count").rlike(COUNT_FIELD) | F.col("_count").try_cast("long").isNull(), F.lit("bad_count"))
        .when(F.size("_values") != F.size(keys), F.lit("value_count_mismatch"))
    )
    return joined.select(
        "side", "file_name", "line_no", "line", "db", "tbl", "_count", "_values", keys.alias("keys"), reason.alias("reason")
    )


def render_parsed(good: DataFrame) -> DataFrame:
    """``side, db, tbl, part_spec, row_count`` of well-formed split lines, one row per line.

    A value printed as NULL stands for the default partition.
    """
    pairs = F.arrays_zip(F.col("keys").alias("key"), F.col("_values").alias("value"))
    rendered = F.array_join(
        F.transform(
            pairs,
            lambda p: F.concat(
                p["key"],
                F.lit("='"),
                escape_value(F.when(p["value"] == NULL_TEXT, F.lit(DEFAULT_PARTITION)).otherwise(p["value"])),
                F.lit("'"),
            ),
        ),
        ",",
    )
    part_spec = F.when(F.size("keys") == 0, F.lit(None).cast("string")).otherwise(rendered)
    return good.select(
        "side", "db", "tbl", part_spec.alias("part_spec"), F.col("_count").cast("long").alias("row_count")
    )


def parse_count_reports(
    lines: DataFrame, key_lists: DataFrame, settings: MigrationSettings, key_bound: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed counts ``(side, db, tbl, part_spec, row_count)`` and the quarantined lines.

    One row per distinct key per side; repeated identical lines count once, and differing
    counts for one key keep the largest.
    """
    split = split_count_lines(lines, key_lists, settings, key_bound)
    return counts_from_split(split), quarantined(split)


def quarantined(split: DataFrame) -> DataFrame:
    """Split lines that are not counts, with the reason."""
    return split.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def counts_from_split(split: DataFrame) -> DataFrame:
    """One count per (side, db, tbl, part_spec) from split lines, the largest when they differ."""
    good = split.filter(F.col("reason").isNull())
    counts = render_parsed(good).groupBy("side", "db", "tbl", "part_spec").agg(F.max("row_count").alias("row_count"))
    return counts.select(*PARSED_COLUMNS)


def count_diff(source: DataFrame, target: DataFrame, settings: MigrationSettings | None = None) -> DataFrame:
    """Keys whose counts differ or exist on one side only, after renaming source databases.

    Inputs have ``db, tbl, part_spec, row_count``; ``part_spec`` may be null and matches null.
    """
    src = source
    if settings is not None and settings.renames:
        src = src.withColumn("db", replace_literal("db", settings.old_name, settings.new_name))
    s = src.select(
        F.col("db").alias("s_db"), F.col("tbl").alias("s_tbl"), F.col("part_spec").alias("s_spec"),
        F.col("row_count").alias("source_count"),
    )
    t = target.select(
        F.col("db").alias("t_db"), F.col("tbl").alias("t_tbl"), F.col("part_spec").alias("t_spec"),
        F.col("row_count").alias("target_count"),
    )
    cond = (F.col("s_db") == F.col("t_db")) & (F.col("s_tbl") == F.col("t_tbl")) & F.col("s_spec").eqNullSafe(
        F.col("t_spec")
    )
    joined = s.join(t, cond, "full_outer")
    in_source = F.col("s_db").isNotNull()
    in_target = F.col("t_db").isNotNull()
    status = (
        F.when(~in_target, F.lit("missing_in_target"))
        .when(~in_source, F.lit("missing_in_source"))
        .when(~F.col("source_count").eqNullSafe(F.col("target_count")), F.lit("count_mismatch"))
    )
    return joined.select(
        F.coalesce("t_db", "s_db").alias("db"),
        F.coalesce("t_tbl", "s_tbl").alias("tbl"),
        F.when(in_target, F.col("t_spec")).otherwise(F.col("s_spec")).alias("part_spec"),
        F.col("source_count").cast("long"),
        F.col("target_count").cast("long"),
        status.alias("status"),
    ).filter(F.col("status").isNotNull())


def table_count_diff(source: DataFrame, target: DataFrame, settings: MigrationSettings | None = None) -> DataFrame:
    """Whole-table rows (null ``part_spec``) whose counts differ or exist on one side only."""
    def tables_only(df: DataFrame) -> DataFrame:
        return df.filter(F.col("part_spec").isNull())

    return count_diff(tables_only(source), tables_only(target), settings)


def partition_count_diff(source: DataFrame, target: DataFrame, settings: MigrationSettings | None = None) -> DataFrame:
    """Partition rows whose counts differ or exist on one side only."""
    def partitions_only(df: DataFrame) -> DataFrame:
        return df.filter(F.col("part_spec").isNotNull())

    return count_diff(partitions_only(source), partitions_only(target), settings)


def side(counts: DataFrame, name: str) -> DataFrame:
    return counts.filter(F.col("side") == name).select("db", "tbl", "part_spec", "row_count")
