"""Which folders to copy to the target's storage, and where to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import replace_literal
from warehouse_migrate.operators.catalog_checks import proper_ancestors
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog


def without_trailing_slashes(path: Column) -> Column:
    return F.regexp_replace(path, "/+$", "")


def storage_locations(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """``tbl_id, location`` of the given tables and of their registered partitions; nulls are left out."""
    bound = catalog.row_count("ms_tbls")
    ids = bounded_broadcast(tables.select("tbl_id").distinct(), max_rows, bound)
    own = tables.select("tbl_id", "sd_id")
    parts = catalog.ms_partitions.join(ids, "tbl_id", "left_semi").select("tbl_id", "sd_id")
    return own.unionByName(parts).join(catalog.ms_sds.select("sd_id", "location"), "sd_id").where("location IS NOT NULL").select("tbl_id", "location")


def folder_copy_list(catalog: Catalog, tables: DataFrame, settings: MigrationSettings) -> DataFrame:
    """``source_location, target_location`` of every folder that needs a copy of its own.

    A folder is left out if it stays where it is, or if copying a folder above it already puts it
    in its place. That fails where renaming changes the path below the upper folder, or where the
    two move to different hosts. Each folder is looked up by the folders above it, so no path is
    compared with all others.
    """
    moved = replace_literal(replace_literal("location", settings.old_uri, settings.new_uri), settings.old_name, settings.new_name)
    found = storage_locations(catalog, tables, settings.broadcast_max_rows)
    folders = found.select(without_trailing_slashes(F.col("location")).alias("source_location"), without_trailing_slashes(moved).alias("target_location")).distinct()
    above = folders.select("source_location", "target_location", F.explode(proper_ancestors(F.col("source_location"))).alias("upper"))
    rest = F.substr("source_location", F.length("upper") + 1)
    # A copy of the upper folder serves this one only if both paths end in the same rest.
    above = above.where(F.endswith("target_location", rest)).select(
        "source_location", "upper", F.left("target_location", F.length("target_location") - F.length(rest)).alias("upper_target")
    )
    upper = folders.select(F.col("source_location").alias("upper"), F.col("target_location").alias("upper_target"))
    served = above.join(upper, ["upper", "upper_target"], "left_semi").select("source_location")
    return folders.where("source_location <> target_location").join(served, "source_location", "left_anti")
