"""Storage settings per table: formats, SerDe with its properties, buckets and sort columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import replace_literal
from warehouse_migrate.operators.inventory import VIEW_TYPES
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog


def serde_properties(catalog: Catalog, serde_ids: DataFrame) -> DataFrame:
    """``serde_id`` and ``serde_props``, its (key, value) pairs sorted by key."""
    pair = F.struct(F.col("param_key").alias("key"), F.col("param_value").alias("value"))
    return catalog.ms_serde_params.join(serde_ids, "serde_id", "left_semi").groupBy("serde_id").agg(F.array_sort(F.collect_list(pair)).alias("serde_props"))


def ordered_names(relation: DataFrame, own: DataFrame, name: str, text: Column) -> DataFrame:
    """``sd_id`` and the texts of its columns by ``integer_idx``."""
    items = F.array_sort(F.collect_list(F.struct("integer_idx", text.alias("text"))))
    return relation.join(own, "sd_id", "left_semi").groupBy("sd_id").agg(items["text"].alias(name))


def storage_settings(catalog: Catalog, tables: DataFrame, settings: MigrationSettings) -> DataFrame:
    """One row per table (views left out) with all that a reader of its files needs, for the target.

    Names, locations and property values are relocated and renamed; column names and property
    keys are not. Descriptors are cut to the tables' own before any shuffle, since almost all of
    them belong to partitions.
    """
    bound = catalog.row_count("ms_tbls")
    tables = tables.where(~F.col("tbl_type").isin(*VIEW_TYPES))
    own = bounded_broadcast(tables.select("sd_id").distinct(), settings.broadcast_max_rows, bound)
    sds = catalog.ms_sds.join(own, "sd_id", "left_semi").select("sd_id", "serde_id", "location", "input_format", "output_format", "num_buckets")
    serde_ids = bounded_broadcast(sds.select("serde_id").distinct(), settings.broadcast_max_rows, bound)
    serdes = catalog.ms_serdes.join(serde_ids, "serde_id", "left_semi").select("serde_id", F.col("slib").alias("serde"))
    direction = F.when(F.col("order") == 0, " DESC").otherwise(" ASC")
    buckets = ordered_names(catalog.ms_bucketing_cols, own, "bucket_cols", F.col("bucket_col_name"))
    sorts = ordered_names(catalog.ms_sort_cols, own, "sort_cols", F.concat("column_name", direction))
    joined = (
        tables.join(sds, "sd_id", "left").join(serdes, "serde_id", "left").join(serde_properties(catalog, serde_ids), "serde_id", "left")
        .join(buckets, "sd_id", "left").join(sorts, "sd_id", "left")
    )

    def renamed(c: Column | str) -> Column:
        return replace_literal(c, settings.old_name, settings.new_name)

    def moved(c: Column | str) -> Column:
        return renamed(replace_literal(c, settings.old_uri, settings.new_uri))

    bucketed = F.col("num_buckets") > 0
    props = F.transform("serde_props", lambda p: F.struct(p["key"].alias("key"), moved(p["value"]).alias("value")))
    none = F.array().cast("array<string>")
    return joined.select(
        "tbl_id", renamed("db").alias("db"), renamed("tbl").alias("tbl"), moved("location").alias("location"), "input_format", "output_format", "serde",
        F.coalesce(props, F.array().cast("array<struct<key:string,value:string>>")).alias("serde_props"),
        F.when(bucketed, F.col("num_buckets")).alias("num_buckets"),
        *[F.coalesce(F.when(bucketed, F.col(c)), none).alias(c) for c in ("bucket_cols", "sort_cols")],
    )
