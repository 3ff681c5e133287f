"""Checks and summaries of the source catalog that a migration needs before it runs.

Partition relations are the large inputs; table-sized sides are broadcast behind a size check
(``bounded_broadcast``) so partitions are never shuffled by table, where one table may own a
large share of them. Folder relations (same folder, folder inside another) are found with
equi-joins on exact folder strings and their ancestors, never with range or cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import (
    DEFAULT_PARTITION,
    escape_path_name,
    like,
    replace_literal,
    strip_one_trailing_slash,
)
from warehouse_migrate.operators.inventory import INDEX_TABLE, TABLE_TYPES, VIEW_TYPES, filter_databases
from warehouse_migrate.session import checkpointed
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog

INTEGRITY_COLUMNS = ["relation", "id", "problem"]


def _problem(df: DataFrame, relation: str, id_col: str, problem: str) -> DataFrame:
    return df.select(
        F.lit(relation).alias("relation"), F.col(id_col).cast("long").alias("id"), F.lit(problem).alias("problem")
    )


def arity_mismatches(catalog: Catalog, max_rows: int) -> DataFrame:
    """Partitions whose set of value ordinals differs from their table's key ordinals.

    Sets are equal when both sizes equal the size of their intersection, so three counts per
    partition decide it: no per-partition collection of ordinals is needed.
    """
    keys = catalog.ms_partition_keys.select("tbl_id", F.col("integer_idx").alias("idx")).distinct()
    key_counts = keys.groupBy("tbl_id").agg(F.count(F.lit(1)).alias("nk"))
    parts = catalog.ms_partitions.select("part_id", "tbl_id")
    vals = catalog.ms_partition_key_vals.select("part_id", F.col("integer_idx").alias("idx")).distinct()
    per_val = vals.join(parts, "part_id").join(
        bounded_broadcast(keys.withColumn("_in_keys", F.lit(1)), max_rows, catalog.row_count("ms_partition_keys")), ["tbl_id", "idx"], "left"
    )
    val_counts = per_val.groupBy("part_id").agg(
        F.count(F.lit(1)).alias("nv"), F.count("_in_keys").alias("nboth")
    )
    full = (
        parts.join(val_counts, "part_id", "left")
        .join(bounded_broadcast(key_counts, max_rows, catalog.row_count("ms_partition_keys")), "tbl_id", "left")
        .fillna(0, subset=["nv", "nboth", "nk"])
    )
    bad = full.filter((F.col("nv") != F.col("nk")) | (F.col("nboth") != F.col("nk")))
    return _problem(bad, "ms_partitions", "part_id", "arity_mismatch")


def metastore_integrity_check(catalog: Catalog, max_rows: int = 1_000_000) -> DataFrame:
    """One row per (relation, id, problem) for broken references and partition arities."""
    dbs = catalog.ms_dbs.select("db_id")
    tbls = catalog.ms_tbls.select("tbl_id", "db_id", "sd_id")
    sds = catalog.ms_sds.select("sd_id")
    parts = catalog.ms_partitions.select("part_id", "tbl_id", "sd_id")
    vals = catalog.ms_partition_key_vals.select("part_id")
    checks = [
        _problem(tbls.join(dbs, "db_id", "left_anti"), "ms_tbls", "tbl_id", "missing_database"),
        _problem(tbls.join(sds, "sd_id", "left_anti"), "ms_tbls", "tbl_id", "missing_storage"),
        _problem(parts.join(tbls.select("tbl_id"), "tbl_id", "left_anti"), "ms_partitions", "part_id", "missing_table"),
        _problem(parts.join(sds, "sd_id", "left_anti"), "ms_partitions", "part_id", "missing_storage"),
        _problem(
            vals.join(parts.select("part_id"), "part_id", "left_anti"),
            "ms_partition_key_vals",
            "part_id",
            "missing_partition",
        ),
        arity_mismatches(catalog, max_rows),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.distinct()


def kept_partitions(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """Partitions of the given tables, with their table's names."""
    return catalog.ms_partitions.join(
        bounded_broadcast(tables.select("tbl_id", "db", "tbl"), max_rows, catalog.row_count("ms_tbls")), "tbl_id"
    )


def custom_partition_locations(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """Partitions stored outside ``<table location>/<part_name>``; folder discovery misses them."""
    sds = catalog.ms_sds.select("sd_id", "location")
    table_locs = tables.select("tbl_id", "db", "tbl", "sd_id").join(
        sds.withColumnRenamed("location", "table_location"), "sd_id", "left"
    ).drop("sd_id")
    parts = catalog.ms_partitions.select("part_id", "tbl_id", "sd_id", "part_name").join(
        bounded_broadcast(table_locs, max_rows, catalog.row_count("ms_tbls")), "tbl_id"
    )
    located = parts.join(sds, "sd_id").filter(F.col("location").isNotNull())
    standard = F.concat(F.col("table_location"), F.lit("/"), F.col("part_name"))
    custom = ~strip_one_trailing_slash("location").eqNullSafe(standard) | standard.isNull()
    return located.filter(custom).select("part_id", "db", "tbl", "part_name", "table_location", "location")


def unrelocated_locations(catalog: Catalog, tables: DataFrame, old_uri: str, max_rows: int) -> DataFrame:
    """Table and partition locations that do not contain the old URI, so relocation skips them."""
    sds = catalog.ms_sds.select("sd_id", "location")
    objs = tables.select(F.lit("table").alias("kind"), F.col("tbl_id").alias("id"), "db", "tbl", "sd_id").unionByName(
        kept_partitions(catalog, tables, max_rows).select(
            F.lit("partition").alias("kind"), F.col("part_id").alias("id"), "db", "tbl", "sd_id"
        )
    )
    located = objs.join(sds, "sd_id")
    return located.filter(F.col("location").isNotNull() & ~F.col("location").contains(old_uri)).select(
        "kind", "id", "db", "tbl", "location"
    )


def proper_ancestors(folder: Column) -> Column:
    """Every '/'-boundary prefix of a folder path, shorter than the path itself."""
    parts = F.split(folder, "/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )
    return F.filter(prefixes, lambda p: F.length(p) < F.length(folder))


def shared_partition_locations(catalog: Catalog, max_rows: int = 1_000_000) -> DataFrame:
    """Pairs of partitions with the same folder, or one inside the other's folder.

    Same folder: a self-join on the folder, limited to folders held more than once. Inside:
    each folder expands to its ancestor folders, which equi-join the folders themselves.
    Ancestors shallower than the shallowest folder cannot match and are dropped first (the
    scheme and host prefixes every path shares). The folder side is broadcast when the
    partition count is within ``max_rows``; otherwise it is a shuffle join where adaptive
    execution splits ancestors shared by many partitions (a big table's root folder).
    """
    located = catalog.ms_partitions.select("part_id", "sd_id").join(
        catalog.ms_sds.select("sd_id", "location"), "sd_id"
    ).filter(F.col("location").isNotNull())
    # Materialised once: the pair searches below read it several times.
    locs = checkpointed(
        located.select(
            "part_id",
            "location",
            strip_one_trailing_slash("location").alias("folder"),
        ).withColumn("_depth", F.size(F.split("folder", "/")))
    )
    shared = locs.groupBy("folder").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("folder")
    in_shared = locs.join(shared, "folder", "left_semi")
    a = in_shared.select("folder", "part_id", "location")
    b = in_shared.select("folder", F.col("part_id").alias("other_part_id"), F.col("location").alias("other_location"))
    same = a.join(b, "folder").filter(F.col("part_id") < F.col("other_part_id")).select(
        "part_id", "other_part_id", F.lit("same").alias("relation"), "location", "other_location"
    )
    min_depth = locs.agg(F.min("_depth")).collect()[0][0] or 0
    ancestors = locs.select(
        "part_id", "location", F.explode(F.array_distinct(proper_ancestors(F.col("folder")))).alias("above")
    ).filter(F.size(F.split("above", "/")) >= min_depth)
    others = locs.select(
        F.col("folder").alias("above"), F.col("part_id").alias("other_part_id"), F.col("location").alias("other_location")
    )
    others = bounded_broadcast(others, max_rows, catalog.row_count("ms_partitions"))
    inside = ancestors.join(others, "above").filter(F.col("part_id") != F.col("other_part_id")).select(
        "part_id", "other_part_id", F.lit("inside").alias("relation"), "location", "other_location"
    )
    return same.unionByName(inside)


def partitions_in_shared_folders(catalog: Catalog) -> DataFrame:
    """``part_id`` of partitions that share a folder with another, or lie in or around another's, without listing pairs."""
    located = catalog.ms_partitions.select("part_id", "sd_id").join(catalog.ms_sds.select("sd_id", "location"), "sd_id")
    locs = checkpointed(located.where("location IS NOT NULL").select("part_id", strip_one_trailing_slash("location").alias("folder")))
    folders = locs.groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    above = locs.select("part_id", F.explode(F.array_distinct(proper_ancestors(F.col("folder")))).alias("folder"))
    same = locs.join(folders.where("n > 1"), "folder", "left_semi")
    inside = above.join(folders, "folder", "left_semi")
    around = locs.join(above.select("folder").distinct(), "folder", "left_semi")
    return same.select("part_id").unionByName(inside.select("part_id")).unionByName(around.select("part_id")).distinct()


def rename_conflicts(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """Target names reached by two or more different source names, databases and tables."""
    selected = like("name", settings.pattern, settings.case_sensitive)
    renamed = replace_literal("name", settings.old_name, settings.new_name)
    dbs = catalog.ms_dbs.select(
        "db_id", "name", F.when(selected, renamed).otherwise(F.col("name")).alias("target"), selected.alias("_sel")
    )
    db_level = (
        dbs.groupBy("target")
        .agg(F.array_sort(F.collect_set("name")).alias("sources"))
        .filter(F.size("sources") > 1)
        .select(F.lit("database").alias("level"), F.col("target").alias("db"), F.lit(None).cast("string").alias("tbl"), "sources")
    )
    sel = dbs.filter("_sel").select("db_id", F.col("target").alias("db"))
    tbls = catalog.ms_tbls.select("db_id", "tbl_name").join(sel, "db_id").withColumn(
        "target", replace_literal("tbl_name", settings.old_name, settings.new_name)
    )
    tbl_level = (
        tbls.groupBy("db_id", "db", "target")
        .agg(F.array_sort(F.collect_set("tbl_name")).alias("sources"))
        .filter(F.size("sources") > 1)
        .select(F.lit("table").alias("level"), "db", F.col("target").alias("tbl"), "sources")
    )
    return db_level.unionByName(tbl_level)


def partition_stats_per_table(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """Per table with partitions: how many, how many distinct folders, first and last created."""
    parts = kept_partitions(catalog, tables, max_rows).join(
        catalog.ms_sds.select("sd_id", "location"), "sd_id", "left"
    )
    return parts.groupBy("tbl_id", "db", "tbl").agg(
        F.count(F.lit(1)).alias("n_partitions"),
        F.count_distinct("location").alias("n_locations"),
        F.timestamp_seconds(F.min("create_time")).alias("first_created"),
        F.timestamp_seconds(F.max("create_time")).alias("last_created"),
    )


def database_summary(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """Per selected database: tables by kind and registered partitions; empty ones with zeros."""
    dbs = filter_databases(catalog.ms_dbs, settings.pattern, settings.case_sensitive)
    t = F.col("tbl_type")
    part_counts = catalog.ms_partitions.groupBy("tbl_id").agg(F.count(F.lit(1)).alias("_parts"))
    tbls = catalog.ms_tbls.select("tbl_id", "db_id", "tbl_type").join(
        bounded_broadcast(dbs.select("db_id"), settings.broadcast_max_rows, catalog.row_count("ms_dbs")), "db_id", "left_semi"
    ).join(part_counts, "tbl_id", "left")
    per_db = tbls.groupBy("db_id").agg(
        F.count(F.when(t.isin(*TABLE_TYPES), 1)).alias("n_tables"),
        F.count(F.when(t.isin(*VIEW_TYPES), 1)).alias("n_views"),
        F.count(F.when(t == INDEX_TABLE, 1)).alias("n_indexes"),
        F.count(F.when(t.isNull() | ~t.isin(*TABLE_TYPES, *VIEW_TYPES, INDEX_TABLE), 1)).alias("n_other"),
        F.sum("_parts").alias("n_partitions"),
    )
    out = dbs.join(per_db, "db_id", "left")
    zeros = ["n_tables", "n_views", "n_indexes", "n_other", "n_partitions"]
    return out.select(
        "db_id", F.col("name").alias("db"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zeros]
    )


def column_lists(catalog: Catalog) -> DataFrame:
    """Each table's own columns: the column list of its storage descriptor."""
    own = catalog.ms_tbls.select("tbl_id", "sd_id").join(catalog.ms_sds.select("sd_id", "cd_id"), "sd_id")
    return own.join(catalog.ms_columns, "cd_id").select("tbl_id", "integer_idx", "column_name", "type_name")


def column_schema_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Columns (by table and ordinal) that one side lacks or whose name or type differ."""
    s = source.select("tbl_id", "integer_idx", F.col("column_name").alias("source_name"), F.col("type_name").alias("source_type"), F.lit(1).alias("_s"))
    t = target.select("tbl_id", "integer_idx", F.col("column_name").alias("target_name"), F.col("type_name").alias("target_type"), F.lit(1).alias("_t"))
    j = s.join(t, ["tbl_id", "integer_idx"], "full_outer")
    status = (
        F.when(F.col("_t").isNull(), F.lit("missing_in_target"))
        .when(F.col("_s").isNull(), F.lit("missing_in_source"))
        .when(
            ~F.col("source_name").eqNullSafe(F.col("target_name")) | ~F.col("source_type").eqNullSafe(F.col("target_type")),
            F.lit("changed"),
        )
    )
    return j.select(
        "tbl_id", "integer_idx", "source_name", "source_type", "target_name", "target_type", status.alias("status")
    ).filter(F.col("status").isNotNull())


def catalog_objects(tables: DataFrame, specs: DataFrame, settings: MigrationSettings) -> DataFrame:
    """Tables and partitions as ``(kind, db, tbl, part_spec)`` under their target names."""
    def ren(c: str) -> Column:
        return replace_literal(c, settings.old_name, settings.new_name).alias(c)

    t = tables.select(F.lit("table").alias("kind"), ren("db"), ren("tbl"), F.lit(None).cast("string").alias("part_spec"))
    p = specs.select(F.lit("partition").alias("kind"), ren("db"), ren("tbl"), "part_spec")
    return t.unionByName(p)


def catalog_diff(source_objects: DataFrame, target_objects: DataFrame) -> DataFrame:
    """Source objects with no match in the target (``part_spec`` null-safe), each once."""
    s = source_objects.distinct()
    t = target_objects.select(
        F.col("kind").alias("t_kind"), F.col("db").alias("t_db"), F.col("tbl").alias("t_tbl"),
        F.col("part_spec").alias("t_spec"),
    ).distinct()
    cond = (
        (F.col("kind") == F.col("t_kind"))
        & (F.col("db") == F.col("t_db"))
        & (F.col("tbl") == F.col("t_tbl"))
        & F.col("part_spec").eqNullSafe(F.col("t_spec"))
    )
    return s.join(t, cond, "left_anti")


def partition_name_mismatch(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """Partitions whose registered ``part_name`` disagrees with their key values.

    The expected name is ``k1=v1/k2=v2`` in key order, keys and values escaped as a partition
    folder name is, a null or empty value written as the default-partition token. A key
    without a value gives no expected name. On the target, folder discovery and tools that
    read ``part_name`` would see other values than the catalog holds.
    """
    table_keys = tables.select("tbl_id", "db", "tbl").join(
        catalog.ms_partition_keys.select("tbl_id", F.col("integer_idx").alias("idx"), F.col("pkey_name").alias("key")),
        "tbl_id",
    )
    parts = catalog.ms_partitions.select("part_id", "tbl_id", "part_name").join(
        bounded_broadcast(tables.select("tbl_id"), max_rows, catalog.row_count("ms_tbls")), "tbl_id", "left_semi"
    )
    per_key = parts.join(bounded_broadcast(table_keys, max_rows, catalog.row_count("ms_partition_keys")), "tbl_id")
    vals = catalog.ms_partition_key_vals.select(
        "part_id", F.col("integer_idx").alias("idx"), F.col("part_key_val").alias("value"), F.lit(True).alias("_has")
    )
    joined = per_key.join(vals, ["part_id", "idx"], "left")
    value_text = F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit(DEFAULT_PARTITION)).otherwise(
        escape_path_name("value")
    )
    piece = F.when(F.col("_has").isNotNull(), F.concat(escape_path_name("key"), F.lit("="), value_text))
    grouped = joined.groupBy("part_id").agg(
        *[F.first(c).alias(c) for c in ("db", "tbl", "part_name")],
        F.array_sort(F.collect_list(F.struct("idx", piece.alias("piece")))).alias("_pieces"),
    )
    complete = ~F.exists("_pieces", lambda p: p["piece"].isNull())
    expected = F.when(complete, F.array_join(F.transform("_pieces", lambda p: p["piece"]), "/"))
    out = grouped.select("part_id", "db", "tbl", "part_name", expected.alias("expected_name"))
    return out.filter(~F.col("part_name").eqNullSafe(F.col("expected_name")))


def custom_table_locations(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """Tables stored outside ``<database location>/<table name>``, the default layout.

    Such tables must keep an explicit LOCATION on the target. Views have no location and are
    not listed.
    """
    dbs = catalog.ms_dbs.select(F.col("name").alias("db"), F.col("db_location_uri").alias("db_location"))
    with_locs = (
        tables.select("tbl_id", "db", "tbl", "sd_id")
        .join(bounded_broadcast(dbs, max_rows, catalog.row_count("ms_dbs")), "db")
        .join(catalog.ms_sds.select("sd_id", "location"), "sd_id")
        .filter(F.col("location").isNotNull())
    )
    standard = F.concat(strip_one_trailing_slash("db_location"), F.lit("/"), F.col("tbl"))
    custom = ~strip_one_trailing_slash("location").eqNullSafe(standard)
    return with_locs.filter(custom).select("tbl_id", "db", "tbl", "db_location", "location")


def mixed_format_partitions(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """Partitions whose input format or SerDe differs from their table's.

    A copy or scan reads one format per table; partitions in another format need their own
    read. Nulls compare equal.
    """
    sds = catalog.ms_sds.select("sd_id", "serde_id", "input_format")
    serdes = catalog.ms_serdes.select("serde_id", "slib")
    table_fmt = (
        tables.select("tbl_id", "db", "tbl", "sd_id")
        .join(sds, "sd_id", "left")
        .join(serdes, "serde_id", "left")
        .select("tbl_id", "db", "tbl", F.col("input_format").alias("table_format"), F.col("slib").alias("table_serde"))
    )
    parts = catalog.ms_partitions.select("part_id", "tbl_id", "sd_id").join(
        bounded_broadcast(table_fmt, max_rows, catalog.row_count("ms_tbls")), "tbl_id"
    )
    located = parts.join(sds, "sd_id").join(bounded_broadcast(serdes, max_rows, catalog.row_count("ms_serdes")), "serde_id", "left")
    differs = ~F.col("input_format").eqNullSafe(F.col("table_format")) | ~F.col("slib").eqNullSafe(F.col("table_serde"))
    return located.filter(differs).select(
        "part_id", "db", "tbl", "table_format", F.col("input_format").alias("partition_format"),
        "table_serde", F.col("slib").alias("partition_serde"),
    )


def migration_size(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """Per table: registered partitions and the row count and bytes its statistics record.

    Statistics are the ``numRows`` and ``totalSize`` table properties (null when absent or not
    a number); they size copies before any data is read.
    """
    ids = bounded_broadcast(tables.select("tbl_id"), max_rows, catalog.row_count("ms_tbls"))
    params = catalog.ms_table_params.join(ids, "tbl_id", "left_semi").groupBy("tbl_id").agg(
        F.max(F.when(F.col("param_key") == "numRows", F.col("param_value").try_cast("long"))).alias("num_rows"),
        F.max(F.when(F.col("param_key") == "totalSize", F.col("param_value").try_cast("long"))).alias("total_bytes"),
    )
    parts = catalog.ms_partitions.join(ids, "tbl_id", "left_semi").groupBy("tbl_id").agg(
        F.count(F.lit(1)).alias("n_partitions")
    )
    return (
        tables.select("tbl_id", "db", "tbl", "tbl_type")
        .join(parts, "tbl_id", "left")
        .join(params, "tbl_id", "left")
        .select(
            "tbl_id", "db", "tbl", "tbl_type",
            F.coalesce(F.col("n_partitions"), F.lit(0)).cast("long").alias("n_partitions"),
            "num_rows", "total_bytes",
        )
    )
