"""Three-way merge of catalogs that went on changing after a migration.

``base`` is the catalog as it was migrated, ``source`` and ``target`` are the two sides now. What
only the source changed becomes a statement for the target; what both changed differently is a
conflict, left to people. Objects are matched by ``tbl_id``, ``part_id`` and column name, so a
target catalog with ids or names of its own has to be brought to the source's first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import escape_value
from warehouse_migrate.operators import inventory, table_ddl
from warehouse_migrate.operators.statements import qualified_name
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog

KEY = ["kind", "tbl_id", "part_id", "column_name"]

#: Run order: names are freed before they are taken, and columns go last, with the whole list that stays.
STEPS = [
    "drop table", "add table", "alter table", "add column", "alter column", "drop column",
    "drop partition", "add partition", "alter partition",
]


def stored_tables(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """Kept tables that hold data, so no views."""
    return inventory.kept_tables(catalog, settings).where(~F.col("tbl_type").isin(*inventory.VIEW_TYPES))


def object_values(catalog: Catalog, settings: MigrationSettings) -> DataFrame:
    """``KEY``, ``value`` and ``place`` of each kept object: location of a table or partition, type of a column.

    A missing value is an empty string. ``place`` holds position and comment of a column.
    """
    most, count = settings.broadcast_max_rows, catalog.row_count("ms_tbls")
    tables = stored_tables(catalog, settings).select("tbl_id", "sd_id")
    sds = catalog.ms_sds.select("sd_id", "cd_id", "location")
    own = sds.join(bounded_broadcast(tables.select("sd_id").distinct(), most, count), "sd_id", "left_semi")
    located = tables.join(own, "sd_id", "left")
    columns = catalog.ms_columns.join(bounded_broadcast(located.select("tbl_id", "cd_id"), most, count), "cd_id")
    parts = catalog.ms_partitions.select("part_id", "tbl_id", "sd_id").join(
        bounded_broadcast(tables.select("tbl_id"), most, count), "tbl_id", "left_semi"
    )

    def rows(df: DataFrame, kind: str, value: str, part: Column, column: Column, place: Column) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), "tbl_id", part.cast("long").alias("part_id"), column.cast("string").alias("column_name"),
            F.coalesce(F.col(value), F.lit("")).alias("value"), place.cast("struct<idx:int,comment:string>").alias("place"),
        )

    none = F.lit(None)
    return (
        rows(located, "table", "location", none, none, none)
        .unionByName(rows(parts.join(sds, "sd_id", "left"), "partition", "location", F.col("part_id"), none, none))
        .unionByName(rows(columns, "column", "type_name", none, F.col("column_name"), F.struct("integer_idx", "comment")))
    )


def compared_states(base: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per object with its value on each side (null: absent) and ``action``.

    ``action`` is null where the source has nothing to bring to the target.
    """
    sides = {"base": base, "source": source, "target": target}
    rows = None
    for side, values in sides.items():
        values = values.withColumn("side", F.lit(side))
        rows = values if rows is None else rows.unionByName(values)
    states = rows.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in sides],
        # Of the sides that have the column, the last by name: the target, if it is one of them.
        F.max_by("place", "side").alias("place"),
    )
    b, s, t = (F.col(side) for side in sides)
    brought = ~s.eqNullSafe(b) & ~s.eqNullSafe(t)
    action = F.when(~b.eqNullSafe(t), "conflict").when(b.isNull(), "add").when(s.isNull(), "drop").otherwise("alter")
    return states.withColumn("action", F.when(brought, action))


def needed_changes(states: DataFrame, max_rows: int, tables_bound: int) -> DataFrame:
    """Rows of ``states`` with an action that isn't part of another one, and ``held``.

    A new table brings its columns, and a dropped one takes its columns and partitions along.
    ``held`` marks changes inside a table that the target lacks and no statement creates.
    """
    tables = states.where("kind = 'table'").select(
        "tbl_id", F.col("source").isNotNull().alias("_on_source"), F.col("target").isNotNull().alias("_on_target"),
        F.coalesce(F.col("action") == "add", F.lit(False)).alias("_added"),
    )
    changed = states.where("action IS NOT NULL").join(bounded_broadcast(tables, max_rows, tables_bound), "tbl_id")
    needed = F.when(F.col("kind") == "table", True).otherwise(
        ~((F.col("kind") == "column") & F.col("_added")) & (F.col("_on_source") | (F.col("action") == "conflict"))
    )
    held = (F.col("kind") != "table") & ~F.col("_on_target") & ~F.col("_added")
    return changed.where(needed).select(*states.columns, held.alias("held"))


def remaining_columns(states: DataFrame) -> DataFrame:
    """``tbl_id`` and ``column_list`` of tables that lose a column: all columns the target has after the merge."""
    columns = states.where("kind = 'column'")
    losing = columns.where("action = 'drop'").select("tbl_id").distinct()
    merged = F.when(F.col("action").isin("add", "alter", "drop"), F.col("source")).otherwise(F.col("target"))
    column = F.struct(F.col("place.idx").alias("idx"), F.col("column_name").alias("name"), merged.alias("type"), F.col("place.comment").alias("comment"))
    lists = columns.join(losing, "tbl_id", "left_semi").groupBy("tbl_id").agg(
        F.array_sort(F.collect_list(F.when(merged.isNotNull(), column))).alias("_columns")
    )
    return lists.select("tbl_id", table_ddl.column_list("_columns").alias("column_list"))


def changed_partition_specs(changes: DataFrame, source: Catalog, target: Catalog, settings: MigrationSettings) -> DataFrame:
    """``part_id`` and ``part_spec`` of the partitions to add, alter or drop."""
    found = None
    for catalog, actions in ((source, ("add", "alter")), (target, ("drop",))):
        ids = changes.where((F.col("kind") == "partition") & F.col("action").isin(*actions)).select("part_id")
        parts = catalog.ms_partitions.join(ids, "part_id", "left_semi")
        specs = inventory.partition_specs(
            inventory.partition_inventory(stored_tables(catalog, settings), catalog, settings, parts)
        ).select("part_id", "part_spec")
        found = specs if found is None else found.unionByName(specs)
    return found


def new_table_ddl(changes: DataFrame, source: Catalog, settings: MigrationSettings) -> DataFrame:
    """``tbl_id`` and full ``ddl`` of the tables to add, under target names and paths."""
    added = changes.where("kind = 'table' AND action = 'add'").select("tbl_id")
    parts = table_ddl.table_parts(
        source, stored_tables(source, settings).join(added, "tbl_id", "left_semi"), settings.broadcast_max_rows
    )
    rewrite = table_ddl.migration_rewrite(settings.old_uri, settings.new_uri, settings.old_name, settings.new_name)
    return table_ddl.render_table_ddl(parts, rewrite, keep=("tbl_id",)).select("tbl_id", F.col("statement").alias("ddl"))


def merge_statements(
    changes: DataFrame, states: DataFrame, source: Catalog, target: Catalog, settings: MigrationSettings
) -> DataFrame:
    """``changes`` with ``stage``, ``db``, ``tbl``, ``part_spec`` and ``statement`` for the target.

    Conflicts have no statement. What DDL can't express is a comment in the script: a table's last
    column can't be dropped, and a partition needs a value for each key and a location.
    """
    rewrite = table_ddl.migration_rewrite(settings.old_uri, settings.new_uri, settings.old_name, settings.new_name)
    names = None
    for catalog in (source, target):
        own = stored_tables(catalog, settings).select("tbl_id", rewrite(F.col("db")).alias("db"), rewrite(F.col("tbl")).alias("tbl"))
        names = own if names is None else names.unionByName(own.join(names.select("tbl_id"), "tbl_id", "left_anti"))
    bound = source.row_count("ms_tbls") + target.row_count("ms_tbls")
    small = [names, remaining_columns(states), new_table_ddl(changes, source, settings)]
    rows = changes
    for side in small:
        rows = rows.join(bounded_broadcast(side, settings.broadcast_max_rows, bound), "tbl_id", "left")
    rows = rows.join(changed_partition_specs(changes, source, target, settings), "part_id", "left")

    table = F.concat(F.lit("ALTER TABLE "), qualified_name())
    place = F.concat(F.lit("LOCATION '"), escape_value(rewrite(F.nullif("source", F.lit("")))), F.lit("'"))
    spec = F.concat(F.lit("PARTITION ("), F.col("part_spec"), F.lit(")"))
    column = table_ddl.quoted_name(F.col("column_name"))
    typed = F.concat(column, F.lit(" "), F.col("source"))
    text = {
        "drop table": F.concat(F.lit("DROP TABLE IF EXISTS "), qualified_name()),
        "add table": F.regexp_replace("ddl", ";$", ""),
        "alter table": F.concat(table, F.lit(" SET "), place),
        "add column": F.concat(table, F.lit(" ADD COLUMNS ("), typed, F.lit(")")),
        "alter column": F.concat(table, F.lit(" CHANGE COLUMN "), column, F.lit(" "), typed),
        "drop column": F.concat(table, F.lit(" REPLACE COLUMNS ("), F.nullif("column_list", F.lit("")), F.lit(")")),
        "drop partition": F.concat(table, F.lit(" DROP IF EXISTS "), spec),
        "add partition": F.concat(table, F.lit(" ADD IF NOT EXISTS "), spec, F.lit(" "), place),
        "alter partition": F.concat(table, F.lit(" "), spec, F.lit(" SET "), place),
    }
    step = F.concat_ws(" ", "action", "kind")
    statement, stage = F.lit(None).cast("string"), F.lit(None).cast("int")
    for number, name in reversed(list(enumerate(STEPS))):
        statement = F.when(step == name, text[name]).otherwise(statement)
        stage = F.when(step == name, number).otherwise(stage)
    by_hand = F.concat(F.lit("-- by hand: "), F.concat_ws(" ", step, F.col("part_id").cast("string"), "column_name"), F.lit(" of "), qualified_name())
    full = F.when(F.col("action") != "conflict", F.concat(F.coalesce(statement, by_hand), F.lit(";")))
    return rows.select(*changes.columns, stage.alias("stage"), "db", "tbl", "part_spec", full.alias("statement"))
