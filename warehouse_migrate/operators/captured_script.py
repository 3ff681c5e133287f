"""The target's table and view script from DDL captured on the source.

A dump holds the statements of one database, whose ``db_id`` is the ``dump_id``. Locations and
names are rewritten for the target, but column names stay. Views follow what they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.ordering import with_position
from warehouse_migrate.functions.sql_text import LISTED, renamed_sql, scanned, tables_read
from warehouse_migrate.functions.text import like, replace_literal
from warehouse_migrate.operators.ddl_text import statement_lines
from warehouse_migrate.operators.views import reference_depths
from warehouse_migrate.settings import MigrationSettings

OPENING = "^CREATE (EXTERNAL TABLE|TABLE|VIEW) "
CREATED_NAME = r"^CREATE (?:EXTERNAL TABLE|TABLE|VIEW) (?:`[^`]*`\.)?`([^`]*)`"
#: One part of a dotted name.
NAME_PART = r"`(?:[^`]|``)*`|[^`.]+"


def renamed_table_line(line: Column, old: str, new: str) -> Column:
    """A line of table DDL, renamed but for a column name at its start."""
    column = F.regexp_extract(line, "^ *`[^`]*`", 0)
    return F.concat(column, replace_literal(F.substr(line, F.length(column) + 1), old, new))


def captured_ddl_script(lines: DataFrame, databases: DataFrame, settings: MigrationSettings) -> DataFrame:
    """``dump_id, line_no, seq, db, statement`` of every captured statement of the selected databases.

    ``seq`` is the run order. Views on a cycle, or reading one, come last.
    """
    old, new = settings.old_name, settings.new_name
    chosen = databases.where(like("name", settings.pattern, settings.case_sensitive)).select(F.col("db_id").alias("dump_id"), "name")
    found = statement_lines(lines, opening=OPENING).join(chosen, "dump_id")
    moved = found.withColumn("lines", F.transform("lines", lambda x: replace_literal(x, settings.old_uri, settings.new_uri)))
    is_view = F.element_at("lines", 1).startswith("CREATE VIEW ")
    moved = moved.select("*", is_view.alias("is_view"), F.array_join("lines", "\n").alias("text"))
    moved = moved.withColumn("pieces", F.when(F.col("is_view"), scanned(F.col("text"))))
    stored = with_position(moved, [F.col("dump_id"), F.col("line_no")], "tbl_id")

    created = stored.select(F.col("tbl_id").alias("ref_id"), F.lower("name").alias("db"), F.lower(F.regexp_extract("text", CREATED_NAME, 1)).alias("tbl"))
    reads = stored.where("is_view").select(F.col("tbl_id").alias("view_id"), "name", F.explode(tables_read(F.col("pieces"))).alias("read"))
    parts = F.transform(F.regexp_extract_all("read", F.lit(f"({NAME_PART})"), F.lit(1)), lambda part: F.lower(F.regexp_replace(part, "^`|`$", "")))
    reads = reads.select("view_id", "name", parts.alias("parts"))
    own = F.coalesce(F.try_element_at("parts", F.lit(-2)), F.lower("name"))
    edges = reads.select("view_id", own.alias("db"), F.try_element_at("parts", F.lit(-1)).alias("tbl")).join(created, ["db", "tbl"])
    depths = reference_depths(stored.select("tbl_id", "is_view"), edges.select("view_id", "ref_id").distinct())

    table_text = F.array_join(F.transform("lines", lambda x: renamed_table_line(x, old, new)), "\n")
    body = F.when(F.col("is_view"), renamed_sql(F.col("pieces"), old, new, kept=[LISTED])).otherwise(table_text)
    db = replace_literal("name", old, new)
    placed = stored.join(depths, "tbl_id", "left").select(
        "dump_id", "line_no", db.alias("db"), F.concat(F.lit("USE `"), db, F.lit("`; "), body, F.lit(";")).alias("statement"),
        F.when(F.col("is_view"), F.col("depth")).otherwise(0).alias("depth"),
    )
    ordered = with_position(placed, [F.col("depth").asc_nulls_last(), F.col("dump_id"), F.col("line_no")])
    return ordered.select("dump_id", "line_no", "seq", "db", "statement")
