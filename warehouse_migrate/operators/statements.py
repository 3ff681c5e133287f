"""Statement generation: one SQL statement per catalog object, rendered with ``concat``.

Every statement row has the shape ``stage, db, tbl, part_spec, statement, error``. Stages give
the run order of a migration script:

0 DDL request to run on the source, 1 database, 2 table, 3 view, 4 partition,
5 whole-table count query, 6 per-partition count query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.ordering import with_position
from warehouse_migrate.functions.text import escape_quote, escape_value, quote_ident

STATEMENT_COLUMNS = ["stage", "db", "tbl", "part_spec", "statement", "error"]

STAGE_SHOW_CREATE = 0
STAGE_DATABASE = 1
STAGE_TABLE = 2
STAGE_VIEW = 3
STAGE_PARTITION = 4
STAGE_TABLE_COUNT = 5
STAGE_PARTITION_COUNT = 6


def null_string() -> Column:
    return F.lit(None).cast("string")


def _stmt(stage: int, db: Column, tbl: Column, part_spec: Column, statement: Column, error: Column) -> list[Column]:
    return [
        F.lit(stage).cast("int").alias("stage"),
        db.alias("db"),
        tbl.alias("tbl"),
        part_spec.alias("part_spec"),
        statement.alias("statement"),
        error.alias("error"),
    ]


def create_database_ddl(dbs: DataFrame) -> DataFrame:
    """``CREATE DATABASE IF NOT EXISTS <db>;`` per database; the name only, no location."""
    text = F.concat(F.lit("CREATE DATABASE IF NOT EXISTS "), quote_ident("name"), F.lit(";"))
    return dbs.select(*_stmt(STAGE_DATABASE, F.col("name"), null_string(), null_string(), text, null_string()))


def qualified_name(db: str = "db", tbl: str = "tbl") -> Column:
    return F.concat(quote_ident(db), F.lit("."), quote_ident(tbl))


def show_create_statements(tables: DataFrame) -> DataFrame:
    """``SHOW CREATE TABLE <db>.<tbl>;`` per table or view, to capture DDL on the source."""
    text = F.concat(F.lit("SHOW CREATE TABLE "), qualified_name(), F.lit(";"))
    return tables.select(*_stmt(STAGE_SHOW_CREATE, F.col("db"), F.col("tbl"), null_string(), text, null_string()))


def add_partition_ddl(specs: DataFrame) -> DataFrame:
    """One ``ADD PARTITION ... LOCATION`` statement per partition, keeping ``part_id``.

    A partition with a null key value ('null_value') or a null location ('null_location') gets
    an error and no statement, so a script writer can refuse it.
    """
    text = F.concat(
        F.lit("USE "),
        quote_ident("db"),
        F.lit(";  ALTER TABLE "),
        quote_ident("tbl"),
        F.lit(" ADD PARTITION ("),
        F.col("part_spec"),
        F.lit(") LOCATION '"),
        escape_value("location"),
        F.lit("'; "),
    )
    error = (
        F.when(F.col("part_spec").isNull(), F.lit("null_value"))
        .when(F.col("location").isNull(), F.lit("null_location"))
        .otherwise(null_string())
    )
    return specs.select(
        "part_id",
        *_stmt(
            STAGE_PARTITION,
            F.col("db"),
            F.col("tbl"),
            F.col("part_spec"),
            F.when(error.isNull(), text).otherwise(null_string()),
            error,
        ),
    )


def _count_prefix() -> Column:
    return F.concat(
        F.lit("SELECT '"), escape_quote("db"), F.lit("', '"), escape_quote("tbl"), F.lit("', ")
    )


def table_count_queries(tables: DataFrame) -> DataFrame:
    """``SELECT '<db>', '<tbl>', COUNT(*) FROM <db>.<tbl>;`` per partitionless table."""
    text = F.concat(_count_prefix(), F.lit("COUNT(*) FROM "), qualified_name(), F.lit(";"))
    return tables.select(*_stmt(STAGE_TABLE_COUNT, F.col("db"), F.col("tbl"), null_string(), text, null_string()))


def partition_count_queries(key_lists: DataFrame) -> DataFrame:
    """One grouped, ordered count query per partitioned table, whatever its partition count."""
    k = F.col("key_list")
    text = F.concat(
        _count_prefix(),
        k,
        F.lit(", COUNT(*) FROM "),
        qualified_name(),
        F.lit(" GROUP BY "),
        k,
        F.lit(" ORDER BY "),
        k,
        F.lit(";"),
    )
    return key_lists.select(
        *_stmt(STAGE_PARTITION_COUNT, F.col("db"), F.col("tbl"), null_string(), text, null_string())
    )


def order_statements(stmts: DataFrame) -> DataFrame:
    """Number statements 1.. in run order: stage, db, tbl, part_spec, statement (nulls first).

    Strings compare by code point. The numbering is a distributed global sort, not a
    single-partition window.
    """
    order = [F.col(c).asc_nulls_first() for c in STATEMENT_COLUMNS[:5]]
    return with_position(stmts.select(*STATEMENT_COLUMNS), order, "seq")
