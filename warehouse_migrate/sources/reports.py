"""Report and script sinks.

Count reports are stored as Parquet with a declared schema, so nulls, quotes, tabs and 64-bit
counts survive unchanged and a reader never infers types. Scripts are headerless text, one
statement per line, written from a globally sorted DataFrame: Spark names part files in
partition order, so reading the files by name gives the statements back in run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warehouse_migrate.functions.ordering import with_position

COUNT_REPORT_SCHEMA = "db string, tbl string, part_spec string, row_count bigint"
PARSED_REPORT_SCHEMA = "side string, db string, tbl string, part_spec string, row_count bigint"
SCRIPT_ORDER = ["stage", "db", "tbl", "part_spec", "statement"]


def write_count_report(counts: DataFrame, path: str, schema: str = COUNT_REPORT_SCHEMA) -> None:
    """Write one side's counts; fails if the report already exists."""
    fields = StructType.fromDDL(schema).fields
    counts.select(*[F.col(f.name).cast(f.dataType) for f in fields]).write.mode("errorifexists").parquet(path)


def read_count_report(spark: SparkSession, path: str, schema: str = COUNT_REPORT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_side_report(spark: SparkSession, path: str, side: str) -> DataFrame:
    """One side's counts from a folder with a report per side; no rows if that side had none."""
    stored = spark.read.schema(PARSED_REPORT_SCHEMA).parquet(path)
    return stored.where(F.col("side") == side).drop("side")


class ScriptError(ValueError):
    """Raised when a script would contain a statement that could not be built."""


def write_script(stmts: DataFrame, path: str) -> None:
    """Write statements as a headerless text script in run order.

    Refuses rows with an error or a null statement: nothing is written while any exists.
    """
    bad = stmts.filter(F.col("error").isNotNull() | F.col("statement").isNull()).limit(1).count()
    if bad:
        raise ScriptError("statements with errors or without text; fix or quarantine them first")
    order = [F.col(c).asc_nulls_first() for c in SCRIPT_ORDER]
    stmts.orderBy(*order).select("statement").write.mode("errorifexists").text(path)


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a script with ``line_no``, their 1-based position when files are read by name."""
    lines = spark.read.text(path).select(
        F.col("value").alias("statement"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_in_block"),
    )
    numbered = with_position(lines, [F.col("_file"), F.col("_block"), F.col("_in_block")], "line_no")
    return numbered.select("line_no", "statement")
