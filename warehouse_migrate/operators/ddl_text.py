"""Captured DDL text: split dump lines into terminated statements and flag risky lines.

A dump is the unterminated output of ``SHOW CREATE TABLE`` for many tables, one line per row
``(dump_id, line_no, line)``. Every line that starts with ``CREATE`` opens a statement.

One database can hold most of a warehouse, so a dump is not processed in one task: lines are
cut into fixed-size blocks of ``line_no``; a small per-block summary (how many statements start
in the block) gives each block the statement count of the blocks before it, and the running
count inside a block finishes the numbering. Only the lines of one statement are gathered
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per block when numbering statements inside a dump.
BLOCK_LINES = 100_000

# A line of only white space (or nothing).
BLANK_LINE = r"^\s*\z"


def assign_statements(lines: DataFrame, block_lines: int = BLOCK_LINES, opening: str = "^CREATE") -> DataFrame:
    """Add ``stmt_no``: the number of lines that match ``opening`` at or before each line in its dump."""
    opens = F.col("line").rlike(opening).cast("int")
    tagged = lines.select(
        "dump_id", "line_no", "line", opens.alias("_open"), F.floor(F.col("line_no") / block_lines).alias("_block")
    )
    per_block = tagged.groupBy("dump_id", "_block").agg(F.sum("_open").alias("_n"))
    before = per_block.select(
        "dump_id",
        "_block",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("dump_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_carry"),
    )
    running = F.sum("_open").over(
        Window.partitionBy("dump_id", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = tagged.join(before, ["dump_id", "_block"]).withColumn(
        "stmt_no", (F.col("_carry") + running).cast("int")
    )
    return numbered.select("dump_id", "line_no", "line", "stmt_no")


def assemble_ddl_statements(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Terminated statements ``(dump_id, stmt_no, statement)`` from dump lines.

    A statement is its lines joined by a newline, trailing blank lines dropped, with ';'
    appended. Lines before a dump's first CREATE form no statement. Text is otherwise kept
    byte for byte, carriage returns included.
    """
    text = F.concat(F.array_join("lines", "\n"), F.lit(";"))
    return statement_lines(lines, block_lines).select("dump_id", "stmt_no", text.alias("statement"))


def statement_lines(lines: DataFrame, block_lines: int = BLOCK_LINES, opening: str = "^CREATE") -> DataFrame:
    """Each statement's first ``line_no`` and its ``lines`` without trailing blank ones."""
    numbered = assign_statements(lines, block_lines, opening).filter(F.col("stmt_no") > 0)
    grouped = numbered.groupBy("dump_id", "stmt_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines")
    )
    last_kept = F.array_max(
        F.transform(F.filter("_lines", lambda x: ~x["line"].rlike(BLANK_LINE)), lambda x: x["line_no"])
    )
    kept = F.filter("_lines", lambda x: x["line_no"] <= last_kept)
    first = F.element_at("_lines", 1)["line_no"]
    return grouped.select("dump_id", "stmt_no", first.alias("line_no"), F.transform(kept, lambda x: x["line"]).alias("lines"))


def ddl_dump_anomalies(lines: DataFrame) -> DataFrame:
    """Lines that assembly would misread or carry over verbatim; the first matching issue wins."""
    line = F.col("line")
    expected_create = (
        line.startswith("CREATE TABLE ") | line.startswith("CREATE EXTERNAL TABLE ") | line.startswith("CREATE VIEW ")
    )
    issue = (
        F.when(line.startswith("CREATE") & ~expected_create, F.lit("unexpected_create"))
        .when(line.endswith("\r"), F.lit("carriage_return"))
        .when(line.rlike(BLANK_LINE), F.lit("blank"))
    )
    return lines.select("dump_id", "line_no", issue.alias("issue")).filter(F.col("issue").isNotNull())
