"""Rewrites for the target cluster: relocate storage URIs and rename databases.

Both are literal, global and case-sensitive by default (``F.replace``); a regular-expression
form in Java syntax is available where a pattern is wanted. Relocation runs before renaming,
and renaming never touches column names, partition keys or partition values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.text import replace_literal, replace_pattern


def _rewrite(df: DataFrame, cols: list[str], old: str, new: str, regex: bool) -> DataFrame:
    fn = replace_pattern if regex else replace_literal
    return df.withColumns({c: fn(F.col(c), old, new) for c in cols})


def relocate_partitions(df: DataFrame, cols: list[str], old_uri: str, new_uri: str) -> DataFrame:
    """Replace every literal occurrence of the old storage URI in the given columns."""
    return _rewrite(df, cols, old_uri, new_uri, regex=False)


def relocate_table_ddl(stmts: DataFrame, old_uri: str, new_uri: str, regex: bool = False) -> DataFrame:
    """Replace the old URI throughout DDL text: locations, properties, comments and view text."""
    return _rewrite(stmts, ["statement"], old_uri, new_uri, regex)


def rename_schemas(df: DataFrame, cols: list[str], old: str, new: str, regex: bool = False) -> DataFrame:
    """Replace a database-name fragment in the given columns (names, paths, statement text)."""
    if old == new:
        return df
    return _rewrite(df, cols, old, new, regex)


def relocate_table_params(params: DataFrame, tables: DataFrame, old_uri: str, new_uri: str) -> DataFrame:
    """Property values of the given tables that name the old URI, rewritten to the new one."""
    hits = params.filter(F.col("param_value").contains(old_uri)).join(
        tables.select("tbl_id"), "tbl_id", "left_semi"
    )
    return hits.select("tbl_id", "param_key", replace_literal("param_value", old_uri, new_uri).alias("param_value"))
