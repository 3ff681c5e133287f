"""Full CREATE TABLE and CREATE VIEW text rendered from the metastore relations.

Each descriptor relation is first aggregated to one row per owner (columns per column list,
properties per table, partition keys per table), then left-joined to the tables, so rows never
multiply. Column lists and property lists are bounded by the width of one table.

Renaming and relocation act on the parts before rendering: the database and table names,
locations, comments, property keys and values, SerDe and format classes, and view text are
rewritten; column names, their types and partition key names are not. A final literal
relocation runs over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.sql_text import renamed_sql, scanned
from warehouse_migrate.functions.text import escape_value, replace_literal
from warehouse_migrate.operators.inventory import VIEW_TYPES
from warehouse_migrate.operators.statements import STAGE_TABLE, STAGE_VIEW
from warehouse_migrate.operators.storage_settings import serde_properties
from warehouse_migrate.session import checkpointed
from warehouse_migrate.sources.catalog import Catalog

# Table properties that the DDL expresses with its own clauses instead.
CLAUSE_PROPERTIES = ("EXTERNAL", "comment")

Rewrite = Callable[[Column], Column]


def _identity(c: Column) -> Column:
    return c


def quoted_name(c: Column) -> Column:
    """Backticked identifier, inner backticks doubled."""
    return F.concat(F.lit("`"), F.replace(c, F.lit("`"), F.lit("``")), F.lit("`"))


def _quoted(c: Column) -> Column:
    return F.concat(F.lit("'"), escape_value(c), F.lit("'"))


def _quoted_delimiter(c: Column) -> Column:
    """A quoted literal with control characters, such as field delimiters, as \\uXXXX escapes."""
    text = escape_value(c)
    for code in range(32):
        text = F.replace(text, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    return F.concat(F.lit("'"), text, F.lit("'"))


def column_list(items: Column | str, rewrite: Rewrite = _identity) -> Column:
    """`name` type [COMMENT '...'] for an idx-sorted array of (idx, name, type, comment)."""
    return F.array_join(
        F.transform(
            items,
            lambda x: F.concat(
                quoted_name(x["name"]),
                F.lit(" "),
                x["type"],
                F.when(
                    x["comment"].isNotNull(), F.concat(F.lit(" COMMENT "), _quoted(rewrite(x["comment"])))
                ).otherwise(F.lit("")),
            ),
        ),
        ", ",
    )


def table_parts(catalog: Catalog, tables: DataFrame, max_rows: int) -> DataFrame:
    """One row per table with everything its DDL needs, descriptor relations pre-aggregated."""
    # Almost all descriptors belong to partitions: keep the tables' own before any shuffle.
    own = bounded_broadcast(tables.select("sd_id").distinct(), max_rows, catalog.row_count("ms_tbls"))
    sds = catalog.ms_sds.join(own, "sd_id", "left_semi").select(
        F.col("sd_id"), "cd_id", "serde_id", "location", "input_format", "output_format", "num_buckets"
    )
    serdes = catalog.ms_serdes.select("serde_id", "slib")
    tbl_meta = catalog.ms_tbls.select("tbl_id", "view_expanded_text", "view_original_text")
    base = (
        tables.select("tbl_id", "db", "tbl", "tbl_type", "sd_id")
        .join(tbl_meta, "tbl_id", "left")
        .join(sds, "sd_id", "left")
        .join(serdes, "serde_id", "left")
    )
    # Five joins below take their ids from these rows.
    base = checkpointed(base)
    serde_ids = bounded_broadcast(base.select("serde_id").distinct(), max_rows, catalog.row_count("ms_tbls"))
    base = base.join(serde_properties(catalog, serde_ids), "serde_id", "left")
    cd_ids = bounded_broadcast(base.select("cd_id").distinct(), max_rows, catalog.row_count("ms_tbls"))
    columns = (
        catalog.ms_columns.join(cd_ids, "cd_id", "left_semi")
        .groupBy("cd_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("integer_idx").alias("idx"),
                        F.col("column_name").alias("name"),
                        F.col("type_name").alias("type"),
                        F.col("comment").alias("comment"),
                    )
                )
            ).alias("columns")
        )
    )
    ids = bounded_broadcast(tables.select("tbl_id"), max_rows, catalog.row_count("ms_tbls"))
    keys = (
        catalog.ms_partition_keys.join(ids, "tbl_id", "left_semi")
        .groupBy("tbl_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("integer_idx").alias("idx"),
                        F.col("pkey_name").alias("name"),
                        F.col("pkey_type").alias("type"),
                        F.col("pkey_comment").alias("comment"),
                    )
                )
            ).alias("keys")
        )
    )
    params = (
        catalog.ms_table_params.join(ids, "tbl_id", "left_semi")
        .groupBy("tbl_id")
        .agg(
            F.array_sort(F.collect_list(F.struct(F.col("param_key").alias("k"), F.col("param_value").alias("v")))).alias(
                "params"
            )
        )
    )
    out = base.join(columns, "cd_id", "left").join(keys, "tbl_id", "left").join(params, "tbl_id", "left")
    sd_ids = bounded_broadcast(base.select("sd_id").distinct(), max_rows, catalog.row_count("ms_tbls"))
    buckets = catalog.ms_bucketing_cols.join(sd_ids, "sd_id", "left_semi").groupBy("sd_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("integer_idx").alias("idx"), F.col("bucket_col_name").alias("name")))).alias(
            "bucket_cols"
        )
    )
    sorts = catalog.ms_sort_cols.join(sd_ids, "sd_id", "left_semi").groupBy("sd_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(F.col("integer_idx").alias("idx"), F.col("column_name").alias("name"), F.col("order").alias("order"))
            )
        ).alias("sort_cols")
    )
    return out.join(buckets, "sd_id", "left").join(sorts, "sd_id", "left")


def render_table_ddl(
    parts: DataFrame, rewrite: Rewrite = _identity, rewrite_view: Rewrite = _identity, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Stage 2 (tables) and 3 (views) statements from ``table_parts`` rows, after their columns ``keep``.

    ``rewrite`` is applied to names, locations, comments, property text and classes, never to
    column names, types or key names; ``rewrite_view`` to the text of views.
    """
    db = rewrite(F.col("db"))
    tbl = rewrite(F.col("tbl"))
    name = F.concat(quoted_name(db), F.lit("."), quoted_name(tbl))
    is_view = F.col("tbl_type").isin(*VIEW_TYPES)
    view_text = rewrite_view(F.coalesce(F.col("view_expanded_text"), F.col("view_original_text"), F.lit("")))
    view_kw = F.when(F.col("tbl_type") == "MATERIALIZED_VIEW", F.lit("CREATE MATERIALIZED VIEW ")).otherwise(
        F.lit("CREATE VIEW ")
    )
    comment = F.filter("params", lambda p: p["k"] == "comment")
    props = F.filter("params", lambda p: ~p["k"].isin(*CLAUSE_PROPERTIES))

    def clause(cond: Column, text: Column) -> Column:
        return F.when(cond, text).otherwise(F.lit(""))

    has_cols = F.coalesce(F.size("columns"), F.lit(0)) > 0
    has_keys = F.coalesce(F.size("keys"), F.lit(0)) > 0
    has_props = F.coalesce(F.size(props), F.lit(0)) > 0
    has_comment = F.coalesce(F.size(comment), F.lit(0)) > 0
    # Bucketed tables: CLUSTERED BY (...) [SORTED BY (... ASC|DESC)] INTO n BUCKETS, when the
    # bucket columns are known (order 1 is ascending, 0 descending).
    has_buckets = (F.coalesce(F.col("num_buckets"), F.lit(-1)) > 0) & (F.coalesce(F.size("bucket_cols"), F.lit(0)) > 0)
    has_sorts = F.coalesce(F.size("sort_cols"), F.lit(0)) > 0
    bucket_clause = F.concat(
        F.lit(" CLUSTERED BY ("),
        F.array_join(F.transform("bucket_cols", lambda b: quoted_name(b["name"])), ", "),
        F.lit(")"),
        clause(
            has_sorts,
            F.concat(
                F.lit(" SORTED BY ("),
                F.array_join(
                    F.transform(
                        "sort_cols",
                        lambda c: F.concat(quoted_name(c["name"]), F.when(c["order"] == 0, F.lit(" DESC")).otherwise(F.lit(" ASC"))),
                    ),
                    ", ",
                ),
                F.lit(")"),
            ),
        ),
        F.lit(" INTO "),
        F.col("num_buckets").cast("string"),
        F.lit(" BUCKETS"),
    )
    # A property without a value is not set at all.
    serde_props = F.filter("serde_props", lambda p: p["value"].isNotNull())
    serde = F.concat(
        clause(F.col("slib").isNotNull(), F.concat(F.lit(" ROW FORMAT SERDE "), _quoted(rewrite(F.col("slib"))))),
        clause(
            F.col("slib").isNotNull() & (F.coalesce(F.size(serde_props), F.lit(0)) > 0),
            F.concat(
                F.lit(" WITH SERDEPROPERTIES ("),
                F.array_join(
                    F.transform(
                        serde_props,
                        lambda p: F.concat(_quoted(p["key"]), F.lit("="), _quoted_delimiter(rewrite(p["value"]))),
                    ),
                    ", ",
                ),
                F.lit(")"),
            ),
        ),
    )
    storage = F.concat(
        serde,
        clause(
            F.col("input_format").isNotNull() & F.col("output_format").isNotNull(),
            F.concat(
                F.lit(" STORED AS INPUTFORMAT "),
                _quoted(rewrite(F.col("input_format"))),
                F.lit(" OUTPUTFORMAT "),
                _quoted(rewrite(F.col("output_format"))),
            ),
        ),
        clause(F.col("location").isNotNull(), F.concat(F.lit(" LOCATION "), _quoted(rewrite(F.col("location"))))),
    )
    properties = clause(
        has_props,
        F.concat(
            F.lit(" TBLPROPERTIES ("),
            F.array_join(
                F.transform(
                    props,
                    lambda p: F.concat(
                        _quoted(rewrite(p["k"])), F.lit("="), _quoted(rewrite(F.coalesce(p["v"], F.lit(""))))
                    ),
                ),
                ", ",
            ),
            F.lit(")"),
        ),
    )
    table_comment = clause(has_comment, F.concat(F.lit(" COMMENT "), _quoted(rewrite(F.element_at(comment, 1)["v"]))))
    # A view names its columns without types; a materialized view also has storage of its own.
    view_columns = F.array_join(
        F.transform(
            "columns",
            lambda x: F.concat(
                quoted_name(x["name"]), F.when(x["comment"].isNotNull(), F.concat(F.lit(" COMMENT "), _quoted(rewrite(x["comment"])))).otherwise(F.lit(""))
            ),
        ),
        ", ",
    )
    view_stmt = F.concat(
        view_kw,
        name,
        clause(has_cols, F.concat(F.lit(" ("), view_columns, F.lit(")"))),
        table_comment,
        clause(F.col("tbl_type") == "MATERIALIZED_VIEW", storage),
        properties,
        F.lit(" AS "),
        view_text,
        F.lit(";"),
    )
    table_stmt = F.concat(
        F.when(F.col("tbl_type") == "EXTERNAL_TABLE", F.lit("CREATE EXTERNAL TABLE ")).otherwise(F.lit("CREATE TABLE ")),
        name,
        clause(has_cols, F.concat(F.lit(" ("), column_list(F.col("columns"), rewrite), F.lit(")"))),
        table_comment,
        clause(has_keys, F.concat(F.lit(" PARTITIONED BY ("), column_list(F.col("keys"), rewrite), F.lit(")"))),
        clause(has_buckets, bucket_clause),
        storage,
        properties,
        F.lit(";"),
    )
    return parts.select(
        *keep,
        F.when(is_view, F.lit(STAGE_VIEW)).otherwise(F.lit(STAGE_TABLE)).cast("int").alias("stage"),
        db.alias("db"),
        tbl.alias("tbl"),
        F.lit(None).cast("string").alias("part_spec"),
        F.when(is_view, view_stmt).otherwise(table_stmt).alias("statement"),
        F.lit(None).cast("string").alias("error"),
    )


def migration_rewrite(old_uri: str, new_uri: str, old_name: str, new_name: str) -> Rewrite:
    """Relocate, then rename: the rewrite a migration applies to every text part."""
    def rewrite(c: Column) -> Column:
        return replace_literal(replace_literal(c, old_uri, new_uri), old_name, new_name)

    return rewrite


def migration_rewrite_view(old_uri: str, new_uri: str, old_name: str, new_name: str) -> Rewrite:
    """The same for the text of a view, where column names stay."""
    return lambda text: renamed_sql(scanned(replace_literal(text, old_uri, new_uri)), old_name, new_name)
