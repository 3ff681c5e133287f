"""View dependency depths, so views are created after everything they read.

References are the backticked `db`.`tbl` pairs in a view's expanded text that name an
existing table or view. Depth is resolved in rounds over the reference edges: a view gets
``1 + max(depth of its references)`` once all of them are known. Each round is one join and
one aggregation over the edges, checkpointed so the lineage stays short; the number of rounds
is the longest view chain. Views on a cycle, or reading one, never resolve and keep a null
depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.operators.inventory import VIEW_TYPES
from warehouse_migrate.session import checkpointed
from warehouse_migrate.sources.catalog import Catalog

# A backticked, dot-separated database and table name inside view text.
QUALIFIED_REFERENCE = r"`([^`]*)`\.`([^`]*)`"


def view_references(catalog: Catalog) -> DataFrame:
    """Edges (view tbl_id, referenced tbl_id) for references that name an existing object."""
    names = catalog.ms_tbls.select("tbl_id", "db_id", "tbl_name").join(
        catalog.ms_dbs.select("db_id", F.col("name").alias("db_name")), "db_id"
    )
    views = catalog.ms_tbls.filter(F.col("tbl_type").isin(*VIEW_TYPES)).select("tbl_id", "view_expanded_text")
    text = F.coalesce(F.col("view_expanded_text"), F.lit(""))
    refs = views.select(
        F.col("tbl_id").alias("view_id"),
        F.explode(
            F.arrays_zip(
                F.regexp_extract_all(text, F.lit(QUALIFIED_REFERENCE), 1).alias("db_name"),
                F.regexp_extract_all(text, F.lit(QUALIFIED_REFERENCE), 2).alias("tbl_name"),
            )
        ).alias("r"),
    ).select("view_id", F.col("r.db_name").alias("db_name"), F.col("r.tbl_name").alias("tbl_name"))
    return refs.join(names, ["db_name", "tbl_name"]).select("view_id", F.col("tbl_id").alias("ref_id")).distinct()


def view_depths(catalog: Catalog) -> DataFrame:
    """``(tbl_id, depth)`` for every view of the catalog; null depth on or behind a cycle."""
    is_view = F.coalesce(F.col("tbl_type").isin(*VIEW_TYPES), F.lit(False))
    return reference_depths(catalog.ms_tbls.select("tbl_id", is_view.alias("is_view")), view_references(catalog))


def reference_depths(objects: DataFrame, edges: DataFrame) -> DataFrame:
    """``(tbl_id, depth)`` of the views among ``objects`` (tbl_id, is_view), by edges (view_id, ref_id)."""
    edges = checkpointed(edges)
    ref_counts = edges.groupBy("view_id").agg(F.count(F.lit(1)).alias("n_refs"))
    views = objects.filter("is_view").select(F.col("tbl_id").alias("view_id"))
    # Non-views are depth 0; views without references are depth 1.
    known = checkpointed(
        objects.filter(~F.col("is_view")).select("tbl_id", F.lit(0).alias("depth")).unionByName(
            views.join(ref_counts, "view_id", "left_anti").select(F.col("view_id").alias("tbl_id"), F.lit(1).alias("depth"))
        )
    )
    while True:
        pending = views.join(known.select(F.col("tbl_id").alias("view_id")), "view_id", "left_anti")
        resolved = (
            edges.join(pending, "view_id", "left_semi")
            .join(known.select(F.col("tbl_id").alias("ref_id"), "depth"), "ref_id")
            .groupBy("view_id")
            .agg(F.count(F.lit(1)).alias("n_known"), F.max("depth").alias("_max"))
            .join(ref_counts, "view_id")
            .filter(F.col("n_known") == F.col("n_refs"))
            .select(F.col("view_id").alias("tbl_id"), (F.col("_max") + 1).alias("depth"))
        )
        resolved = checkpointed(resolved)
        if resolved.limit(1).count() == 0:
            break
        known = checkpointed(known.unionByName(resolved))
    return views.select(F.col("view_id").alias("tbl_id")).join(known, "tbl_id", "left").select(
        "tbl_id", F.col("depth").cast("int")
    )


def view_rename_hazards(catalog: Catalog, views: DataFrame, old_name: str) -> DataFrame:
    """Views whose text holds the renamed fragment outside the names it references.

    A migration renames the tables and databases that a view reads, which is intended, and leaves
    column names alone. Any other occurrence (a literal, a name made of the fragment) is listed for
    review, since tools that replace text everywhere would change what the view computes.
    ``views`` has ``tbl_id, db, tbl``.
    """
    if not old_name:
        return views.select("tbl_id", "db", "tbl").limit(0).withColumns(
            {"hits": F.lit(0).cast("long"), "hits_in_references": F.lit(0).cast("long")}
        )
    text = F.coalesce(F.col("view_expanded_text"), F.lit(""))
    n = F.lit(len(old_name))

    def occurrences(c):
        return ((F.length(c) - F.length(F.replace(c, F.lit(old_name), F.lit("")))) / n).cast("long")

    refs = F.regexp_extract_all(text, F.lit(QUALIFIED_REFERENCE), 0)
    texts = catalog.ms_tbls.select("tbl_id", "view_expanded_text")
    counted = views.select("tbl_id", "db", "tbl").join(texts, "tbl_id").select(
        "tbl_id",
        "db",
        "tbl",
        occurrences(text).alias("hits"),
        F.aggregate(refs, F.lit(0).cast("long"), lambda acc, r: acc + occurrences(r)).alias("hits_in_references"),
    )
    return counted.filter(F.col("hits") > F.col("hits_in_references"))
