"""Bounded count batches: split tables, in name order, into batches of limited partition weight.

The rule is next-fit: tables are taken in order and a table joins the current batch unless
that would raise its weight above the limit while the batch is non-empty. It is computed
without a sequential scan:

1. Position and inclusive prefix sum ``P`` of the weights, by a distributed global sort.
2. A batch starting at table ``s`` ends at the last table ``e`` with ``P[e] <= P[s-1] + limit``
   (at least ``s`` itself). Weights are at least 1, so ``P`` increases strictly and ``e`` is
   the number of prefix sums not above that bound: one more global sort of prefix sums and
   bounds together gives it for every ``s``. So every table knows ``next(s) = e + 1``.
3. Batch starts are the chain ``1, next(1), next(next(1)), ...``. Pointer doubling finds it in
   ``log2(n)`` rounds of joins (``next`` composed with itself each round), each checkpointed.
4. A table's batch is the number of batch starts at or before it (a running sum).

Nothing is gathered in one task; the number of rounds grows with ``log2`` of the table count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.ordering import with_running_sum
from warehouse_migrate.operators import inventory
from warehouse_migrate.session import checkpointed
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog

# Largest total weight (registered partitions) of one count batch.
BATCH_LIMIT = 20_000


def count_batches(catalog: Catalog, settings: MigrationSettings, limit: int = BATCH_LIMIT) -> DataFrame:
    """``tbl_id, db, tbl, weight, batch``: the kept tables in name order, in batches of at most ``limit`` partitions.

    A table weighs its registered partitions, or 1 without any.
    """
    parts = catalog.ms_partitions.groupBy("tbl_id").agg(F.count(F.lit(1)).alias("_n"))
    tables = inventory.kept_tables(catalog, settings).join(parts, "tbl_id", "left").select(
        "tbl_id", "db", "tbl", F.coalesce(F.col("_n"), F.lit(1)).cast("long").alias("weight")
    )
    return next_fit_batches(tables, ["db", "tbl", "tbl_id"], "weight", limit)


def next_fit_batches(items: DataFrame, order: list[str], weight: str, limit: int = BATCH_LIMIT) -> DataFrame:
    """Add ``batch`` (from 1) to ``items`` by next-fit over ``order``; weights must be >= 1."""
    cols = items.columns
    ranked = checkpointed(with_running_sum(items, [F.col(c).asc() for c in order], weight, "_pos", "_prefix"))
    n = ranked.count()
    if n == 0:
        return items.withColumn("batch", F.lit(None).cast("int"))
    # 2. For each start s: how many prefix sums are <= P[s-1] + limit.
    data = ranked.select(F.col("_prefix").cast("long").alias("_v"), F.lit(0).alias("_q"), F.lit(None).cast("long").alias("_s"), F.lit(1).alias("_is_data"))
    queries = ranked.select(
        (F.col("_prefix") - F.col(weight) + limit).cast("long").alias("_v"), F.lit(1).alias("_q"), F.col("_pos").alias("_s"), F.lit(0).alias("_is_data")
    )
    counted = with_running_sum(data.unionByName(queries), [F.col("_v").asc(), F.col("_q").asc()], "_is_data", "_u", "_cnt")
    nxt = checkpointed(
        counted.filter(F.col("_q") == 1).select(
            F.col("_s").alias("s"), (F.greatest(F.col("_s"), F.col("_cnt")) + 1).cast("long").alias("j")
        )
    )
    # 3. Pointer doubling from the first table.
    reached = checkpointed(nxt.sparkSession.createDataFrame([(1,)], "s long"))
    jump = nxt
    while True:
        step = reached.join(jump, "s").select(F.col("j").alias("s")).filter(F.col("s") <= n)
        grown = checkpointed(reached.unionByName(step).distinct())
        first = jump.filter(F.col("s") == 1).select("j").collect()
        reached = grown
        if not first or first[0][0] > n:
            break
        jump = checkpointed(
            jump.alias("a")
            .join(jump.alias("b"), F.col("a.j") == F.col("b.s"), "left")
            .select(F.col("a.s").alias("s"), F.coalesce(F.col("b.j"), F.lit(n + 1)).cast("long").alias("j"))
        )
    # 4. Batch number: batch starts at or before each table.
    flagged = ranked.join(reached.withColumn("_start", F.lit(1)), ranked["_pos"] == reached["s"], "left").select(
        *cols, "_pos", F.coalesce(F.col("_start"), F.lit(0)).alias("_start")
    )
    numbered = with_running_sum(flagged, [F.col("_pos").asc()], "_start", "_p2", "_batch")
    return numbered.select(*cols, F.col("_batch").cast("int").alias("batch"))
