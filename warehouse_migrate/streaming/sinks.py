"""Exactly-once micro-batch sinks and their readers.

``batch_upsert`` writes each micro-batch to its own ``batch_id=<n>`` folder, replacing it if
the batch is replayed after a failure, so a restarted query never writes a batch twice. The
reader keeps, per key, the row of the latest batch (``max_by``, a partial aggregation), which
is the current value of an update-mode aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warehouse_migrate.sources.warehouse import path_exists


def batch_upsert(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed) to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").partitionBy(*partition_by or []).parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The last written row of every key across all batches of an upsert sink."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", batch_id bigint").parquet(out_dir)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
