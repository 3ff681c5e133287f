"""Bring a migrated table up to date before cutover by rewriting only what differs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.operators.content import partition_checksum_diff
from warehouse_migrate.session import checkpointed
from warehouse_migrate.sources.staged_table import StagedTable


class SyncError(RuntimeError):
    """Raised when written partitions do not hold the source's rows."""


def partition_changes(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """What must happen to each partition of ``target`` that does not hold the same rows as in ``source``.

    Each side is scanned once and reduced to one fingerprint per partition.
    """
    found = partition_checksum_diff(source, target.select(*source.columns), keys)
    action = F.when(F.col("target_count").isNull(), "add").when(F.col("source_count").isNull(), "drop").otherwise("replace")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (("target_count", "rows_before"), ("source_count", "rows_after"))]
    return found.select(*[F.col(k).cast(source.schema[k].dataType) for k in keys], action.alias("action"), *counts)


def sync_partitions(source: DataFrame, target: StagedTable, selected: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Make the selected rows of ``target`` equal to ``source``; return the partitions that changed.

    Partitions that are equal already are neither written nor listed. A run that stopped between
    staging and switching is finished first. The changed partitions are read back and compared
    before this returns; ``SyncError`` names how many differ.
    """
    target.finish()
    changes = checkpointed(partition_changes(source, selected(target.rows()), target.keys))
    if changes.isEmpty():
        return changes
    touched = bounded_broadcast(changes.select(*target.keys), target.max_rows)
    changed_source = source.join(touched, target.keys, "left_semi")
    target.switch(target.stage(changed_source, changes))
    left = partition_changes(changed_source, target.rows().join(touched, target.keys, "left_semi"), target.keys).count()
    if left:
        raise SyncError(f"{left} partitions differ from the source after they were written")
    return changes
