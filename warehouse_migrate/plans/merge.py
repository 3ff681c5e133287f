"""Bring the source's later catalog changes to a migrated target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.operators import catalog_merge
from warehouse_migrate.session import checkpointed
from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import Catalog
from warehouse_migrate.sources.reports import write_script


def catalog_merge_script(base: Catalog, source: Catalog, target: Catalog, settings: MigrationSettings, folder: str) -> DataFrame:
    """One row per table, partition or column that the source changed since ``base`` and the target lacks.

    ``folder/script`` gets the statements in run order. Those inside a table whose own conflict
    has to be settled first go to ``folder/held``.
    """
    states = catalog_merge.compared_states(*[catalog_merge.object_values(c, settings) for c in (base, source, target)])
    # Unchanged partitions, by far the most objects, are needed no further.
    states = checkpointed(states.where("kind <> 'partition' OR action IS NOT NULL"))
    bound = sum(c.row_count("ms_tbls") for c in (base, source, target))
    changes = checkpointed(catalog_merge.needed_changes(states, settings.broadcast_max_rows, bound))
    merged = checkpointed(catalog_merge.merge_statements(changes, states, source, target, settings))
    statements = merged.where("statement IS NOT NULL").withColumn("error", F.lit(None).cast("string"))
    # Dropped columns of one table share the statement that sets its new column list.
    statements = statements.select("stage", "db", "tbl", "part_spec", "statement", "error", "held").distinct()
    write_script(statements.where("NOT held"), f"{folder}/script")
    write_script(statements.where("held"), f"{folder}/held")
    return merged.select(*catalog_merge.KEY, "action", "statement")
