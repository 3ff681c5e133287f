"""Spark jobs that move a partitioned Hive warehouse to a new cluster and check the result.

The package reads a snapshot of the source metastore as DataFrames, renders the DDL that
recreates databases, tables, views and partitions under new storage locations and database
names, copies table data, and reconciles row counts between source and target per table and
per partition. Every step is a DataFrame plan that runs on the executors; the driver only
names scans and writes small reports.

Layout:

- ``sources``: readers and writers (catalog snapshot, warehouse tables, data copies, reports,
  scripts).
- ``functions``: column expressions shared by the operators (identifier quoting, value
  escaping, partition specs, literal rewrites, row fingerprints) and the size-checked
  broadcast helper.
- ``operators``: DataFrame transformations (inventories, statements, rewrites, counts,
  comparisons, catalog checks, profiling).
- ``plans``: end-to-end jobs that take ``(spark, snapshot_dir)``.
- ``streaming``: Structured Streaming versions of the count and DDL jobs.
"""

from warehouse_migrate.settings import MigrationSettings

__all__ = ["MigrationSettings"]
