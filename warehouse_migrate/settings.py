"""Parameters of one migration.

A migration is described by five values: the ``LIKE`` pattern that selects source databases,
the storage URI prefix of the old cluster and its replacement, and a database-name fragment
and its replacement. ``MigrationSettings()`` carries sample values; real runs pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MigrationSettings:
    # Databases whose name matches this SQL LIKE pattern are migrated (% and _ are wildcards).
    pattern: str = "%src%"
    # Storage URI prefix of the source cluster and what it becomes on the target.
    old_uri: str = "hdfs://nn1.corp.invalid:8020/"
    new_uri: str = "hdfs://nn9.corp.invalid:9000/"
    # Name fragment replaced in database names (and in paths and view text) on the target.
    old_name: str = "_src_"
    new_name: str = "_dst_"
    # LIKE matching is case-sensitive unless this is set.
    case_sensitive: bool = True
    # Upper bound on rows of a catalog-sized side that may be broadcast to every executor.
    broadcast_max_rows: int = 1_000_000

    @property
    def renames(self) -> bool:
        return self.old_name != self.new_name
