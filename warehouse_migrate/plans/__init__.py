"""End-to-end jobs over a metastore snapshot and warehouse tables.

Each job takes ``(spark, snapshot_dir)``. Where a job's result can be stated in plain SQL, a
``<job>.sql`` file beside it holds that statement (DuckDB dialect, tables as views named after
the snapshot files); the tests compare the job with it.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
