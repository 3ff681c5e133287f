"""Size-checked broadcast.

Catalog-sized sides (databases, tables, partition keys) are small next to partition and data
relations, but a warehouse can hold millions of tables. ``bounded_broadcast`` proves the bound
with a cheap ``limit(n + 1).count()`` before hinting a broadcast; beyond it the join stays a
shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int, bound: int | None = None) -> DataFrame:
    """Return ``df`` with a broadcast hint if it holds at most ``max_rows`` rows, else ``df``.

    ``bound`` is a known upper bound on the rows of ``df`` (for example the row count of the
    relation it is a filtered projection of); with it no job is needed to prove the size.
    """
    if max_rows <= 0:
        return df
    fits = bound <= max_rows if bound is not None else row_count_at_most(df, max_rows)
    return F.broadcast(df) if fits else df
