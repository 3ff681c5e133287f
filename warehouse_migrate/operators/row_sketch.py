"""Find the rows that differ between two clusters from one small summary per side.

A summary is an invertible Bloom lookup table. Every row id becomes one item: its id and a hash of
all rows that have it. An item is added to three cells; a cell keeps the number of its items and
the exclusive or of each of their fields. Subtracting one side's cells from the other's cancels
all equal items. A cell that is left with a single item gives it away, which takes it out of its
other two cells, and so on until nothing is left, or the summary was too small.

Items are dealt into parts by their id, and each part is solved by itself, so that large
differences are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.operators.content import row_fingerprint

#: Cells in each third of a part; a part can be solved up to about 2,300 differing items.
CELLS = 1024
#: Items are stored in this many groups of whole parts, so that a task meets few parts and combines most of their cells.
GROUPS = 512
SEED = 42
FIELDS = ["id", "sub_id", "content"]
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


class SummaryTooSmall(ValueError):
    """Raised when two summaries cannot tell all rows that differ; ``parts`` counts the unsolved parts."""

    def __init__(self, parts: int) -> None:
        super().__init__(f"{parts} parts hold more differing rows than their cells can tell")
        self.parts = parts


def hashed(fields: np.ndarray, salt: int) -> np.ndarray:
    """``F.xxhash64(lit(salt), *fields)`` of 64-bit integers, one column per row of ``fields``."""

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    h = np.full(fields.shape[1], SEED, np.uint64)
    for values in (np.full(fields.shape[1], salt, np.int64), *fields):
        h = h + P5 + np.uint64(8)
        h = turned(h ^ (turned(values.astype(np.uint64) * P2, 31) * P1), 27) * P1 + P4
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        h = h ^ (h >> np.uint64(32))
    return h.astype(np.int64)


def salted(salt: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(salt).cast("bigint"), *columns)


def part_of(parts: int) -> Column:
    """The part of an item; if ``parts`` is a multiple of another number, its parts lie within the other's."""
    return F.pmod(salted(3, "id", "sub_id"), F.lit(parts)).cast("int")


def items(rows: DataFrame, id_: str, sub_id: str) -> DataFrame:
    """One item per pair of ids: ``FIELDS``, the last a hash of the multiset of its rows.

    Only ids and one hash of each row are shuffled, and each of the ``GROUPS`` stays in one partition.
    """
    missing = F.raise_error(F.lit("rows without an id can't be told apart")).cast("bigint")
    ids = [F.coalesce(F.col(c).cast("bigint"), missing).alias(name) for c, name in ((id_, "id"), (sub_id, "sub_id"))]
    hashed_rows = rows.select(*ids, row_fingerprint(rows, 17).alias("_h")).withColumn("_group", part_of(GROUPS))
    # Sums of half hashes stay plain longs up to 2^31 rows of one id.
    halves = F.sum(F.shiftrightunsigned("_h", 32)), F.sum(F.col("_h").bitwiseAND(F.lit((1 << 32) - 1)))
    found = hashed_rows.repartition("_group").groupBy("_group", "id", "sub_id")
    return found.agg(F.xxhash64(F.count(F.lit(1)), *halves).alias("content")).select(*FIELDS)


def summary(found: DataFrame, parts: int) -> DataFrame:
    """``part, cell, n`` and the combined fields: at most ``3 * CELLS * parts`` rows, whatever the size of the side."""
    cells = F.array(*[F.pmod(salted(k, *FIELDS), F.lit(CELLS)) + k * CELLS for k in range(3)])
    placed = found.select(part_of(parts).alias("part"), F.explode(cells).alias("cell"), *FIELDS, salted(4, *FIELDS).alias("proof"))
    return placed.groupBy("part", "cell").agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(c).alias(c) for c in (*FIELDS, "proof")])


def solve(cells: np.ndarray) -> tuple[np.ndarray, bool]:
    """The items left in the cells of one part, as columns (n, FIELDS), and whether these are all.

    ``cells`` has a column per cell and the rows n, FIELDS and proof. n is 1 for an item of the
    first side alone and -1 for one of the second.
    """
    found = [np.zeros((4, 0), np.int64)]
    while True:
        single = np.flatnonzero(np.abs(cells[0]) == 1)
        single = single[hashed(cells[1:4, single], 4) == cells[4, single]]
        # An item may be alone in several of its cells.
        taken = np.unique(cells[:, single], axis=1)
        if not taken.shape[1]:
            return np.concatenate(found, axis=1), not cells.any()
        found.append(taken[:4])
        for k in range(3):
            at = hashed(taken[1:4], k) % CELLS + k * CELLS
            np.subtract.at(cells[0], at, taken[0])
            for field in range(1, 5):
                np.bitwise_xor.at(cells[field], at, taken[field])


def solved_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items from rows (part, cells), one part each; an unsolved part gives one row with n = 0."""
    for batch in batches:
        for row in range(batch.num_rows):
            listed = batch.column("cells")[row].values
            cells = np.zeros((5, 3 * CELLS), np.int64)
            cells[:, listed.field("cell").to_numpy()] = np.stack([listed.field(c).to_numpy() for c in ("n", *FIELDS, "proof")])
            found, whole = solve(cells)
            if not whole:
                found = np.zeros((4, 1), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["n", *FIELDS])


def differing_items(source: DataFrame, target: DataFrame) -> DataFrame:
    """``n, id, sub_id, content`` of the items that only one of two summaries holds (n is 1 or -1); n = 0 marks an unsolved part."""
    both = source.unionByName(target.withColumn("n", -F.col("n")))
    left = both.groupBy("part", "cell").agg(F.sum("n").alias("n"), *[F.bit_xor(c).alias(c) for c in (*FIELDS, "proof")])
    left = left.where(" OR ".join(f"{c} <> 0" for c in ("n", *FIELDS, "proof")))
    parts = left.groupBy("part").agg(F.collect_list(F.struct("cell", "n", *FIELDS, "proof")).alias("cells"))
    return parts.mapInArrow(solved_parts, "n bigint, id bigint, sub_id bigint, content bigint")


def differing_rows(found: DataFrame) -> DataFrame:
    """``id, sub_id, status`` from stored ``differing_items``; ``SummaryTooSmall`` if any part is unsolved."""
    unsolved = found.where("n = 0").count()
    if unsolved:
        raise SummaryTooSmall(unsolved)
    status = F.when(F.count(F.lit(1)) > 1, "changed").when(F.max("n") == 1, "missing_in_target").otherwise("missing_in_source")
    return found.groupBy("id", "sub_id").agg(status.alias("status"))
