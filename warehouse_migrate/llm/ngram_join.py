"""Near duplicates by a blocked sparse matrix product of documents and word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
least ``SIMILARITY``. Documents with equal sets form one node. Think of a sparse matrix with a
row per node and a column per shingle: its product with itself holds all overlaps. Three things
keep that product small without losing a link.

* Only the first fifth of each row is multiplied, in one order of shingles for all rows. Linked
  rows always share a column there. Frequent shingles come last in that order, the most frequent
  at the very end.
* Columns are dealt into blocks by their hash, and those with a single row are dropped there.
* Overlaps are counted per pair over all shared columns, and a pair whose sizes cannot reach the
  similarity with that count is dropped. What remains is compared exactly.

A group of many near copies is not multiplied out. First each row is compared with the leading
row of its columns: the one with the largest part of its own columns shared, which is the copy
nearest to all others. That connects almost all of the group. After that only pairs whose rows
are still in different components matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.llm.blocks import by_block, dealt_into, map_texts
from warehouse_migrate.llm.components import connected_components
from warehouse_migrate.llm.shingles import set_id, shingles
from warehouse_migrate.session import checkpointed

#: Linked if 100 * overlap >= SIMILARITY * union.
SIMILARITY = 80
#: A shingle in this many documents counts as frequent. This affects speed, not results.
FREQUENT = 64
MOST_FREQUENT = 1_000_000
#: Documents that a task hashes at once, and shingles among which it looks for frequent ones.
ROWS = 1000
CHUNK = 1_000_000
BLOCK_ENTRIES = 500_000
#: Parts in which the columns of a block are sorted, one after another.
PORTIONS = 8
MAX_FETCHED = 2_000_000


def prefix_length(n: np.ndarray | Column) -> np.ndarray | Column:
    """Rows of ``n`` shingles that are linked share one of their first ``n - least overlap + 1``."""
    least = (SIMILARITY * n + 99) / 100
    return n - (F.floor(least) if isinstance(n, Column) else int(least)) + 1


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def survey(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``node``; and rows with ``frequent``, a shingle that a task saw ``times`` times."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in sliced(batches):
            found = [shingles(body.as_py()) for body in batch.column(1)]
            sizes = [len(x) for x in found]
            yield record(doc_id=batch.column(0), n_shingles=sizes, node=[set_id(x) if len(x) else None for x in found])
            waiting += found
            size += sum(sizes)
            if size > CHUNK:
                yield repeated(waiting)
                waiting, size = [], 0
        yield repeated(waiting)

    def repeated(found: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate([*found, np.zeros(0, np.uint64)])
        every.sort()
        again, times = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        return record(frequent=again.view(np.int64), times=times + 1)

    def record(**columns: object) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f], pa.int64()) if f in columns else pa.nulls(size, pa.int64()) for f in fields], fields)

    fields = ["doc_id", "n_shingles", "node", "frequent", "times"]
    return map_texts(docs, scan, ", ".join(f"{f} bigint" for f in fields))


def shared_columns(docs: DataFrame, frequent: np.ndarray, blocks: int) -> DataFrame:
    """The matrix as rows (``shingle``, ``node``, ``n``), only first fifths and columns with more than one row.

    ``frequent`` holds the frequent shingles, the rarest first. ``held`` is how many
    columns of the row are left.

    Entries travel in rows of up to a megabyte. They are shuffled but never stored as Parquet,
    which holds at least a hundred rows of a column in memory at once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(sliced(batches), TaskContext.get().partitionId()):
            rows, seen = [], set()
            for body in batch.column(0):
                found = shingles(body.as_py())
                if not len(found) or (node := set_id(found)) in seen:
                    continue
                seen.add(node)
                at = np.searchsorted(by_hash, found)
                often = by_hash[at] == found
                last = frequent[np.sort(place[at[often]])]
                first = np.concatenate([found[~often], last])[: prefix_length(len(found))]
                rows.append((first, node, len(found)))
            if rows:
                entries = np.empty(sum(len(r[0]) for r in rows), ENTRY)
                counts = [len(r[0]) for r in rows]
                entries["shingle"] = np.concatenate([r[0] for r in rows])
                entries["node"], entries["n"] = np.repeat([r[1] for r in rows], counts), np.repeat([r[2] for r in rows], counts)
                # Frequent columns are known to be shared; they may go anywhere and have negative blocks.
                block = np.where(np.isin(entries["shingle"], frequent), -1 - turn % blocks, (entries["shingle"] >> np.uint64(40)).astype(np.int64) % blocks)
                order = np.argsort(block, kind="stable")
                kinds, starts = np.unique(block[order], return_index=True)
                parts = np.split(entries[order], starts[1:])
                yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "entries"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_block(batches):
            if block[0].column(0)[0].as_py() < 0:
                yield from (table(np.frombuffer(part.as_buffer(), ENTRY)) for batch in block for part in batch.column(1))
                continue
            parts = [np.frombuffer(part.as_buffer(), ENTRY) for batch in block for part in batch.column(1)]
            for portion in range(PORTIONS):
                entries = np.concatenate([part[part["shingle"] % np.uint64(PORTIONS) == portion] for part in parts])
                if not len(entries):
                    continue
                entries = entries[np.argsort(entries["shingle"], kind="stable")]
                starts = np.flatnonzero(np.diff(entries["shingle"], prepend=~entries["shingle"][:1]))
                several = np.minimum.reduceat(entries["node"], starts) != np.maximum.reduceat(entries["node"], starts)
                yield table(entries[np.repeat(several, np.diff(np.append(starts, len(entries))))])

    def table(entries: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(entries["shingle"].view(np.int64)), pa.array(entries["node"]), pa.array(entries["n"].astype(np.int64))], ["shingle", "node", "n"])

    place = np.argsort(frequent, kind="stable")
    # The last entry is larger than any other, so that a search never runs over the end.
    by_hash, place = np.append(frequent[place], np.uint64(2**64 - 1)), np.append(place, 0)
    dealt = map_texts(docs.select("text"), deal, "block int, entries binary")
    matrix = checkpointed(dealt_into(dealt, blocks).mapInArrow(share, "shingle bigint, node bigint, n bigint").distinct())
    return checkpointed(matrix.join(matrix.groupBy("node").agg(F.count(F.lit(1)).alias("held")), "node"))


ENTRY = np.dtype([("shingle", np.uint64), ("node", np.int64), ("n", np.uint32)])


def sizes_fit(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def reachable(shared: Column, a: Column, b: Column) -> Column:
    """Whether rows of ``a`` and ``b`` shingles with ``shared`` columns in common so far can still be linked."""
    rest = F.greatest(a - prefix_length(a), b - prefix_length(b))
    return (100 + SIMILARITY) * (shared + rest) >= SIMILARITY * (a + b)


def leading_pairs(matrix: DataFrame, leader: Column) -> DataFrame:
    """Each row with the leading row of its columns with which it shares most of them."""
    leads = matrix.groupBy("shingle").agg(leader.alias("lead"))
    met = matrix.join(leads, "shingle").where((F.col("component") != F.col("lead.component")) & sizes_fit(F.col("n"), F.col("lead.n")))
    counted = met.groupBy("node", "n", F.col("lead.node").alias("other"), F.col("lead.n").alias("other_n")).agg(F.count(F.lit(1)).alias("shared"))
    # A pair that shares few columns is left to the exact count over all columns.
    likely = counted.where(4 * F.col("shared") >= prefix_length(F.col("n")))
    best = likely.groupBy("node").agg(F.max(F.struct("shared", "other")).alias("best"))
    return best.select(F.col("node").alias("a"), F.col("best.other").alias("b"))


def remaining_pairs(matrix: DataFrame) -> DataFrame:
    """All pairs from different components that their shared columns and sizes allow to be linked."""
    mixed = matrix.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    rows = matrix.join(mixed, "shingle", "left_semi")
    a = rows.select("shingle", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("held").alias("held_a"), F.col("component").alias("c_a"))
    b = rows.select("shingle", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("held").alias("held_b"), F.col("component").alias("c_b"))
    # No pair shares more columns than either of its rows holds.
    hopeful = sizes_fit(F.col("n_a"), F.col("n_b")) & reachable(F.least("held_a", "held_b"), F.col("n_a"), F.col("n_b"))
    met = a.join(b, "shingle").where((F.col("c_a") < F.col("c_b")) & hopeful)
    counted = met.groupBy("a", "n_a", "b", "n_b").agg(F.count(F.lit(1)).alias("shared"))
    return counted.where(reachable(F.col("shared"), F.col("n_a"), F.col("n_b"))).select("a", "b")


def linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs of nodes whose whole sets reach the similarity."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [shingles(body.as_py()) for body in batch.column(1)]
            # Rows that repeat a key may hold other texts.
            same = [i for i, (node, one) in enumerate(zip(batch.column(0).to_pylist(), found, strict=True)) if set_id(one) == node]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(same, pa.int64())), pa.array([found[i].tobytes() for i in same], pa.binary())], ["node", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = checkpointed(pairs)
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = checkpointed(nodes.join(wanted, "node").select("node", "doc_id"))
    texts = docs.join(bounded_broadcast(wanted, MAX_FETCHED), "doc_id").select("node", "text")
    found = checkpointed(map_texts(texts, sets, "node bigint, hashes binary").dropDuplicates(["node"]))
    met = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return checkpointed(met.mapInArrow(compare, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    A text of fewer than five words has one shingle. Null, empty and blank texts have none and are
    linked with nothing. Rows with a null key are returned with a null component. Equal keys are
    judged by their own texts.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = checkpointed(survey(docs))
    rows = found.where("frequent IS NULL").select("doc_id", "n_shingles", "node")
    often = found.where("frequent IS NOT NULL").groupBy("frequent").agg(F.sum("times").alias("times")).where(F.col("times") >= FREQUENT)
    often = often.orderBy(F.desc("times"), "frequent").limit(MOST_FREQUENT).select("frequent").toPandas()["frequent"].to_numpy(np.int64)
    frequent = often[::-1].copy().view(np.uint64)
    entries = rows.agg(F.sum(prefix_length(F.col("n_shingles")))).first()[0] or 0
    nodes = checkpointed(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    matrix = shared_columns(docs.where("doc_id IS NOT NULL"), frequent, int(entries) // BLOCK_ENTRIES + 1)

    links, components = None, None
    central = (F.col("held") / prefix_length(F.col("n"))).alias("central")
    for leader in (F.struct(central, "node", "n", "component"), None):
        if components is None:
            placed = matrix.withColumn("component", F.col("node"))
        else:
            placed = matrix.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        placed = checkpointed(placed)
        pairs = leading_pairs(placed, F.max(leader)) if leader is not None else remaining_pairs(placed)
        more = linked(pairs, docs, nodes)
        links = links.unionByName(more) if links else more
        components = checkpointed(connected_components(links))

    first = nodes.join(components, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = nodes.join(components, "node", "left").join(first, "component", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    joined = rows.join(groups, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))
