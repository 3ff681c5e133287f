"""Exact nearest neighbours by a blocked matrix join on 8-bit tiles.

Queries and candidates are dealt into blocks of bounded size, and every query block meets every
candidate block once. In such a tile the vectors are rounded to 8-bit integers and multiplied as
matrices. The rounding error of each product has a known bound, so a candidate whose best
possible product is below the k-th best guaranteed one can be dropped for certain. Only the
survivors are computed again from the original vectors in double precision. The k best of each
tile are merged by a heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.session import checkpointed

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
STRIPE = 256


def usable(vector: Column) -> Column:
    """True for a vector with a non-zero component and without null or non-finite ones."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers of -127..127, their scale per vector, and the length of what rounding left out."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products of each query within one tile: query ids, candidate ids, exact products."""
    q, q_scale, q_error = quantised(queries)
    c, c_scale, c_error = quantised(vectors)
    length, c_right = np.linalg.norm(vectors, axis=1), c.T.astype(np.float32)
    found = []
    # 8-bit products add up exactly in single precision for up to 1040 components.
    exact_type = np.float32 if queries.shape[1] <= 1040 else np.float64
    for i in range(0, len(q), STRIPE):
        part = slice(i, i + STRIPE)
        near = (q[part].astype(exact_type) @ c_right.astype(exact_type, copy=False)) * q_scale[part, None] * c_scale
        rounded = np.linalg.norm(q[part] * q_scale[part, None], axis=1)
        error = (q_error[part, None] * length + rounded[:, None] * c_error) * (1 + 1e-6) + 1e-5 * rounded[:, None] * length
        own = query_ids[part, None] == ids
        low = np.where(own, -np.inf, near - error)
        least = np.partition(low, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(low), 1), -np.inf)
        a, b = np.nonzero((near + error >= least) & ~own)
        products = np.concatenate([(queries[i + a[j : j + 65536]] * vectors[b[j : j + 65536]]).sum(axis=1) for j in range(0, len(a), 65536)] or [np.zeros(0)])
        order = np.lexsort((ids[b], -products, a))
        a, b, products = a[order], b[order], products[order]
        first = np.searchsorted(a, a)
        best = np.arange(len(a)) - first < k
        found.append((query_ids[i + a[best]], ids[b[best]], products[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Deal rows of (id, vector, dimensions) into blocks of about ``size``: one row per block and dimension."""
    count = -(-rows.count() // size) or 1
    dealt = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name), "dimensions").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return dealt.select(name, "dimensions", F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors")), count


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the k rows with the largest inner product.

    Every row but the query's own is a candidate. Ties go to the smaller id. Vectors that are
    null, zero, or hold null or non-finite components take no part; vectors of different length
    never meet. With fewer than k candidates all are returned.
    """
    rows = table.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("dimensions"), is_query.alias("is_query")
    )
    rows = checkpointed(rows)
    queries, n_blocks = blocks(rows.where("is_query"), QUERY_BLOCK, "q")
    candidates, _ = blocks(rows, CANDIDATE_BLOCK, "c")
    meet = candidates.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(queries, ["q", "dimensions"])
    meet = meet.select("dimensions", "q_ids", "q_vectors", "c_ids", "c_vectors")

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column(0)[i].as_py()
                q_ids, q, c_ids, c = (batch.column(j)[i].values.to_numpy(zero_copy_only=False) for j in range(1, 5))
                found = tile_neighbours(q_ids, q.reshape(-1, size), c_ids, c.reshape(-1, size), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by query; one heap of k holds the best of the current one."""
        query, heap = None, []
        for batch in batches:
            out = []
            for one, other, score in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if one != query:
                    out += ranked(query, heap)
                    query, heap = one, []
                heapq.heappush(heap, (score, -other)) if len(heap) < k else heapq.heappushpop(heap, (score, -other))
            yield record(out)
        yield record(ranked(query, heap))

    def ranked(query: int | None, heap: list) -> list[tuple]:
        return [(query, rank, -other, score) for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]

    def record(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()), strict=True)], ["query_id", "rank", "vec_id", "score"])

    best = meet.mapInArrow(tiles, "query_id bigint, vec_id bigint, score double")
    return best.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge, "query_id bigint, rank int, vec_id bigint, score double")
