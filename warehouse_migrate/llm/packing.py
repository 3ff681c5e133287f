"""Pack documents into training sequences of several permitted lengths, by best fit.

Documents are spread over packing groups by a hash of their key; each group is packed on its own
by one task, so nothing but sizes of a bounded number of documents is held in memory. Within a
group, pieces go from long to short into the open sequence that they fill best. Where none has
room, a sequence is opened whose length costs least for each token it can expect to hold. In
the end each sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from warehouse_migrate.llm.blocks import map_texts
from warehouse_migrate.llm.tokens import encode, piece_ids
from warehouse_migrate.session import checkpointed

LENGTHS = (512, 1024, 2048, 4096)
#: A sequence of n tokens costs ``OVERHEAD + n * (1 + n / ATTENTION)``: a fixed part, and attention over its length.
OVERHEAD = 64
ATTENTION = 16384
GROUP_DOCUMENTS = 100_000
PACKED = "doc_id bigint, piece int, piece_start bigint, n_tokens int, sequence_id bigint, sequence_length int, offset int"


def cost(length: int) -> float:
    return OVERHEAD + length * (1 + length / ATTENTION)


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces of ``sizes`` (each at most the longest length): their sequence, offset and its length.

    Equal sizes are placed in the order given. Sequences are numbered as they are opened.
    """
    order = np.argsort(-sizes, kind="stable")
    rest = int(sizes.sum())
    where, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    capacity: list[int] = []
    used: list[int] = []
    gaps: list[int] = []  # distinct free spaces, ascending
    with_gap: dict[int, list[int]] = {}
    for item in order.tolist():
        size = int(sizes[item])
        rest -= size
        at = bisect_left(gaps, size)
        if at < len(gaps):
            gap = gaps[at]
            one = with_gap[gap].pop()
            if not with_gap[gap]:
                del with_gap[gap], gaps[at]
        else:
            one = len(used)
            capacity.append(min((n for n in lengths if n >= size), key=lambda n: (cost(n) / min(n, size + rest), n)))
            used.append(0)
            gap = capacity[one]
        where[item], offset[item] = one, used[one]
        used[one] += size
        if gap := gap - size:
            if gap not in with_gap:
                with_gap[gap] = []
                insort(gaps, gap)
            with_gap[gap].append(one)
    permitted = np.array(sorted(lengths))
    final = permitted[np.searchsorted(permitted, used)] if used else np.zeros(0, np.int64)
    return where, offset, final


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), end_tokens: int = 1) -> DataFrame:
    """The columns ``keep`` and ``n_tokens`` of each whole text, end token included; null texts hold only that."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(encode(body.as_py(), tokenizer)) // 4 + end_tokens for body in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes, pa.int64())], [*keep, "n_tokens"])
        # Workers live on after a task; their memory is for the next one.
        piece_ids(tokenizer).clear()

    kept = docs.select(*keep)
    return map_texts(docs.select(*keep, F.col(text)), count, StructType([*kept.schema.fields, StructField("n_tokens", LongType())]))


def pack_documents(counted: DataFrame, lengths: tuple[int, ...] = LENGTHS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """One row per piece of a document: where it lies in which training sequence.

    ``counted`` has ``doc_id`` and ``n_tokens``. A document longer than the longest permitted
    length is cut into pieces of that length and a rest. Rows with equal or null keys are packed
    like others; rows without tokens take no room and are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None:
            return
        keys, totals = table.column("doc_id").combine_chunks(), table.column("n_tokens").to_numpy()
        longest = max(lengths)
        pieces = -(-totals // longest)
        document = np.repeat(np.arange(len(totals)), pieces)
        piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sizes = np.minimum(longest, totals[document] - piece * longest)
        where, offset, final = best_fit(sizes, lengths)
        group = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [
                keys.take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(piece * longest, pa.int64()), pa.array(sizes, pa.int32()),
                pa.array((group << 32) + where, pa.int64()), pa.array(final[where], pa.int32()), pa.array(offset, pa.int32()),
            ],
            ["doc_id", "piece", "piece_start", "n_tokens", "sequence_id", "sequence_length", "offset"],
        )

    counted = checkpointed(counted.where("n_tokens > 0"))
    groups = -(-counted.count() // group_documents) or 1
    spread = F.xxhash64("doc_id", F.monotonically_increasing_id())
    grouped = counted.withColumn("_spread", spread).repartition(groups, "_spread").sortWithinPartitions("doc_id", "_spread")
    return grouped.select("doc_id", "n_tokens").mapInArrow(pack, PACKED)
