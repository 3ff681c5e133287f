"""Hand texts and blocks to Python workers in portions, so that a task's memory is that of one portion."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts in one Arrow batch. Spark's default of 10,000 takes tens of megabytes on both sides of the pipe.
BATCH_TEXTS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: A batch ends with the row that takes it over this size. Spark's default of 64 MB is held on both sides of the pipe, too.
BATCH_BYTES = 4 << 20
BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow(work, schema)`` in batches of at most ``BATCH_TEXTS`` rows and about ``BATCH_BYTES``.

    Spark reads both sizes when the plan runs, so the session keeps them. Results do not depend
    on them. Workers outlive their tasks, so each gives free memory back at the end.
    """

    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_TEXTS:
        conf.set(BATCH_SETTING, BATCH_TEXTS)
    conf.set(BYTES_SETTING, BATCH_BYTES)
    return rows.mapInArrow(released, schema)


def dealt_into(rows: DataFrame, partitions: int) -> DataFrame:
    """``rows`` with every value of their first column, ``block``, together in one partition and in a row."""
    return rows.repartition(partitions, "block").sortWithinPartitions("block")


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows of one block after another, from batches of ``dealt_into``."""
    waiting, current = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.diff(numbers, prepend=numbers[0] - 1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(numbers)], strict=True):
            if waiting and numbers[start] != current:
                yield waiting
                waiting = []
                pa.default_memory_pool().release_unused()
            current = numbers[start]
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield waiting
    del waiting
    pa.default_memory_pool().release_unused()
