"""Streaming jobs: their caught-up results equal the batch answers, and a stopped stream
resumes from its checkpoint without counting anything twice."""

import os

import pytest
from compare import assert_same

from warehouse_migrate.plans import expected_sql, streaming_jobs

NAMES = [
    "streaming_partition_counts",
    "streaming_count_reconcile",
    "streaming_add_partition_ddl",
    "partitions_created_per_day",
]


def _split_copy(spark, src_dir, name, dest, parts):
    """Write a table as several shuffled files, to be streamed in arbitrary batches."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    pieces = df.randomSplit([1.0] * parts, seed=11)
    for i, piece in enumerate(pieces):
        piece.write.parquet(os.path.join(dest, f"{name}.parquet.{i:02d}"))


def test_partition_counts_resume_after_stop(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    df = spark.read.parquet(os.path.join(sf001, "transfers_raw.parquet"))
    first, second = df.randomSplit([0.4, 0.6], seed=3)
    first.write.parquet(os.path.join(landing, "transfers_raw.parquet.a"))
    work = os.path.join(scratch_dir, "work")
    streaming_jobs.streaming_partition_counts(spark, landing, work)
    second.write.parquet(os.path.join(landing, "transfers_raw.parquet.b"))
    resumed = streaming_jobs.streaming_partition_counts(spark, landing, work)
    assert_same(resumed, sf001, expected_sql("streaming_partition_counts"))


def _catalog_landing(spark, sf001, landing, split_partitions):
    for name in ("ms_dbs", "ms_tbls", "ms_partition_keys", "ms_sds", "ms_partition_key_vals", "ms_columns",
                 "ms_table_params", "ms_serdes"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(landing, f"{name}.parquet"))
    parts = spark.read.parquet(os.path.join(sf001, "ms_partitions.parquet"))
    return parts.randomSplit(split_partitions, seed=9)


def test_partitions_per_day_count_late_arrivals(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    early, late = _catalog_landing(spark, sf001, landing, [0.7, 0.3])
    late.write.parquet(os.path.join(landing, "ms_partitions.parquet.a"))
    work = os.path.join(scratch_dir, "work")
    streaming_jobs.partitions_created_per_day(spark, landing, work_dir=work)
    early.write.parquet(os.path.join(landing, "ms_partitions.parquet.b"))
    resumed = streaming_jobs.partitions_created_per_day(spark, landing, work_dir=work)
    assert_same(resumed, sf001, expected_sql("partitions_created_per_day"))


def test_streamed_quarantine_equals_the_batch_quarantine(spark, sf001, scratch_dir):
    from warehouse_migrate.operators import reconcile
    from warehouse_migrate.plans import report_jobs
    from warehouse_migrate.settings import MigrationSettings
    from warehouse_migrate.sources.catalog import read_catalog

    work = os.path.join(scratch_dir, "work")
    streaming_jobs.streaming_count_reconcile(spark, sf001, work_dir=work)
    streamed = spark.read.parquet(os.path.join(work, "quarantine"))
    split = reconcile.split_count_lines(
        report_jobs.read_count_lines(spark, sf001), reconcile.catalog_key_lists(read_catalog(spark, sf001)),
        MigrationSettings(),
    )
    batch = reconcile.quarantined(split)
    key = ["side", "file_name", "line_no", "reason"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))
    assert batch.count() > 0


def test_unshown_rows_do_not_depend_on_arrival(spark, scratch_dir):
    # Made-up rows: an event an hour, the target misses some and shows others too late, in any order.
    import datetime
    import random

    start, hour = datetime.datetime(2024, 1, 1), datetime.timedelta(hours=1)
    source = [(i, start + i * hour) for i in range(240)] + [(3, start + 3 * hour), (7, None)]
    target = [(i, at, at + hour * (49 if i % 10 == 1 else 48)) for i, at in source[:240] if i % 10]
    random.Random(4).shuffle(source)
    random.Random(5).shuffle(target)
    schema, shown = "id bigint, at timestamp_ntz", "id bigint, at timestamp_ntz, shown timestamp_ntz"
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")

    def arrive_and_list(sources, targets):
        spark.createDataFrame(sources, schema).write.mode("append").parquet(f"{landing}/source")
        spark.createDataFrame(targets, shown).write.mode("append").parquet(f"{landing}/target")
        streams = [spark.readStream.schema(s).parquet(f"{landing}/{side}") for side, s in (("source", schema), ("target", shown))]
        found = [tuple(r) for r in streaming_jobs.streaming_row_reconcile(*streams, "id", "at", "shown", work).collect()]
        seen_source.extend(sources)
        seen_target.extend(targets)
        due = max(at for _, at in seen_source if at) - 48 * hour
        in_time = {(i, at) for i, at, when in seen_target if when <= at + 48 * hour}
        assert sorted(found) == sorted({(i, at) for i, at in seen_source if at and at < due} - in_time)
        return found

    seen_source, seen_target = [], []
    for part in range(3):
        arrive_and_list(source[part::3], target[part * 20 : part * 20 + 20])
    found = arrive_and_list([(999, start + 300 * hour)], target[60:])
    assert len(found) == 48
