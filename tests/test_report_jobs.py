"""Count-report jobs against their expected-result SQL, on sf0.01 and on the odd copy."""

import pytest

from warehouse_migrate.plans import report_jobs

NAMES = [
    "parse_count_reports",
    "table_count_diff",
    "partition_count_diff",
    "reconcile_count_reports",
    "count_report_roundtrip",
    "partition_key_skew",
]


def test_partition_size_quantiles_within_rank_error(spark, sf001):
    counts = report_jobs.source_partition_counts(spark, sf001, report_jobs.DEFAULT)
    values = sorted(r[0] for r in counts.select("row_count").collect())
    n = len(values)
    row = report_jobs.partition_size_quantiles(spark, sf001).collect()[0]
    assert row["n"] == n and row["max_rows"] == values[-1]
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        exact_rank = q * n
        ranks = [i for i, v in enumerate(values, 1) if v == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
