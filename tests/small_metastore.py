"""A small metastore with edge cases, written as a snapshot folder for the jobs to read.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

from warehouse_migrate.settings import MigrationSettings
from warehouse_migrate.sources.catalog import RELATION_SCHEMAS

SETTINGS = MigrationSettings(
    pattern="%src%", old_uri="hdfs://old:8020/", new_uri="hdfs://new:9000/", old_name="_src_", new_name="_dst_"
)

ROWS = {
    "ms_dbs": [(1, "sales_src_db"), (2, "logs_src_db"), (3, "empty_src_db"), (4, "other")],
    "ms_tbls": [
        (10, 1, "customer", "MANAGED_TABLE"),
        (11, 1, "orders", "EXTERNAL_TABLE"),
        (12, 1, "orders_idx", "INDEX_TABLE"),
        (13, 1, "v_customer", "VIRTUAL_VIEW"),
        (14, 2, "events", "EXTERNAL_TABLE"),
        (15, 2, "staging", "EXTERNAL_TABLE"),
        (16, 4, "ignored", "MANAGED_TABLE"),
    ],
    "ms_partition_keys": [(11, 0, "status"), (12, 0, "status"), (14, 1, "kind"), (14, 0, "yr"), (15, 0, "yr")],
    "ms_partitions": [(100, 11, 200), (101, 11, 201), (102, 12, 202), (103, 14, 203), (104, 14, 204), (105, 14, 205)],
    "ms_partition_key_vals": [
        (100, 0, "F"), (101, 0, "O"), (102, 0, "F"),
        (103, 1, "o'b"), (103, 0, "2023"),
        (104, 0, "2024"), (104, 1, "__HIVE_DEFAULT_PARTITION__"),
        (105, 0, "2024"), (105, 1, "a_src_b"),
    ],
    "ms_sds": [
        (200, "hdfs://old:8020/wh/sales_src_db.db/orders/status=F"),
        (201, "hdfs://old:8020/jobs/out7"),
        (202, "hdfs://old:8020/idx/F"),
        (203, "hdfs://archive:8020/ev/1"),
        (204, "hdfs://old:8020/ev/2"),
        (205, "hdfs://old:8020/ev/3"),
    ],
}

# Columns given above, per relation; the others are null.
GIVEN = {
    "ms_dbs": ["db_id", "name"],
    "ms_tbls": ["tbl_id", "db_id", "tbl_name", "tbl_type"],
    "ms_partition_keys": ["tbl_id", "integer_idx", "pkey_name"],
    "ms_partitions": ["part_id", "tbl_id", "sd_id"],
    "ms_partition_key_vals": ["part_id", "integer_idx", "part_key_val"],
    "ms_sds": ["sd_id", "location"],
}


def write_snapshot(spark, folder: str, rows: dict | None = None) -> str:
    rows = rows or ROWS
    for name, ddl in RELATION_SCHEMAS.items():
        cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
        given = GIVEN.get(name, [])
        full = []
        for r in rows.get(name, []):
            values = dict(zip(given, r))
            if name == "ms_tbls":
                values.setdefault("create_time", 0)
            if name == "ms_partitions":
                values.setdefault("create_time", 0)
                values.setdefault("part_name", None)
            if name == "ms_sds":
                values.setdefault("is_compressed", False)
                values.setdefault("num_buckets", -1)
            full.append(tuple(values.get(c) for c in cols))
        spark.createDataFrame(full, ddl).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
