"""Shared-folder helpers: where jobs checkpoint, write reports and keep scratch output.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a cluster). It is read from the session and never invented here; a job fails with a
clear message when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    found = sc_dir or conf_dir
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes ``df`` once (an RDD checkpoint
    computes it a second time unless cached) and stores it column-wise. The table survives
    the loss of any executor, as it lives on the shared file system.
    """
    spark = df.sparkSession
    path = run_folder(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
