"""The data files of a table with one folder level per partition key, and what they state about themselves.

Spark lists the folders in parallel; names starting with "_" or "." are no data files. Files come
back as rows, so that the driver holds no list of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.sources.warehouse import decode_listed_path, list_files

def key_from_path(path: str, key: str) -> Column:
    """The value of ``key`` in a partition folder's name, exactly as text.

    Folder names write some characters as %XX, and the listing writes "%" and others as %XX again.
    """
    return decode_listed_path(decode_listed_path(F.regexp_extract(path, f"/{key}=([^/]*)/", 1)))


def footer_row_counts(spark: SparkSession, location: str, keys: list[str]) -> DataFrame:
    """Per partition folder of a Parquet table: ``keys``, ``row_count`` and ``status``.

    Only the footers are read. If a file has lost its footer, as files cut off in copying have, the
    whole folder is ``damaged`` and its count null; otherwise it is ``ok``. A file that states no
    rows counts as damaged too: partitioned writes make none.
    """
    # Any column will do as the schema, as none is read.
    rows = spark.read.schema("unread string").option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true").parquet(location)
    stated = rows.select(F.col("_metadata.file_path").alias("file_path")).groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    files = list_files(spark, location).join(stated, "file_path", "left")
    whole = F.count_if(F.col("n").isNull()) == 0
    found = files.groupBy(*[key_from_path("file_path", k).alias(k) for k in keys]).agg(
        F.when(whole, F.sum("n")).alias("row_count"), F.when(whole, "ok").otherwise("damaged").alias("status")
    )
    return found.select(*keys, "row_count", "status")
