"""Read a table whose partitions differ in format, delimiter and columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warehouse_migrate.functions.delimited import values_of
from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import strip_one_trailing_slash
from warehouse_migrate.sources.warehouse import as_struct, decode_listed_path, folder_of

#: How the files of a partition are read; delimiter and columns matter for text only, as Parquet names its columns.
DESCRIPTOR = ["format", "delimiter", "columns"]


def plain_folder(path: str) -> F.Column:
    """The folder of a listed file, decoded and without the scheme of local paths."""
    return F.regexp_replace(decode_listed_path(folder_of(path)), "^file:/+", "/")


def mixed_partition_scan(spark: SparkSession, parts: DataFrame, schema: StructType | str, keys: list[str], max_rows: int = 1_000_000) -> DataFrame:
    """All rows of the partitions ``parts``, each read the way it is registered.

    ``parts`` has one row per partition: ``location``, ``format`` ("text" or "parquet"),
    ``delimiter``, ``columns`` (names in the order of the file) and one column per key, whose
    values are taken from here and not from folder names. Partitions with the same descriptor
    share one scan, so there are as many scans as descriptors. Columns of ``schema`` that a
    partition lacks are null. The locations must exist.
    """
    schema = as_struct(schema)
    stored = StructType([f for f in schema.fields if f.name not in keys])
    parts = parts.withColumn("location", strip_one_trailing_slash("location"))
    found = spark.createDataFrame([], schema)
    for kind in parts.select(*DESCRIPTOR).distinct().collect():
        own = parts
        for name in DESCRIPTOR:
            own = own.where(F.col(name).eqNullSafe(F.lit(kind[name]).cast(parts.schema[name].dataType)))
        folders = [r.location for r in own.select("location").distinct().toLocalIterator()]
        if kind.format == "text":
            lines = spark.read.schema("value string").option("lineSep", "\n").text(folders)
            rows = lines.select(values_of(F.col("value"), kind.delimiter).alias("v"), F.col("_metadata.file_path").alias("path"))
            place = {name: i for i, name in enumerate(kind.columns)}
            values = [(F.get("v", F.lit(place[f.name])) if f.name in place else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.fields]
            rows = rows.select(*values, "path")
        else:
            rows = spark.read.schema(stored).format(kind.format).load(folders).select(*stored.names, F.col("_metadata.file_path").alias("path"))
        values = bounded_broadcast(own.select(F.regexp_replace("location", "^file:/+", "/").alias("folder"), *keys), max_rows)
        found = found.unionByName(rows.withColumn("folder", plain_folder("path")).join(values, "folder").select(*schema.names))
    return found
