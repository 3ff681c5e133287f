"""Warehouse tables: loading, copying with the same partitioning, and scanning by location.

``copy_table`` writes a partitioned copy with one folder level per key and no extra data
folder, rebalanced on the keys so a hot partition is split across tasks while each task still
writes few folders. Partition overwrite is dynamic, so a rerun after a stop replaces exactly
the partitions it writes, and every partition ends up once.

``partition_location_scan`` reads a table from the folders registered in the catalog, custom
ones included, and takes key values from the catalog rather than from folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.functions.text import strip_one_trailing_slash
from warehouse_migrate.session import checkpointed

# Row schema of the ledger transfers table, partition keys last.
TRANSFERS_SCHEMA = (
    "transfer_id bigint, account_id bigint, amount decimal(12,2), currency string, memo string, "
    "tags array<string>, detail struct<channel:string,device:string>, event_ts timestamp_ntz, "
    "ds string, region string"
)
TRANSFERS_KEYS = ["ds", "region"]


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/{name}.parquet")


class TargetExistsError(FileExistsError):
    """Raised when a copy would write into a folder that already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def existing_paths(spark: SparkSession, paths: list[str], threads: int = 32) -> list[str]:
    """The given paths that exist, checked from a pool of driver threads (as Spark itself
    checks the paths given to a reader)."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=threads) as pool:
        found = list(pool.map(lambda p: path_exists(spark, p), paths))
    return [p for p, ok in zip(paths, found) if ok]


def copy_table(df: DataFrame, keys: list[str], location: str, fmt: str = "parquet", resume: bool = False) -> None:
    """Write ``df`` under ``location`` partitioned by ``keys`` (one folder level per key).

    A first run fails if ``location`` exists. With ``resume=True`` the write replaces only the
    partitions present in ``df`` (dynamic partition overwrite), so rerunning a stopped copy, or
    recopying a list of partitions, leaves each partition exactly once.
    """
    spark = df.sparkSession
    if not resume and path_exists(spark, location):
        raise TargetExistsError(location)
    writer = df.hint("rebalance", *keys).write.format(fmt).partitionBy(*keys)
    if resume:
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(location)
    else:
        writer.mode("errorifexists").save(location)


def read_copy(spark: SparkSession, location: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned copy with an explicit schema: key values stay text ('01' is not '1')."""
    return spark.read.schema(schema).format(fmt).load(location)


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """``file_path, length, modified`` of all data files below ``folders``; their contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(folders))
    return found.select(F.col("_metadata.file_path").alias("file_path"), "length", F.col("modificationTime").alias("modified"))


def folder_of(path_col: str) -> F.Column:
    """The folder of a file path (everything before the last '/')."""
    return F.regexp_extract(F.col(path_col), r"^(.*)/[^/]*$", 1)


def decode_listed_path(c: F.Column) -> F.Column:
    """Undo the one level of %-encoding a file listing applies; '+' stays '+'."""
    protected = F.replace(c, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), c)


def ancestor_folders(path_col: str) -> F.Column:
    """Every folder above and including the folder of a file, on '/' boundaries."""
    parts = F.split(folder_of(path_col), "/")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )


def match_files_to_locations(files: DataFrame, locations: DataFrame, max_rows: int) -> DataFrame:
    """Assign each file to the partitions whose location is its deepest enclosing folder.

    ``files`` has ``file_path`` as a file listing prints it (%-encoded once); ``locations``
    has ``part_id`` and ``location``. Each path is decoded once and expands to its ancestor
    folders (a few per file), which equi-join the locations with one trailing '/' removed;
    no range or cross join is needed, and ``.../k=1`` never holds ``.../k=10/x``. The deepest
    match wins; partitions sharing that folder all match. Returns distinct
    ``(file_path, part_id)`` with the path as listed.
    """
    locs = locations.select("part_id", strip_one_trailing_slash("location").alias("folder")).filter(
        F.col("folder").isNotNull()
    )
    decoded = files.select("file_path").distinct().withColumn("_decoded", decode_listed_path(F.col("file_path")))
    candidates = decoded.select("file_path", F.explode(ancestor_folders("_decoded")).alias("folder"))
    hits = candidates.join(bounded_broadcast(locs, max_rows), "folder")
    deepest = hits.groupBy("file_path").agg(F.max(F.length("folder")).alias("_depth"))
    return (
        hits.join(deepest, "file_path")
        .filter(F.length("folder") == F.col("_depth"))
        .select("file_path", "part_id")
        .distinct()
    )


def top_level_folders(parts: DataFrame, max_rows: int) -> DataFrame:
    """Distinct partition folders that lie inside no other partition folder.

    Reading only these (recursively) reads every file once, even when locations nest.
    """
    folders = parts.select(strip_one_trailing_slash("location").alias("folder")).filter(
        F.col("folder").isNotNull()
    ).distinct()
    parts_of = F.split("folder", "/")
    above = folders.select(
        "folder",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size(parts_of) - 1), lambda i: F.array_join(F.slice(parts_of, 1, i), "/"))
        ).alias("above"),
    )
    nested = above.join(
        bounded_broadcast(folders.select(F.col("folder").alias("above")), max_rows), "above", "left_semi"
    ).select("folder")
    return folders.join(nested, "folder", "left_anti")


def partition_location_scan(
    spark: SparkSession,
    parts: DataFrame,
    schema: StructType | str,
    keys: list[str],
    fmt: str = "parquet",
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Read a table from its registered partition folders, with key values from the catalog.

    ``parts`` has ``part_id``, ``location`` and one column per key holding the catalog value.
    Files are read recursively below every outermost existing location with the row schema
    (``schema`` minus the keys); each file is matched to the partition whose folder holds it,
    on whole folder names, and takes that partition's key values. Files are matched from their
    listing, so rows are read once and only look up their file. The folder list of one
    table is catalog-sized; it is collected only to name the folders to read, and the
    folders' existence is checked from a pool of driver threads (registered but never
    written partitions have no folder).
    """
    schema = as_struct(schema)
    # Every step below needs the partitions; finding them may take a scan of the whole catalog.
    parts = checkpointed(parts.select("part_id", "location", *keys))
    row_schema = StructType([f for f in schema.fields if f.name not in keys])
    folders = existing_paths(spark, [r[0] for r in top_level_folders(parts, max_rows).collect()])
    if not folders:
        return spark.createDataFrame([], schema)
    data = (
        spark.read.schema(row_schema)
        .format(fmt)
        .option("recursiveFileLookup", "true")
        .load(folders)
        .withColumn("_listed_path", F.col("_metadata.file_path"))
    )
    listed = list_files(spark, *folders).select(F.col("file_path").alias("_listed_path"))
    files = listed.withColumn("file_path", F.regexp_replace("_listed_path", "^file:(//)?(?=/)", ""))
    matched = match_files_to_locations(files, parts.select("part_id", "location"), max_rows)
    values = parts.select("part_id", *keys)
    matched = matched.join(bounded_broadcast(values, max_rows), "part_id")
    file_keys = files.join(matched, "file_path").select("_listed_path", *keys)
    joined = data.join(bounded_broadcast(file_keys, max_rows), "_listed_path")
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
