"""A stored list of a table's data files that is kept up to date from run to run.

The list is a staged table: its partitions are the folders of the table and its rows their files.
A refresh lists only the folders above the last level, which tells when each partition folder was
last changed, and then the folders whose time differs from the stored one. That needs a file
system that keeps such times, as HDFS does; object stores don't.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.session import checkpointed, run_folder
from warehouse_migrate.sources.data_files import list_files
from warehouse_migrate.sources.staged_table import StagedTable
from warehouse_migrate.sources.warehouse import folder_of

MANIFEST = "folder string, folder_modified timestamp, file_path string, length bigint, modified timestamp"
#: Folders that the driver passes to one listing, and names of folders that it holds at once.
FOLDERS_AT_ONCE = 10_000


def manifest(spark: SparkSession, folder: str) -> StagedTable:
    """The manifest stored in ``folder``, empty at first."""
    return StagedTable(spark, folder, MANIFEST, ["folder"])


def leaf_folders(spark: SparkSession, location: str, levels: int) -> Iterator[tuple[str, datetime.datetime]]:
    """Every folder ``levels`` below ``location``, as a URI, and when it was last changed."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def below(path, left: int) -> Iterator[tuple[str, datetime.datetime]]:
        found = fs.listStatusIterator(path)
        while found.hasNext():
            status = found.next()
            if not status.isDirectory() or status.getPath().getName()[0] in "_.":
                continue
            if left > 1:
                yield from below(status.getPath(), left - 1)
            else:
                yield status.getPath().toUri().toString(), datetime.datetime.fromtimestamp(status.getModificationTime() / 1000, datetime.timezone.utc)

    return below(top, levels)


def stored_folders(spark: SparkSession, location: str, levels: int) -> DataFrame:
    """``leaf_folders`` as a table, written in portions so that the driver never holds them all."""
    path, found = run_folder(spark, "folders"), leaf_folders(spark, location, levels)
    schema = "folder string, folder_modified timestamp"
    spark.createDataFrame([], schema).write.parquet(path)
    while portion := list(islice(found, FOLDERS_AT_ONCE)):
        spark.createDataFrame(portion, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def files_in(spark: SparkSession, location: str, folders: DataFrame, every: bool) -> DataFrame:
    """The data files of ``folders``: one listing of the whole table if ``every`` folder is wanted, else of these alone."""
    if every:
        listed = [list_files(spark, location)]
    else:
        names, listed = folders.select("folder").toLocalIterator(), []
        jvm = spark.sparkContext._jvm
        while portion := [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r.folder)).toString() for r in islice(names, FOLDERS_AT_ONCE)]:
            listed.append(checkpointed(list_files(spark, *portion)))
    files = spark.createDataFrame([], "file_path string, length bigint, modified timestamp")
    for part in listed:
        files = files.unionByName(part)
    # Both listings print URIs, but may differ in the slashes after the scheme.
    plain = F.regexp_replace(folder_of("file_path"), "^file:/+", "file:/")
    return files.withColumn("folder", plain).join(folders, "folder")


def refresh(spark: SparkSession, location: str, levels: int, known: StagedTable) -> DataFrame:
    """Bring ``known`` up to date; return ``folder, status, files_before, files_after`` of every folder.

    ``status`` is "new", "gone", "changed" if its files differ in number, size or time, or "same".
    A folder without data files is not listed in the manifest.
    """
    known.finish()

    def summary(rows: DataFrame, name: str) -> DataFrame:
        state = F.struct(F.count(F.lit(1)).alias("n"), F.sum("length"), F.max("modified"), F.sum(F.xxhash64("file_path").cast("decimal(38,0)")))
        return rows.groupBy("folder").agg(state.alias(name), F.max("folder_modified").alias(f"{name}_modified"))

    before = checkpointed(summary(known.rows(), "before"))
    now = stored_folders(spark, location, levels).withColumn("folder", F.regexp_replace("folder", "^file:/+", "file:/"))
    first = before.isEmpty()
    stale = now.join(before, "folder", "left").where("NOT before_modified <=> folder_modified").select("folder", "folder_modified")
    stale = checkpointed(stale)
    files = checkpointed(files_in(spark, location, bounded_broadcast(stale, known.max_rows), first))
    seen = before.join(now.select("folder", F.lit(True).alias("there")), "folder", "full").join(stale.select("folder", F.lit(True).alias("listed")), "folder", "left")
    seen = seen.join(summary(files, "after"), "folder", "left").where("before IS NOT NULL OR after IS NOT NULL")
    after = F.when(F.col("listed"), F.col("after")).when(F.col("there"), F.col("before"))
    counts = [F.coalesce(c, F.lit(0)).cast("long") for c in (F.col("before.n"), after["n"])]
    status = F.when(F.col("before").isNull(), "new").when(after.isNull(), "gone").when(F.col("before") == after, "same").otherwise("changed")
    result = checkpointed(seen.select("folder", status.alias("status"), counts[0].alias("files_before"), counts[1].alias("files_after"), F.coalesce("listed", F.lit(False)).alias("listed")))
    action = F.when(F.col("status") == "new", "add").when(F.col("status") == "gone", "drop").otherwise("replace")
    changes = result.where("listed OR status = 'gone'").select("folder", action.alias("action"), F.col("files_before").alias("rows_before"), F.col("files_after").alias("rows_after"))
    if not changes.isEmpty():
        known.switch(known.stage(files, changes))
    return result.drop("listed")
