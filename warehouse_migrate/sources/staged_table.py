"""A partitioned table whose partitions are replaced together, in one step that can't be half done.

A run first stages the rows of the partitions that change, then a list of those partitions, and
then switches: it creates one empty folder. Readers take every partition from the last switched
run that lists it, so they see all of a run's changes or none. A run that stopped before its
switch is finished by ``finish`` if its list is complete, and ignored otherwise. Nothing is ever
overwritten or removed; earlier runs stay as they were.

    <folder>/rows/run=3/...        rows of the partitions that run 3 adds or replaces
    <folder>/partitions/run=3/...  the partitions that run 3 adds, replaces or drops
    <folder>/switched/3            exists once run 3 counts
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.sources.warehouse import as_struct, path_exists

CHANGE = "action string, rows_before bigint, rows_after bigint"


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


class StagedTable:
    """``schema`` is that of the rows, ``keys`` the columns that name a partition; they hold no nulls."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str, keys: list[str], max_rows: int = 1_000_000) -> None:
        self.spark, self.folder, self.schema, self.keys, self.max_rows = spark, folder.rstrip("/"), as_struct(schema), keys, max_rows
        self.listed = StructType([f for f in self.schema.fields if f.name in keys] + as_struct(CHANGE).fields)

    def _read(self, kind: str, schema: StructType) -> DataFrame:
        """Rows of all switched runs with their ``run``."""
        base = f"{self.folder}/{kind}"
        paths = [f"{base}/run={run}" for run in self.runs()]
        with_run = StructType([*schema.fields, StructField("run", IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], with_run)
        return self.spark.read.schema(with_run).option("basePath", base).parquet(*paths)

    def runs(self) -> list[int]:
        """The runs that count, in order."""
        return sorted(int(name) for name in child_names(self.spark, f"{self.folder}/switched"))

    def partitions(self) -> DataFrame:
        """The keys of every partition with the ``run`` that wrote it last; dropped ones are left out."""
        last = self._read("partitions", self.listed).groupBy(*self.keys).agg(F.max(F.struct("run", "action")).alias("last"))
        return last.where("last.action <> 'drop'").select(*self.keys, "last.run")

    def rows(self) -> DataFrame:
        current = bounded_broadcast(self.partitions(), self.max_rows)
        return self._read("rows", self.schema).join(current, [*self.keys, "run"], "left_semi").select(*self.schema.names)

    def stage(self, rows: DataFrame, changes: DataFrame) -> int:
        """Store the rows of all added and replaced partitions and then the list of changes; return the run."""
        taken = [int(name.removeprefix("run=")) for kind in ("rows", "partitions") for name in child_names(self.spark, f"{self.folder}/{kind}") if name.startswith("run=")]
        run = max(taken, default=0) + 1
        rows.select(*self.schema.names).hint("rebalance", *self.keys).write.mode("errorifexists").parquet(f"{self.folder}/rows/run={run}")
        changes.select(*self.listed.names).write.mode("errorifexists").parquet(f"{self.folder}/partitions/run={run}")
        return run

    def switch(self, run: int) -> None:
        """Make a staged run count."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/switched/{run}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def finish(self) -> list[int]:
        """Switch the runs that were staged whole after the last switched one, and return them."""
        done = max(self.runs(), default=0)
        staged = sorted(int(name.removeprefix("run=")) for name in child_names(self.spark, f"{self.folder}/partitions") if name.startswith("run="))
        left = [run for run in staged if run > done and path_exists(self.spark, f"{self.folder}/partitions/run={run}/_SUCCESS")]
        for run in left:
            self.switch(run)
        return left
