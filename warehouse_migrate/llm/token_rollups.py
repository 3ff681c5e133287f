"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is reduced to one row per total that it touches: documents and tokens added
(or, negative, removed). Totals are the sum of all committed batches, so a change never needs
the documents it does not concern.

A batch counts once, however often it is sent. Its rows are first written to a folder of their
own, and count only when a commit row names that folder. If a job dies in between, or two run at
once, the batch's first commit row decides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast

KEYS = ("source", "lang", "tokenizer")
DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
COMMITS = "batch_id string, attempt string"
MAX_BATCHES = 1_000_000


def signed(rows: DataFrame, tokens: str, sign: int) -> DataFrame:
    """Changes that add (``sign`` 1) or remove (-1) each row with its count in column ``tokens``."""
    return rows.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.coalesce(F.col(tokens), F.lit(0))).cast("long").alias("tokens"))


def revised(rows: DataFrame, old: str, new: str) -> DataFrame:
    """Changes that replace the count in column ``old`` by that in ``new``."""
    return rows.select(*KEYS, F.lit(0).cast("long").alias("documents"), (F.coalesce(F.col(new), F.lit(0)) - F.coalesce(F.col(old), F.lit(0))).cast("long").alias("tokens"))


class TokenLedger:
    """The committed changes below ``folder``, which is created when it is new."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        spark.createDataFrame([], DELTAS).write.mode("ignore").parquet(f"{self.folder}/deltas/attempt=none")
        spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(f"{self.folder}/commits")

    def commits(self) -> DataFrame:
        """One row per committed batch: its id and the attempt that counts."""
        return self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch; False, and nothing changes, if it is already committed."""
        if self.commits().where(F.col("batch_id") == batch_id).take(1):
            return False
        attempt = f"run-{uuid.uuid4().hex}"
        deltas = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        deltas.write.mode("errorifexists").parquet(f"{self.folder}/deltas/attempt={attempt}")
        self.spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Current ``documents`` and ``tokens`` per key; keys that no document is left for are gone."""
        deltas = self.spark.read.schema(f"{DELTAS}, attempt string").parquet(f"{self.folder}/deltas")
        counted = deltas.join(bounded_broadcast(self.commits(), MAX_BATCHES), "attempt", "left_semi")
        totals = counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents <> 0 OR tokens <> 0")


def surplus_copies(rows: DataFrame, tokens: str) -> DataFrame:
    """Changes that remove all but the first document (by ``doc_id``) of each equal ``digest``.

    Copies are summed per key before they meet, so a text with very many copies stays small.
    """
    summed = rows.groupBy("digest", *KEYS).agg(F.count(F.lit(1)).alias("n"), F.max(tokens).alias("each"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in KEYS])
    removed = F.col("n") - F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    return summed.withColumn("removed", removed).where("removed > 0").select(*KEYS, (-F.col("removed")).alias("documents"), (-F.col("removed") * F.col("each")).alias("tokens"))
