"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on what the stage before it kept; its result
is written as Parquet and read again, so a lost executor costs at most a part of one stage.
``folder`` holds the ``labels`` that the toxicity patterns are learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.llm import ngram_join, packing, source_mix, substring_dedup, toxicity
from warehouse_migrate.llm.queries import table
from warehouse_migrate.llm.tokens import default_tokenizer
from warehouse_migrate.session import checkpointed, run_folder

TOXIC = 0.5
MAX_REJECTED = 2_000_000


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``rejected``; rows without a key stay."""
    rejected = checkpointed(rejected.select("doc_id").distinct())
    return docs.join(bounded_broadcast(rejected, MAX_REJECTED), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC``."""
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model, F.col("doc_id"))
    return without(docs, scored.where(F.col("score") >= TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest key."""
    groups = ngram_join.similar_documents(docs)
    return without(docs, groups.where("component_id < doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing left go."""
    cut = substring_dedup.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_bytes")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as its source's share of the mix asks for."""
    mix = source_mix.mixed(docs).where("copies > 0")
    return mix.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document lies in which training sequence."""
    return packing.pack_documents(packing.count_tokens(docs, default_tokenizer()))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
