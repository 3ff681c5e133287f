"""The operators applied to whole tables: each job takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.llm import language_id, ngram_join, packing, quality_rules, source_mix, substring_dedup, token_rollups, token_shards, toxicity, vector_search
from warehouse_migrate.llm.tokens import default_tokenizer
from warehouse_migrate.session import checkpointed, run_folder

END_ID = 1
FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """One fifth of the documents, chosen by a checksum of their key, is never learned from."""
    return F.crc32(F.col(key).cast("string")) % FOLDS == 0


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as grammar-compressed token shards and read back where each one lies, its length and checksum."""
    path = run_folder(spark, "token-shards")
    token_shards.write_token_shards(table(spark, folder, "documents"), path, tokenizer or default_tokenizer(), END_ID)
    return token_shards.read_token_digests(spark, path)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with patterns learned from the labels that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, F.col("doc_id"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "matched_clauses")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with prototypes from the documents that are not held out."""
    docs = table(spark, folder, "documents")
    prototypes = language_id.language_prototypes(docs.where(~held_out()))
    found = language_id.identify_languages(docs, prototypes, F.col("doc_id"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_totals(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals by source, language and tokenizer after three batches of changes.

    Documents enter with an estimate of a token per four characters, exact counts then revise it,
    and all but the first of equal texts are taken out again.
    """
    path = tokenizer or default_tokenizer()
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", "lang", F.lit(os.path.basename(path)).alias("tokenizer"), F.ceil(F.length("text") / 4).alias("estimate"), F.md5("text").alias("digest"), "text"
    )
    counted = checkpointed(packing.count_tokens(docs, path, keep=("doc_id", "source", "lang", "tokenizer", "estimate", "digest")))
    ledger = token_rollups.TokenLedger(spark, run_folder(spark, "token-ledger"))
    ledger.commit("estimated", token_rollups.signed(counted, "estimate", 1))
    ledger.commit("counted", token_rollups.revised(counted, "estimate", "n_tokens"))
    ledger.commit("copies removed", token_rollups.surplus_copies(counted, "n_tokens"))
    return ledger.totals()


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by shared runs of five words."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the risk-controlled rules keep it."""
    judged = quality_rules.apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier document holds."""
    return substring_dedup.remove_repeats(table(spark, folder, "documents")).drop("text")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in which training sequence."""
    counted = packing.count_tokens(table(spark, folder, "documents"), tokenizer or default_tokenizer())
    return packing.pack_documents(counted)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every 20th vector."""
    return vector_search.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = source_mix.mixed(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
