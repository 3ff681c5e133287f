"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. Each of its documents then gets an expected number
of copies that grows with the document's length class. The whole part of that number is taken
for certain. The fraction is an inclusion probability p: documents are ranked by the odds of a
random number over the odds of p, and taken in that order until the source's target is met.

The ranks come from a hash of the document's key, so reruns agree. Cut points are found from
sums per source and rank bucket; no task ever holds a whole source, however large. One small row
per source then decides on every document in a single scan, without a join on documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_migrate.functions.ordering import with_position
from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.llm.words import words
from warehouse_migrate.session import checkpointed

BUCKETS = 1 << 12
MAX_SOURCES = 100_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): shares of ``share`` times all words.

    Sources in code-point order, null last, take the weights in turn. A target stops at ``most``
    times its source; the excess goes to the others by weight until none is above.
    """
    turn = (F.col("_seq") - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ranked = with_position(sources, [F.col("source").asc_nulls_last()], "_seq").withColumn("_weight", weight)
    ranked = checkpointed(ranked)
    limit = F.col("source_size") * float(most)
    total = float(share) * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = limit <= F.col("_weight") * level
        at, used, free = ranked.agg(
            F.count(F.when(capped, 1)), F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0)), F.sum(F.when(~capped, F.col("_weight")))
        ).first()
        if at == full or not free:
            break
        level, full = (total - used) / free, at
    return ranked.select("source", "source_size", F.least(limit, F.col("_weight") * level).alias("target"))


def length_class(size: Column) -> Column:
    """Quarter powers of two, so all documents of a source fall into some hundred classes."""
    return F.floor(4 * F.log2(1.0 + size)).cast("int")


def inclusion_weight(size_class: Column) -> Column:
    """Longer documents carry more context and are taken more often, by the logarithm of their length."""
    return 1.0 + size_class / 16.0


def copies_per_weight(sized: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Per source the factor ``rate``: a document of weight w is expected ``least(most, rate * w)`` times."""
    classes = sized.groupBy("source", length_class(F.col("size")).alias("_class")).agg(F.sum("size").alias("_words"))
    classes = classes.join(bounded_broadcast(targets, MAX_SOURCES), classes["source"].eqNullSafe(targets["source"])).select(
        targets["source"], "source_size", "target", "_words", inclusion_weight(F.col("_class")).alias("_w")
    )
    # From the heaviest class down, classes reach the limit; the rest share what is left.
    heavier = Window.partitionBy("source").orderBy(F.desc("_w")).rowsBetween(Window.unboundedPreceding, -1)
    lighter = Window.partitionBy("source").orderBy(F.desc("_w")).rowsBetween(0, Window.unboundedFollowing)
    left = F.col("target") - float(most) * F.coalesce(F.sum("_words").over(heavier), F.lit(0))
    rated = classes.withColumn("_rate", F.try_divide(left, F.sum(F.col("_words") * F.col("_w")).over(lighter)))
    fits = F.when(F.col("_rate") * F.col("_w") <= float(most) * (1 + 1e-12), F.col("_rate"))
    return rated.groupBy("source", "source_size", "target").agg(F.coalesce(F.max(fits), F.max(float(most) / F.col("_w")), F.lit(0.0)).alias("rate"))


def expected_copies(size: Column, rate: Column, most: float) -> Column:
    return F.when(size > 0, F.least(F.lit(float(most)), rate * inclusion_weight(length_class(size)))).otherwise(F.lit(0.0))


def pareto_rank(key: Column, share: Column, seed: int) -> Column:
    """q / (1 + q) for q = odds of a random number / odds of ``share``; null where ``share`` is 0."""
    u = (F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.when(share > 1e-12, u * (1 - share) / (u * (1 - share) + (1 - u) * share))


def mix_plan(
    sized: DataFrame, key: str = "doc_id", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``rate`` and ``cut``, the last rank taken.

    ``sized`` has ``key``, ``source`` and ``size`` (words).
    """
    sources = checkpointed(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rates = checkpointed(copies_per_weight(sized, source_targets(sources, weights, share, most), most))
    ranked = with_copies(sized, rates, key, most, seed).select("source", "size", "target", "_sure", "_rank")
    bucket = F.coalesce(F.floor(F.col("_rank") * BUCKETS), F.lit(BUCKETS))
    sums = checkpointed(
        ranked.groupBy("source", "target", bucket.alias("_bucket")).agg(
            F.sum(F.col("size") * F.col("_sure")).alias("_certain"), F.sum("size").alias("_drawn")
        )
    )
    certain = sums.groupBy("source", "target").agg(F.sum("_certain").alias("_certain")).select(
        F.col("source").alias("_s"), (F.col("target") - F.col("_certain")).alias("_rest")
    )
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    crossed = (
        sums.where(F.col("_bucket") < BUCKETS)
        .withColumn("_before", F.coalesce(F.sum("_drawn").over(before), F.lit(0)))
        .join(bounded_broadcast(certain, MAX_SOURCES), F.col("source").eqNullSafe(F.col("_s")))
        .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_drawn") >= F.col("_rest")))
        .select(F.col("source").alias("_s"), F.col("_bucket").alias("_b"), "_before", "_rest")
    )
    # Only the one bucket of each source in which the target is met is looked at row by row.
    order = Window.partitionBy("source").orderBy("_rank").rangeBetween(Window.unboundedPreceding, 0)
    inside = (
        ranked.withColumn("_bucket", bucket)
        .join(bounded_broadcast(crossed, MAX_SOURCES), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .groupBy("source", "_rank", "_b", "_before", "_rest").agg(F.sum("size").alias("size"))
        .withColumn("_upto", F.col("_before") + F.sum("size").over(order))
    )
    # A document is taken if that brings the sum nearer to the target than leaving it.
    near = F.when(2 * F.col("_upto") - F.col("size") <= 2 * F.col("_rest"), F.col("_rank"))
    cuts = inside.groupBy("source").agg(F.coalesce(F.max(near), F.max(F.col("_b")) / float(BUCKETS) - 1e-15).alias("cut"))
    cuts = cuts.withColumnRenamed("source", "_s").select("_s", "cut")
    met = certain.select(F.col("_s").alias("_m"), "_rest")
    plan = rates.join(bounded_broadcast(cuts, MAX_SOURCES), F.col("source").eqNullSafe(F.col("_s")), "left").join(
        bounded_broadcast(met, MAX_SOURCES), F.col("source").eqNullSafe(F.col("_m"))
    )
    # Without a crossing, all ranks together stay below the rest (take all) or nothing is left to take.
    cut = F.coalesce("cut", F.when(F.col("_rest") > 0, F.lit(2.0)).otherwise(F.lit(-1.0)))
    return checkpointed(plan.select("source", "source_size", "target", "rate", cut.alias("cut")))


def with_copies(sized: DataFrame, plan: DataFrame, key: str, most: float, seed: int) -> DataFrame:
    """Join the source's row of ``plan`` and add ``_sure`` (certain copies) and ``_rank``."""
    per_source = plan.withColumnRenamed("source", "_source")
    joined = sized.join(bounded_broadcast(per_source, MAX_SOURCES), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    copies = expected_copies(F.col("size"), F.col("rate"), most)
    sure = F.floor(copies + 1e-12).cast("long")
    return joined.withColumn("_sure", sure).withColumn("_rank", pareto_rank(F.col(key), copies - sure, seed))


def mixed(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``) of each document.

    Null and blank texts have size 0 and are never taken; a null source is a source. Rows that
    share a key are taken or left together. Columns of ``docs`` with the added names are replaced.
    """
    added = ("size", "source_size", "target", "copies", "rate", "cut", "_sure", "_rank", "_source")
    own = docs.select(*[c for c in docs.columns if c not in added])
    size = F.size(words(F.col(text))).cast("long")
    sized = checkpointed(docs.select(F.col(key), F.col(source).alias("source"), size.alias("size")))
    plan = mix_plan(sized, key, weights, share, most, seed)
    rows = own.withColumn("size", size)
    if source != "source":
        rows = rows.withColumn("source", F.col(source))
    decided = with_copies(rows, plan, key, most, seed)
    copies = F.col("_sure") + F.coalesce((F.col("_rank") <= F.col("cut")).cast("long"), F.lit(0))
    return decided.select(*own.columns, "size", "source_size", "target", copies.alias("copies"))
