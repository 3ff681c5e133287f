"""Mine hard negatives: rows of another label that an anchor finds almost as near as its positives.

Inner products are searched in length buckets with coordinate pruning. Rows are dealt into buckets
by the length of their vectors; a bucket holds a sorted list of every coordinate of its vectors at
unit length. If an anchor needs a product of t, the rows of a bucket no longer than l can only
help at a cosine of t / (length of the anchor * l) or more. That leaves a range of feasible values
for every coordinate. The ranges of the anchor's largest coordinates, its focus, are looked up in
the sorted lists and intersected, and only rows in all of them are multiplied.

Two searches follow each other: one for each anchor's positives, one for the negatives within a
margin below each positive. In both every block of anchors meets every bucket.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.session import checkpointed

BUCKET_ROWS = 16384
ANCHOR_ROWS = 1024
#: The longest vector of a bucket is at most so many times as long as the shortest.
LENGTH_RATIO = 1.1
FOCUS = 4
#: Rows that give the first bound on an anchor's positives.
TRIAL_ROWS = 128
#: Double precision holds sums of whole numbers up to this exactly.
EXACT = float(1 << 53)
MAX_LENGTH_CLASSES = 1_000_000


class LengthBucket:
    """Rows of similar length, with sorted lists of the coordinates of their unit vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        units = (vectors / np.where(lengths > 0, lengths, 1)[:, None]).T
        self.order = np.argsort(units, axis=1)
        self.values = np.take_along_axis(units, self.order, axis=1)

    def near_coordinate(self, anchor: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` rows around the anchor's value in its largest coordinate."""
        c = int(np.abs(anchor).argmax())
        middle = np.searchsorted(self.values[c], anchor[c] / max(np.linalg.norm(anchor), 1e-300))
        start = max(0, min(middle - count // 2, len(self.ids) - count))
        return self.order[c, start : start + count]

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Indexes of all rows whose product with ``anchor`` may reach ``least``; None if that rules out too few to matter."""
        reach = np.linalg.norm(anchor) * self.longest
        if least <= 0:
            return None
        if least > reach * (1 + 1e-9):
            return np.zeros(0, np.int64)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos((anchor[focus] / np.linalg.norm(anchor)).clip(-1, 1))
        apart = np.arccos(min(1.0, least / reach))
        low, high = np.cos(np.minimum(np.pi, own + apart)) - 1e-6, np.cos(np.maximum(0, own - apart)) + 1e-6
        ranges = [np.searchsorted(self.values[c], (a, b)) for c, a, b in zip(focus, low, high, strict=True)]
        if min(end - start for start, end in ranges) > len(self.ids) // 2:
            return None
        hits = np.zeros(len(self.ids), np.int8)
        for c, (start, end) in zip(focus, ranges, strict=True):
            hits[self.order[c, start:end]] += 1
        return np.flatnonzero(hits == len(focus))

    def products(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor the rows that may reach its ``least``, with their exact products."""
        whole = np.float64 if np.abs(self.vectors).max() * np.abs(anchors).max(initial=0) * anchors.shape[1] < EXACT else np.int64
        vectors, anchors = self.vectors.astype(whole, copy=False), anchors.astype(whole, copy=False)
        unpruned = []
        for i, anchor in enumerate(anchors):
            rows = self.feasible(anchor.astype(np.float64), least[i])
            if rows is None:
                unpruned.append(i)
            elif len(rows):
                yield i, rows, (vectors[rows] @ anchor).astype(np.int64)
        every = np.arange(len(self.ids))
        for start in range(0, len(unpruned), 64):
            some = unpruned[start : start + 64]
            for i, scores in zip(some, (anchors[some] @ vectors.T).astype(np.int64), strict=True):
                yield i, every, scores


def highest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, ties by smaller id."""
    some = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def find_positives(bucket: LengthBucket, anchors: dict[str, np.ndarray], k: int) -> Iterator[tuple]:
    """(anchor, 0, row, score) for the k best rows of each anchor's label in one bucket."""
    least = np.full(len(anchors["id"]), -np.inf)
    for i, anchor in enumerate(anchors["vector"]):
        trial = bucket.near_coordinate(anchor, TRIAL_ROWS)
        trial = trial[(bucket.labels[trial] == anchors["label"][i]) & (bucket.ids[trial] != anchors["id"][i])]
        if len(trial) >= k:
            # Rounding must not lift the bound above the k-th best product.
            least[i] = np.partition(bucket.vectors[trial] @ anchor, -k)[-k] * (1 - 1e-9)
    for i, rows, scores in bucket.products(anchors["vector"], least):
        fit = (bucket.labels[rows] == anchors["label"][i]) & (bucket.ids[rows] != anchors["id"][i])
        ids, scores = bucket.ids[rows[fit]], scores[fit]
        for j in highest(ids, scores, k):
            yield anchors["id"][i], 0, ids[j], scores[j]


def find_negatives(bucket: LengthBucket, anchors: dict[str, np.ndarray], k: int, margin: int) -> Iterator[tuple]:
    """(anchor, positive's score, row, score) for the k best rows of other labels within the margin of each positive."""
    windows = [[(-(-margin * int(p) // 100), int(p)) for p in np.unique(scores)] for scores in anchors["positive_scores"]]
    least = np.array([min((low for low, high in w if high >= 0), default=np.inf) for w in windows], np.float64)
    for i, rows, scores in bucket.products(anchors["vector"], least):
        other = bucket.labels[rows] != anchors["label"][i]
        ids, scores = bucket.ids[rows[other]], scores[other]
        for low, high in windows[i]:
            fit = np.flatnonzero((scores >= low) & (scores <= high))
            for j in fit[highest(ids[fit], scores[fit], k)]:
                yield anchors["id"][i], high, ids[j], scores[j]


def length_buckets(rows: DataFrame) -> DataFrame:
    """``dimensions, ids, labels, vectors``: one row per bucket of rows of similar length."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.withColumn("longer", F.floor(F.log(F.greatest(squares, F.lit(1e-300))) / (2 * F.log(F.lit(LENGTH_RATIO)))))
    parts = rows.groupBy("dimensions", "longer").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("parts"))
    dealt = rows.join(bounded_broadcast(parts, MAX_LENGTH_CLASSES), ["dimensions", "longer"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    found = dealt.groupBy("dimensions", "longer", "part").agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows"))
    return found.select("dimensions", F.col("rows.id").alias("ids"), F.col("rows.label").alias("labels"), F.flatten("rows.vector").alias("vectors"))


def searched(buckets: DataFrame, anchors: DataFrame, search, k: int) -> DataFrame:
    """``anchor_id, below, found_id, score``: what ``search`` finds, cut to the k best per anchor and ``below``."""
    blocks = -(-anchors.count() // ANCHOR_ROWS) or 1
    fields = [c for c in anchors.columns if c != "dimensions"]
    dealt = anchors.groupBy("dimensions", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(F.collect_list(F.struct(*fields)).alias("anchors"))
    meet = buckets.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(dealt, ["dimensions", "block"]).drop("block")

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch.column("dimensions")[row].as_py()
                ids, labels, flat = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "labels", "vectors"))
                listed = batch.column("anchors")[row].as_py()
                anchors = {f: np.array([a[f] for a in listed]) for f in ("id", "label", "vector")}
                anchors |= {f: [a[f] for a in listed] for f in fields if f not in anchors}
                found = list(search(LengthBucket(ids, labels, flat.reshape(-1, size)), anchors)) or np.zeros((0, 4))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(found).astype(np.int64).T], ["anchor_id", "below", "found_id", "score"])

    found = meet.mapInArrow(tiles, "anchor_id bigint, below bigint, found_id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "below").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, margin: int = 80, scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become whole numbers, ``floor(scale * x)``; the score of two rows is their inner
    product, which must fit 64 bits. Higher scores come first, ties by smaller key. The positives
    of an anchor are its first ``positives`` other rows of the same label. For each of them the
    first ``negatives`` rows of other labels are returned whose score is at most the positive's
    and at least ``margin`` percent of it.

    Rows with a null key or label, or a vector that is null, empty or holds null or non-finite
    components, take no part. Of rows with the same key only the one with the smallest label, then
    vector, does. Vectors of different length never meet. An anchor without positives or without
    fitting negatives gives no rows.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce((F.size(vector) > 0) & finite, F.lit(False)) & F.col(label).isNotNull() & F.col(key).isNotNull()
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    rows = table.where(usable).select(F.col(key).cast("long").alias("id"), is_anchor.alias("is_anchor"), F.col(label).cast("long").alias("label"), whole.alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*", F.size("row.vector").alias("dimensions"))
    rows = checkpointed(rows)
    buckets = checkpointed(length_buckets(rows.drop("is_anchor")))
    anchors = rows.where("is_anchor").drop("is_anchor")
    near = checkpointed(searched(buckets, anchors, functools.partial(find_positives, k=positives), positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    far = searched(buckets, anchors.join(scores, "id"), functools.partial(find_negatives, k=negatives, margin=margin), negatives)
    far = far.select("anchor_id", F.col("below").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
