"""Group spelling variants: words one edit apart, found by Gram matrices of letter counts.

Two words that differ by one replaced letter have letter counts at a squared distance of 2; one
inserted letter makes it 1. So words are dealt into blocks by length and by how their letters
spread over a few classes. One edit leads to the same block or to one of a few next to it. In a
task, the product of two letter-count matrices gives all squared distances between two blocks;
pairs at most 2 apart are then compared letter by letter.

Words are made of A-Z, a-z and the letters from U+00C0 to U+00FF, one byte each in Latin-1.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.session import checkpointed

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A form must be this many times as frequent as the word that it corrects.
DOMINANCE = 10
#: Letters are classed by their code modulo ``CLASSES``. More classes make smaller blocks and more copies of each word.
CLASSES = 6
#: Words in one part of a block. Fuller blocks are split, and every visitor meets every part.
PART_WORDS = 4096
#: Distances computed at once.
TILE = 1 << 22
MAX_FULL_BLOCKS = 1_000_000


def letter_runs(text: Column, least: int = LEAST_LENGTH) -> Column:
    """All maximal runs of at least ``least`` letters, A-Z in lower case; none for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0)), F.array().cast("array<string>"))


def block_keys(word: Column) -> tuple[Column, list[Column]]:
    """The block of a word, and those other blocks that it visits to meet all words one edit away.

    A block's number holds the letters per class, one byte each. A word visits the blocks with one
    letter more, and those with one letter moved to an earlier class; words of the other blocks
    around it visit its own.
    """
    classes = ["".join(chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)] if c % CLASSES == k) for k in range(CLASSES)]
    own = sum(((F.length(word) - F.length(F.translate(word, letters, ""))).cast("long") * (1 << 8 * k) for k, letters in enumerate(classes)), F.lit(0).cast("long"))
    steps = [1 << 8 * k for k in range(CLASSES)] + [(1 << 8 * k) - (1 << 8 * m) for m in range(CLASSES) for k in range(m)]
    return own, steps


def one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For rows of letters, ``one`` as long as ``other`` or a letter shorter: whether a single edit parts them."""
    size = one.shape[1]
    before = np.logical_and.accumulate(one == other[:, :size], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((one == other[:, other.shape[1] - size :])[:, ::-1], axis=1).sum(axis=1)
    return (before < other.shape[1]) & (before + after >= other.shape[1] - 1)


def near_in_block(home: np.ndarray, guests: np.ndarray, same_block: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of pairs one edit apart; ``home`` and ``guests`` hold the letters of words of one length each.

    Guests of the same block meet only the words before them, so that each pair is found once.
    """
    used = np.flatnonzero(np.bincount(home.ravel(), minlength=256) + np.bincount(guests.ravel(), minlength=256))
    column = np.zeros(256, np.int64)
    column[used] = np.arange(len(used))

    def counts(words: np.ndarray) -> np.ndarray:
        cells = column[words] + np.arange(len(words))[:, None] * len(used)
        return np.bincount(cells.ravel(), minlength=len(words) * len(used)).reshape(len(words), -1).astype(np.float32)

    left, found = counts(home), []
    squares = (left * left).sum(axis=1)
    step = max(1, TILE // len(home))
    for i in range(0, len(guests), step):
        right = counts(guests[i : i + step])
        distance = (right * right).sum(axis=1)[:, None] + squares - 2 * (right @ left.T)
        b, a = np.nonzero(distance <= 2)
        keep = one_edit_apart(guests[i + b], home[a])
        if same_block:
            texts = home.view(f"S{home.shape[1]}").ravel(), guests.view(f"S{guests.shape[1]}").ravel()
            keep &= texts[1][i + b] < texts[0][a]
        found.append((a[keep], i + b[keep]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words one edit apart from rows (block, part, role, word, n), sorted by the first three.

    Role 0 is a word of the block, 1 the same word as a guest, 2 a guest of equal length and 3 a
    guest a letter shorter. Only the block's own words are held; guests pass by in batches.
    """
    place, home, home_n = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(k).to_numpy() for k in range(3)])
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(marks, axis=1) != 0).any(axis=0)]))
        out = []
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            block, part, role = marks[:, start].tolist()
            if role and (block, part) != place:
                continue
            texts = b"".join(w.encode("latin-1") for w in batch.column(3).slice(start, end - start).to_pylist())
            letters = np.frombuffer(texts, np.uint8).reshape(end - start, -1)
            n = batch.column(4).slice(start, end - start).to_numpy()
            if role == 0:
                again = (block, part) == place
                home, home_n = (np.concatenate([home, letters]), np.concatenate([home_n, n])) if again else (letters, n)
                place = block, part
                continue
            a, b = near_in_block(home, letters, role == 1)
            if len(a):
                out.append((home[a], home_n[a], letters[b], n[b]))
        if out:
            words = [pa.array([bytes(w).decode("latin-1") for part in out for w in part[k]], pa.string()) for k in (0, 2)]
            numbers = [pa.array(np.concatenate([part[k] for part in out])) for k in (1, 3)]
            yield pa.RecordBatch.from_arrays([words[0], numbers[0], words[1], numbers[1]], ["word", "n", "other", "other_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every pair of distinct words one edit apart, once in each direction."""
    own, steps = block_keys(F.col("word"))
    at = vocabulary.select("word", "n", F.length("word").alias("size"), own.alias("own"))
    full = at.groupBy("own").count().where(f"count > {PART_WORDS}").select(F.col("own").alias("block"), F.ceil(F.col("count") / PART_WORDS).alias("parts"))
    full = bounded_broadcast(full, MAX_FULL_BLOCKS)
    home = at.select(F.col("own").alias("block"), F.lit(0).alias("role"), "word", "n")
    visits = [F.struct(F.col("own").alias("block"), F.lit(1).alias("role"))]
    visits += [F.struct((F.col("own") + step).alias("block"), F.lit(3 if k < CLASSES else 2).alias("role")) for k, step in enumerate(steps)]
    guests = at.select(F.explode(F.array(*visits)).alias("at"), "word", "n").select("at.*", "word", "n")
    one_part = F.coalesce("parts", F.lit(1))
    home = home.join(full, "block", "left").withColumn("part", F.pmod(F.xxhash64("word"), one_part).cast("int"))
    guests = guests.join(full, "block", "left").withColumn("part", F.explode(F.sequence(F.lit(0), (one_part - 1).cast("int"))))
    rows = home.unionByName(guests).select("block", "part", "role", "word", "n")
    rows = rows.repartition("block", "part").sortWithinPartitions("block", "part", "role")
    pairs = rows.mapInArrow(near_pairs, "word string, n bigint, other string, other_n bigint")
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: from a word, its form, the form of that, and so on to the last.

    Each pass follows twice as many steps. Forms are ``DOMINANCE`` times as frequent at each step,
    so that no chain is long.
    """
    links = checkpointed(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = checkpointed(links.join(further, "root", "left"))
        if joined.where("further IS NOT NULL").isEmpty():
            break
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the distinct values of ``word`` in ``words``.

    Only words of at least ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times take part; null
    words do not. ``form`` is the most frequent word one edit away, the first in code-point order
    among equals, if it is ``DOMINANCE`` times as frequent as the word; ``n_near`` counts all words
    one edit away. An empty table gives no rows.
    """
    counted = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = checkpointed(counted.where(F.col("n") >= LEAST_COUNT))
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = vocabulary.join(near, "word", "left").withColumn("best_n", -F.col("best.order"))
    dominant = F.col("best_n") >= DOMINANCE * F.col("n")
    formed = joined.select(
        "word", F.when(dominant, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(dominant, F.col("best_n")).alias("form_n")
    )
    return with_roots(checkpointed(formed)).select("word", "form", "root", "n", "n_near", "form_n")
