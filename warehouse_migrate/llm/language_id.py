"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound by multiplying
their vectors, each rotated by its place, and a text is the sum (bundle) of its bound runs. A
language's prototype is the bundle of its training texts. Vectors of unrelated runs are almost
orthogonal, so the cosine of a text and a prototype measures how similar their letter runs are.

Bundling is a sum, so training is one distributed aggregation, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.llm.blocks import map_texts

DIMENSIONS = 1024
SEED = 7
BLOCK = 2048
MAX_LANGUAGES = 1000


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Code point -> code point of its lower-case letter, 0 where it is no letter."""
    codes = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        if (one := chr(code)).isalpha():
            codes[code] = ord(one.lower()[0])
    return codes


class LetterVectors:
    """Random vectors of letters, made when a letter first occurs and the same on every worker."""

    def __init__(self, dimensions: int) -> None:
        self.dimensions = dimensions
        self.rows = np.full(0x110000, -1, np.int64)
        self.vectors = np.zeros((0, 3, dimensions), np.int8)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Row numbers of ``codes`` in ``vectors``, which holds each vector in its three rotations."""
        if (self.rows[codes] < 0).any():
            new = np.unique(codes[self.rows[codes] < 0])
            self.rows[new] = np.arange(len(new)) + len(self.vectors)
            made = [2 * np.random.default_rng([SEED, int(c)]).integers(0, 2, self.dimensions, np.int8) - 1 for c in new]
            turned = np.stack([np.stack([np.roll(v, k) for k in range(3)]) for v in made])
            self.vectors = np.concatenate([self.vectors, turned.astype(np.int8)])
        return self.rows[codes]


@lru_cache(maxsize=1)
def letter_vectors(dimensions: int) -> LetterVectors:
    return LetterVectors(dimensions)


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three letters (rows of letters; a word's edge counts as one) and their counts."""
    codes = letter_codes()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if len(codes) < 3:
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    runs, counts = np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)
    return np.stack([runs >> 42, (runs >> 21) & 0x1FFFFF, runs & 0x1FFFFF], axis=1), counts


def profile(text: str | None, dimensions: int = DIMENSIONS) -> np.ndarray | None:
    """The bundle of the text's letter runs; None if it has no letter."""
    runs, counts = letter_runs(text)
    if not len(runs):
        return None
    letters = letter_vectors(dimensions)
    rows, total = letters.of(runs), np.zeros(dimensions, np.float64)
    for i in range(0, len(rows), BLOCK):
        a, b, c = rows[i : i + BLOCK].T
        bound = letters.vectors[a, 2] * letters.vectors[b, 1] * letters.vectors[c, 0]
        total += counts[i : i + BLOCK].astype(np.float32) @ bound.astype(np.float32)
    return total


def language_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Bundle all texts of each non-null language. Few numbers per language reach the driver."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if (found := profile(body.as_py(), dimensions)) is not None:
                    # Every text counts alike, whatever its length, to whole millionths so that sums are exact.
                    sums[name] = sums.get(name, 0) + np.rint(1e6 * found / np.linalg.norm(found)).astype(np.int64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * dimensions, "at": np.arange(dimensions, dtype=np.int32), "total": total})

    parts = map_texts(docs.where(F.col(lang).isNotNull()).select(lang, text), bundle, "lang string, at int, total bigint")
    rows = parts.groupBy("lang", "at").agg(F.sum("total").alias("total")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "total"))).alias("v"))
    found = rows.limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; is {lang!r} the column of languages?")
    return {row["lang"]: np.array([x["total"] for x in row["v"]], np.float64) for row in sorted(found, key=lambda row: row["lang"])}


def identify_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], key: Column, text: str = "text", dimensions: int = DIMENSIONS
) -> DataFrame:
    """``doc_id`` (from ``key``), ``lang_pred`` and ``score`` of each whole text.

    The prediction is the language with the nearest prototype after the part common to all
    languages is taken out; ties go to the first in alphabetical order. ``score`` is the cosine,
    moved to 0..1. Without a letter (or without any prototype) it is ``und`` with score 0.
    """
    names = list(prototypes)
    matrix = np.stack([v / max(np.linalg.norm(v), 1e-12) for v in prototypes.values()]) if names else np.zeros((0, dimensions))
    common = matrix.mean(axis=0) if len(names) > 1 else np.zeros(dimensions)
    matrix = matrix - common
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    shared = common / max(np.linalg.norm(common), 1e-12)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for body in batch.column(1):
                vector = profile(body.as_py(), dimensions) if names else None
                if vector is None:
                    best.append("und")
                    scores.append(0.0)
                    continue
                vector = vector - (vector @ shared) * shared
                cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-12)
                best.append(names[int(cosines.argmax())])
                scores.append(float(np.clip((1 + cosines.max()) / 2, 0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_texts(docs.select(key.cast("long").alias("doc_id"), F.col(text)), predict, "doc_id bigint, lang_pred string, score double")
