"""Token files compressed by a grammar (Re-Pair), with random access.

Documents are written in ascending key order as shards of about ``SHARD_TOKENS`` ids. In each
shard, frequent pairs of neighbouring symbols are replaced by a new symbol, again and again.
A shard is one Parquet row that stores what is left of its documents, the rules (the pair behind
each new symbol) and how many ids each rule expands to. The lengths let a reader decode any
stretch of a document without expanding what lies before it.

Spark's own writer commits the files, so a lost task is simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_migrate.functions.ordering import with_running_sum
from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.llm.tokens import encode

SHARD_TOKENS = 1 << 20
SLOTS = 1 << 16
#: Sweeps end when one shortens the shard by less than this part.
GAIN = 0.02
MAX_SHARDS = 1_000_000
SHARD_SCHEMA = (
    "keys array<bigint>, lengths array<bigint>, symbols_per_document array<bigint>, n_tokens bigint, "
    "first_rule bigint, symbols binary, rules binary, rule_lengths binary"
)


@dataclass
class Grammar:
    """``symbols`` below ``first`` are ids; symbol ``first + i`` stands for the pair ``rules[i]``."""

    symbols: np.ndarray
    last: np.ndarray
    rules: np.ndarray
    first: int

    def lengths(self) -> np.ndarray:
        """How many ids each rule expands to; a rule only uses earlier ones."""
        return rule_lengths(self.rules, self.first)


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    sizes = np.zeros(len(rules), np.int64)
    while len(rules) and not sizes.all():
        known = np.concatenate([[1], sizes])
        parts = known[np.maximum(rules.astype(np.int64) - first + 1, 0)]
        sizes = np.where(parts.all(axis=1), parts.sum(axis=1), 0)
    return sizes


def compress(ids: np.ndarray, last: np.ndarray, rounds: int = 20, least: int = 16) -> Grammar:
    """Replace pairs that occur ``least`` times or more, the most frequent first, in up to ``rounds`` sweeps.

    ``last`` marks the last id of each document; no pair spans two documents. A sweep replaces
    many pairs at once: each gets a slot in a small hash table, the more frequent one keeping it.
    """
    symbols, first = ids.astype(np.int64), int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    count = 0
    for _ in range(rounds):
        pairs = (symbols[:-1] << 32) | symbols[1:]
        pairs[last[:-1]] = -1
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        found, times = ordered[starts], np.diff(np.append(starts, len(ordered)))
        often = (times >= least) & (found >= 0)
        found = found[often][np.argsort(times[often], kind="stable")]
        if not len(found):
            break
        table = np.full(SLOTS, -2, np.int64)
        table[slot(found)] = found
        at = np.flatnonzero(table[slot(pairs)] == pairs)
        # Of replaceable pairs that overlap, every second one is taken.
        run = np.concatenate([[True], np.diff(at) != 1])
        begins = np.flatnonzero(run)
        at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))) % 2 == 0]
        taken = slot(pairs[at])
        present = np.zeros(SLOTS, bool)
        present[taken] = True
        used, rule = table[present], (np.cumsum(present) - 1)[taken]
        rules.append(np.stack([used >> 32, used & 0xFFFFFFFF], axis=1))
        symbols[at] = first + count + rule
        last = last.copy()
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        count += len(used)
        if len(at) < GAIN * len(keep):
            break
    return Grammar(symbols.astype("<u4"), last, np.concatenate(rules or [np.zeros((0, 2), np.int64)]).astype("<u4"), first)


def slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).view(np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (compound := symbols >= first).any():
        end = np.cumsum(1 + compound)
        out = np.empty(end[-1], symbols.dtype)
        pair = rules[symbols[compound] - first]
        out[end - 1] = symbols
        out[end[compound] - 2], out[end[compound] - 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def tokens_at(shard: dict, document: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the shard's n-th document, expanding only the symbols they lie in."""
    first, rules = shard["first_rule"], np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    begin = sum(shard["symbols_per_document"][:document])
    symbols = np.frombuffer(shard["symbols"], "<u4")[begin : begin + shard["symbols_per_document"][document]]
    sizes = np.concatenate([[1], np.frombuffer(shard["rule_lengths"], "<u4")])[np.maximum(symbols.astype(np.int64) - first + 1, 0)]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    return expand(symbols[low:high], rules, first)[start - skipped : stop - skipped]


def pack_shard(keys: list, parts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(parts), "<u4")
    lengths = np.array([len(p) // 4 for p in parts], np.int64)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(lengths) - 1] = True
    grammar = compress(ids, last)
    ends = np.flatnonzero(grammar.last)
    return {
        "keys": keys, "lengths": lengths, "symbols_per_document": np.diff(ends, prepend=-1), "n_tokens": len(ids),
        "first_rule": grammar.first, "symbols": grammar.symbols.tobytes(), "rules": grammar.rules.tobytes(),
        "rule_lengths": grammar.lengths().astype("<u4").tobytes(),
    }


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every whole text, close it with ``end_id`` and write the shards to the new folder ``path``.

    Null and empty texts become the end id alone. Rows with equal keys are all written; null keys
    come first. A shard closes after the document that fills it, so long texts stay whole.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        keys, parts, size = [], [], 0
        for batch in batches:
            for one, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(one)
                parts.append(encode(body.as_py(), tokenizer) + end)
                size += len(parts[-1]) // 4
                if size >= shard_tokens:
                    yield record(pack_shard(keys, parts))
                    keys, parts, size = [], [], 0
        if keys:
            yield record(pack_shard(keys, parts))

    def record(shard: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([shard], schema=schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("keys", longs), ("lengths", longs), ("symbols_per_document", longs), ("n_tokens", pa.int64()), ("first_rule", pa.int64()),
        ("symbols", pa.binary()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
    ])
    ordered = docs.select(F.col(key).cast("long"), F.col(text)).repartitionByRange(F.col(key).asc_nulls_first())
    ordered = ordered.sortWithinPartitions(F.col(key).asc_nulls_first())
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode all shards below ``path``: per document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the files' order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
                ids = expand(np.frombuffer(shard["symbols"], "<u4"), rules, shard["first_rule"]).tobytes()
                ends = np.cumsum(shard["lengths"])
                starts = ends - shard["lengths"]
                crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": shard["keys"], "start": shard["before"] + starts, "n_tokens": shard["lengths"], "ids_crc32": crc}, schema=schema
                )

    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")])
    # A shard is known by the file it lies in and its place there.
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    heads = stored.select(*place, F.get("keys", F.lit(0)).alias("first_key"), "n_tokens")
    order = [F.col("first_key").asc_nulls_first(), F.col("file"), F.col("row")]
    heads = with_running_sum(heads, order, "n_tokens", "shard", "upto")
    heads = heads.select("file", "row", (F.col("upto") - F.col("n_tokens")).alias("before"))
    shards = stored.select(*place, "keys", "lengths", "first_rule", "symbols", "rules")
    placed = shards.join(bounded_broadcast(heads, MAX_SHARDS), ["file", "row"]).drop("file", "row")
    return placed.mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
