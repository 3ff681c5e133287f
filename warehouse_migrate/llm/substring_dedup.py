"""Remove passages that an earlier document holds, byte by byte.

A byte goes if it lies in a run of ``LENGTH`` bytes that also starts in a document with a smaller
key. Every such run is looked at, in three steps that never bring all texts together:

1. Each run of ``LENGTH`` bytes belongs to an anchor: the smallest hash of the ``GRAM``-byte
   strings inside it. Equal runs have equal anchors. A document's neighbouring runs with the same
   anchor form one context. Hashes of anchors and contexts are dealt into blocks. A context that
   is equal to one of an earlier document goes as a whole. Anchors that only one document has are
   done with.
2. Where one anchor has different contexts, the text of each is sent once to the anchor's block.
   There, suffix arrays of shards of a few megabytes bring equal runs together, common prefixes
   tell how far they agree, and the shards' sorted runs are merged by binary search.
3. The runs found are joined with their documents, which are cut.

Contexts that repeat within a task are reduced to the earliest document before anything is sent,
so the inside of a passage that very many documents hold costs its block one entry per task. At the
edges of such a passage nearly every document has a context of its own. The contexts of such crowded
anchors are spread over all blocks; each block finds the earliest document of every run among its
own, and these are then compared between blocks, run by run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.llm.blocks import by_block, dealt_into, map_texts
from warehouse_migrate.llm.shingles import BASE, BYTE_VALUES, mixed, powers
from warehouse_migrate.llm.suffixes import common_prefixes, suffix_array
from warehouse_migrate.session import checkpointed

LENGTH = 50
GRAM = 24
SHARD_BYTES = 1 << 20
#: Text per block of step 1 and of step 2 (where only a part of the text arrives).
BLOCK_BYTES = 8_000_000
#: Documents that a task compares among themselves before it sends their contexts.
CHUNK = 1000
MAX_DOCUMENTS = 1_000_000
#: Different contexts from which an anchor is crowded, and how many of them a sample should hold.
CROWD = 10_000
CROWD_SAMPLE = 150
#: Runs of crowded anchors in one Arrow batch.
LEADS = 50_000
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
ENTRY = np.dtype([("anchor", np.uint32), ("context", np.uint64), ("document", np.uint32)])


def contexts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, first run and last run of each context of a text."""
    runs = len(data) - LENGTH + 1
    if runs < 1:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    size = len(data) - GRAM + 1
    least = np.zeros(size, np.uint64)
    for i, factor in enumerate(FACTORS):
        least += words[8 * i : 8 * i + size] * factor
        least ^= least >> np.uint64(29)
    least, width, span = mixed(least), LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:runs], least[width - span : width - span + runs])
    first = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    last = np.append(first[1:], runs) - 1
    up, down = powers(1 << max(12, (len(data) - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    whole = (sums[last + LENGTH] - sums[first]) * down[first]
    return least[first], mixed(whole ^ mixed((last - first).astype(np.uint64) + least[first])), first, last


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def crowded_anchors(docs: DataFrame, crowd: int) -> np.ndarray:
    """Anchors with about ``crowd`` different contexts or more, by a sample of the texts.

    They decide where contexts are compared, not what is found.
    """
    share = max(1, crowd // CROWD_SAMPLE)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [contexts(as_bytes(text.as_py()))[:2] for text in batch.column(0)]
            columns = [np.concatenate(x).view(np.int64) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "context"])

    sample = docs.where(F.pmod("digest", F.lit(share)) == 0).select("text")
    counts = map_texts(sample, read, "anchor bigint, context bigint").distinct().groupBy("anchor").count()
    return np.array([row.anchor for row in counts.where(F.col("count") >= crowd // share).collect()], np.int64).view(np.uint64)


def blocks_of(anchor: np.ndarray, context: np.ndarray, crowded: np.ndarray, blocks: int) -> np.ndarray:
    """Block of each context: one for all of an anchor, but any for those of a crowded anchor."""
    return (np.where(np.isin(anchor, crowded), context, anchor >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)


def earliest(documents: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Per row the smallest document of its group; ``groups`` are sorted numbers."""
    starts = np.flatnonzero(np.diff(groups, prepend=~groups[:1]))
    return np.repeat(np.minimum.reduceat(documents, starts), np.diff(np.append(starts, len(groups))))


def compared_contexts(docs: DataFrame, blocks: int, crowded: np.ndarray) -> DataFrame:
    """Per document and context what is known of it: ``gone`` (an earlier document has it) or not (others share its anchor)."""
    crowded_ends = (crowded & np.uint64(0xFFFFFFFF)).astype(np.uint32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(i, CHUNK) for batch in batches for i in range(0, batch.num_rows, CHUNK)):
            keys, texts = batch.column(0).to_numpy(), batch.column(1)
            parts = []
            for i in np.argsort(keys, kind="stable").tolist():
                anchor, context, _, _ = contexts(as_bytes(texts[i].as_py()))
                parts.append((anchor, context, np.full(len(anchor), i, np.uint32)))
            anchor, context, document = (np.concatenate(x) for x in zip(*parts, strict=True))
            # Documents come by key, so the first of equal contexts is the earliest.
            order = np.argsort(context, kind="stable")
            anchor, context, document = anchor[order], context[order], document[order]
            head = np.diff(context, prepend=~context[:1]) != 0 if len(context) else np.zeros(0, bool)
            lead = np.repeat(keys[document[head]], np.diff(np.append(np.flatnonzero(head), len(head)))) if len(context) else keys[:0]
            late = keys[document] > lead
            yield record(-1, keys[document[late]], context[late], np.ones(late.sum(), bool))
            anchor, context, document = anchor[head], context[head], document[head]
            block = blocks_of(anchor, context, crowded, blocks)
            order = np.argsort(block, kind="stable")
            kinds, starts = np.unique(block[order], return_index=True)
            entries = np.empty(len(order), ENTRY)
            entries["anchor"], entries["context"], entries["document"] = anchor[order] & np.uint64(0xFFFFFFFF), context[order], document[order]
            for kind, part in zip(kinds.tolist(), np.split(entries, starts[1:]), strict=True):
                used, part["document"] = np.unique(part["document"], return_inverse=True)
                yield pa.RecordBatch.from_pylist([{"block": kind, "keys": keys[used].tobytes(), "entries": part.tobytes()}], schema=sent)

    def record(block: int, keys: np.ndarray, context: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"block": block, "keys": keys.tobytes(), "entries": context.tobytes()}], schema=sent)

    def compare(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, hashes, keys = [], [], []
        for batch in batches:
            for _, names, entries in zip(*batch.columns, strict=True):
                part = np.frombuffer(entries.as_buffer(), ENTRY)
                anchors.append(part["anchor"])
                hashes.append(part["context"])
                keys.append(np.frombuffer(names.as_buffer(), np.int64)[part["document"]])
        anchor, context, key = np.concatenate(anchors), np.concatenate(hashes), np.concatenate(keys)
        # An anchor is worth a look if it has a second document or context, here or in other blocks.
        order = np.argsort(anchor, kind="stable")
        starts = np.flatnonzero(np.diff(anchor[order].astype(np.int64), prepend=-1))
        sizes = np.diff(np.append(starts, len(order)))
        order = order[np.repeat(sizes > 1, sizes) | np.isin(anchor[order], crowded_ends)]
        anchor, context, key = anchor[order], context[order], key[order]
        if not len(order):
            return
        order = np.lexsort((key, context, anchor))
        anchor, context, key = anchor[order], context[order], key[order]
        lead = earliest(key, context)
        group = np.cumsum(np.diff(anchor.astype(np.int64), prepend=-1) != 0)
        several = np.bincount(group, weights=np.diff(context, prepend=~context[:1]) != 0)[group] > 1
        several |= np.isin(anchor, crowded_ends)
        gone = key > lead
        yield flags(key, context, anchor, gone, gone | several)

    def flags(key: np.ndarray, context: np.ndarray, anchor: np.ndarray, gone: np.ndarray, kept: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(key[kept]), pa.array(context[kept].view(np.int64)), pa.array(gone[kept])], ["doc_id", "context", "gone"])

    def unpack(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, names, entries in zip(*batch.columns, strict=True):
                key, context = np.frombuffer(names.as_buffer(), np.int64), np.frombuffer(entries.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(context), pa.array(np.ones(len(key), bool))], ["doc_id", "context", "gone"])

    sent = pa.schema([("block", pa.int32()), ("keys", pa.binary()), ("entries", pa.binary())])
    dealt = map_texts(docs.select("doc_id", "text"), deal, "block int, keys binary, entries binary")
    # Negative blocks hold what a task found by itself; they are spread by their content.
    place = F.when(F.col("block") >= 0, F.col("block")).otherwise(-1 - F.pmod(F.xxhash64("keys"), F.lit(blocks)).cast("int"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_block(batches):
            yield from (unpack if block[0].column(0)[0].as_py() < 0 else compare)(block)

    return dealt_into(dealt.withColumn("block", place), blocks).mapInArrow(both, "doc_id bigint, context bigint, gone boolean")


def shard_runs(data: np.ndarray, starts: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bring equal runs of one shard together by its suffix array.

    ``starts`` are the positions of all runs, ``documents`` theirs. Returns the group of each run,
    and each group's text and earliest document, in the order of the texts.
    """
    order, rank = suffix_array(data)
    same = common_prefixes(data, order, rank, LENGTH) >= LENGTH
    group_at = np.cumsum(~same)[rank[starts]]
    found, group = np.unique(group_at, return_inverse=True)
    first = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(first, group, documents)
    sample = np.zeros(len(found), np.int64)
    sample[group] = starts
    texts = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[sample]
    return group, np.ascontiguousarray(texts).view(f"S{LENGTH}").ravel(), first


def merged_runs(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Per shard the earliest document of each group over all shards, found by binary search."""
    best = [first.copy() for _, _, first in shards]
    for i, (_, texts, first) in enumerate(shards):
        for j, (_, others, theirs) in enumerate(shards):
            if i != j and len(others):
                at = np.minimum(np.searchsorted(others, texts), len(others) - 1)
                hit = others[at] == texts
                best[i][hit] = np.minimum(best[i][hit], theirs[at[hit]])
    return best


def repeated_runs(docs: DataFrame, blocks: int, crowded: np.ndarray) -> DataFrame:
    """``doc_id``, ``digest``, ``start`` and ``end`` of stretches whose runs all occur in an earlier document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, text, gone, open_ in zip(*batch.columns, strict=True):
                data = as_bytes(text.as_py())
                anchor, context, first, last = contexts(data)
                done = np.isin(context, np.asarray(gone.values).view(np.uint64))
                rows = [{"doc_id": key.as_py(), "digest": digest.as_py(), "start": a, "end": b + LENGTH} for a, b in joined(first[done], last[done])]
                block, spread = blocks_of(anchor, context, crowded, blocks), np.isin(anchor, crowded)
                look = np.flatnonzero(np.isin(context, np.asarray(open_.values).view(np.uint64)) & ~done)
                rows += [
                    {"doc_id": key.as_py(), "digest": digest.as_py(), "start": int(first[i]), "end": int(last[i]) + LENGTH,
                     "block": int(block[i]), "spread": bool(spread[i]), "text": data[first[i] : last[i] + LENGTH].tobytes()}
                    for i in look
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=stretches)

    def joined(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of runs that follow one another."""
        if len(first):
            breaks = np.flatnonzero(first[1:] > last[:-1] + 1)
            yield from zip(first[np.append(0, breaks + 1)].tolist(), last[np.append(breaks, len(last) - 1)].tolist(), strict=True)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_block(batches):
            yield from compare(pa.Table.from_batches(block))

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, digests, offsets = (rows.column(name).to_numpy() for name in ("doc_id", "digest", "start"))
        spread = np.array(rows.column("spread").to_pylist(), bool)
        texts = [x.as_py() for x in rows.column("text")]
        sizes = np.array([len(x) for x in texts])
        shard_of = np.cumsum(sizes) // SHARD_BYTES
        shards, owners, places = [], [], []
        for shard in np.unique(shard_of):
            own = np.flatnonzero(shard_of == shard)
            data = np.frombuffer(b"".join(texts[i] for i in own), np.uint8)
            runs = sizes[own] - LENGTH + 1
            owner = np.repeat(own, runs)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
            starts = within + np.repeat(np.cumsum(sizes[own]) - sizes[own], runs)
            shards.append(shard_runs(data, starts, keys[owner]))
            owners.append(owner)
            places.append(within)
        for (group, runs, _), best, owner, within in zip(shards, merged_runs(shards), owners, places, strict=True):
            hit = np.flatnonzero(best[group] < keys[owner])
            if len(hit):
                new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owner[hit], prepend=-1) != 0))
                one, low, high = owner[hit[new]], within[hit[new]], within[hit[np.append(new[1:], len(hit)) - 1]]
                yield stretch(keys[one], digests[one], offsets[one] + low, offsets[one] + high + LENGTH, pa.nulls(len(one), pa.binary()))
            # Another block may hold the same run of an earlier document.
            lead = np.flatnonzero(spread[owner] & (best[group] == keys[owner]))
            for part in np.split(lead, range(LEADS, len(lead), LEADS)):
                one, start = owner[part], offsets[owner[part]] + within[part]
                run = pa.Array.from_buffers(pa.binary(LENGTH), len(part), [None, pa.py_buffer(runs[group[part]].tobytes())])
                yield stretch(keys[one], digests[one], start, start + LENGTH, run.cast(pa.binary()))

    def stretch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], ["doc_id", "digest", "start", "end", "run"])

    stretches = pa.schema([("doc_id", pa.int64()), ("digest", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("block", pa.int32()), ("spread", pa.bool_()), ("text", pa.binary())])
    found = checkpointed(map_texts(docs, cut, "doc_id bigint, digest bigint, start bigint, end bigint, block int, spread boolean, text binary"))
    done = found.where("block IS NULL").select("doc_id", "digest", "start", "end")
    open_ = dealt_into(found.where("block IS NOT NULL").select("block", "doc_id", "digest", "start", "spread", "text"), blocks)
    compared = open_.mapInArrow(sort, "doc_id bigint, digest bigint, start bigint, end bigint, run binary")
    if not len(crowded):
        return done.unionByName(compared.drop("run"))
    compared = checkpointed(compared)
    leads = compared.where("run IS NOT NULL")
    firsts = leads.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    late = leads.join(firsts, "run").where("doc_id > first").select(*done.columns)
    return done.unionByName(compared.where("run IS NULL").drop("run")).unionByName(late)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """``docs`` with their text cut, and ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Matches are judged on the texts as given, in UTF-8, and never cross documents. ``n_spans``
    counts the stretches removed and the checksum covers the bytes left. Where a cut splits a
    character, the text loses the whole character. A null text counts as empty and stays null.
    Rows that share a key do not take from one another; rows without a key are left as they are.
    Columns of ``docs`` with the added names are replaced. ``crowd`` only says from how many
    different surroundings on a passage's edge is compared in several tasks.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "_key", "_digest", "_cuts")
    docs = docs.select(*[c for c in docs.columns if c not in added])
    digest = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), digest.alias("digest"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    # Of equal texts only the first is compared with others; the rest go as a whole.
    heads = checkpointed(rows.select("doc_id", "digest", F.md5("text").alias("same"), F.octet_length("text").alias("size")).where(F.col("size") >= LENGTH))
    blocks = (heads.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES + 1
    firsts = heads.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    copies = checkpointed(heads.join(firsts, "same").where("doc_id > first").select("doc_id", "digest", "size").distinct())

    crowded = crowded_anchors(rows, crowd)
    flags = checkpointed(compared_contexts(rows, blocks, crowded))
    per_document = flags.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("gone"), F.col("context"))).alias("gone"), F.collect_set(F.when(~F.col("gone"), F.col("context"))).alias("open")
    )
    # A key may repeat with another text, which is searched even if one of its texts is a copy.
    searched = rows.join(bounded_broadcast(copies.select("doc_id", "digest"), MAX_DOCUMENTS), ["doc_id", "digest"], "left_anti")
    runs = repeated_runs(searched.join(per_document, "doc_id").select("doc_id", "digest", "text", "gone", "open"), blocks, crowded)
    whole = copies.select("doc_id", "digest", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    cuts = runs.unionByName(whole).groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = checkpointed(cuts.select(F.col("doc_id").alias("_key"), F.col("digest").alias("_digest"), F.col("cuts.start").alias("_from"), F.col("cuts.end").alias("_to")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for body, starts, ends in zip(batch.column(names.index(text)), batch.column(-2), batch.column(-1), strict=True):
                data = as_bytes(body.as_py())
                gone = np.zeros(len(data) + 1, np.int32)
                for start, end in zip(starts.as_py() or [], ends.as_py() or [], strict=True):
                    gone[start] += 1
                    gone[end] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                left = data[~gone].tobytes()
                kept = body.as_py() if not gone.any() else left.decode("utf-8", "ignore")
                done.append((kept, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
            columns = list(zip(*done, strict=True)) or [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            new = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            old = [new[0] if name == text else batch.column(i) for i, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*old, *new[1:]], [*names, *added[:4]])

    names = docs.columns
    schema = docs.withColumns({name: F.lit(0).cast("long") for name in added[:3]}).withColumn("kept_sha256", F.lit("")).schema
    cut_docs = docs.join(bounded_broadcast(cuts, MAX_DOCUMENTS), (F.col(key).cast("long") == F.col("_key")) & (digest == F.col("_digest")), "left")
    return map_texts(cut_docs.select(*names, "_from", "_to"), remove, schema)
