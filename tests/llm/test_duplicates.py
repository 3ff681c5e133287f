import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rows import COLUMNS, ODD, documents, prose, with_clashes

from warehouse_migrate.llm import ngram_join, substring_dedup
from warehouse_migrate.llm.blocks import BATCH_BYTES, map_texts
from warehouse_migrate.llm.components import connected_components
from warehouse_migrate.llm.ngram_join import similar_documents
from warehouse_migrate.llm.substring_dedup import BLOCK_BYTES, CROWD, blocks_of, contexts, merged_runs, remove_repeats, shard_runs
from warehouse_migrate.llm.suffixes import common_prefixes, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(text, places):
    words = text.split(" ")
    for place in places:
        words[place % len(words)] = f"edit{place}"
    return " ".join(words)


def corpus():
    """Copies, near copies at various distances, a passage in many documents, and odd texts."""
    base, passage = prose(1, 120), prose(2, 40)
    texts = [prose(100 + i, 60) for i in range(20)] + [base, base, base.upper()]
    texts += [edited(base, range(i, i + 1 + i % 5)) for i in range(40)]
    texts += [f"{prose(200 + i, 5 + 4 * i)} {passage} {prose(300 + i, 10)}" for i in range(20)]
    return texts + ODD + ODD + ["one two three", "ONE two  three", "one two three four"]


def shingle_set(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_match_all_pairs(spark):
    texts = corpus()
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(with_clashes(documents(spark, texts))).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_join_stores_no_rows_that_hold_many_documents(spark, monkeypatch):
    """Parquet keeps at least a hundred rows of a column in memory, so each must stay small."""
    stored = []
    monkeypatch.setattr(ngram_join, "checkpointed", lambda df, store=ngram_join.checkpointed: stored.append(store(df)) or stored[-1])
    similar_documents(documents(spark, [edited(prose(i % 150, 60), [i]) for i in range(300)])).count()
    sizes = [df.agg(F.max(F.octet_length(name))).first()[0] or 0 for df in stored for name, kind in df.dtypes if kind == "binary"]
    assert max(sizes, default=0) <= 8 * 60


def test_python_workers_get_large_rows_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    rows = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("a"), 500_000).alias("text"))
    found = [r.size for r in map_texts(rows, sizes, "size bigint").collect()]
    assert sum(found) >= 40 * 500_000
    assert max(found) <= BATCH_BYTES + 600_000


def test_join_of_no_rows_and_of_rows_without_key(spark):
    assert similar_documents(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f", "en", "x", 1), (None, "a b c d e f", "en", "x", 1), (5, "a b c d e f", "en", "x", 1)], COLUMNS)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in similar_documents(rows).collect()) == [(-1, -1), (-1, -1), (5, 5)]


def test_components_of_a_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


@pytest.mark.parametrize(("size", "letters"), [(1, 1), (70, 1), (500, 2), (40_000, 2), (30_000, 20)])
def test_suffix_order_and_common_prefixes(size, letters):
    data = np.random.default_rng(size).integers(97, 97 + letters, size).astype(np.uint8)
    text = data.tobytes()
    order, rank = suffix_array(data)
    step = max(1, size // 300)
    assert all(text[a:] < text[b:] for a, b in zip(order[:-1:step].tolist(), order[1::step].tolist(), strict=True))
    shared = common_prefixes(data, order, rank, 50)
    for k in range(1, size, step):
        a, b = text[order[k - 1] :][:50].ljust(50, b"\0"), text[order[k] :][:50].ljust(50, b"\0")
        assert shared[k] == next((i for i in range(50) if a[i] != b[i]), 50)


def test_runs_of_several_shards_are_merged():
    one, two = (np.frombuffer((prose(s, 30) + prose(9, 30)).encode(), np.uint8) for s in (7, 8))
    shards = [shard_runs(data, np.arange(len(data) - 49), np.full(len(data) - 49, owner)) for data, owner in ((one, 1), (two, 2))]
    first, second = merged_runs(shards)
    assert (first == 1).all()
    held = {one[i : i + 50].tobytes() for i in range(len(one) - 49)}
    assert [(x == 1) for x in second] == [text in held for text in shards[1][1].tolist()]


def test_edges_of_a_common_passage_are_spread():
    passage = prose(1, 40)
    found = [contexts(np.frombuffer(f"{prose(i, 9)} {passage} {prose(900 + i, 9)}".encode(), np.uint8))[:2] for i in range(2, 300)]
    anchor, context = (np.concatenate(x) for x in zip(*found, strict=True))
    pairs = np.unique(np.stack([anchor, context]), axis=1)
    anchors, sizes = np.unique(pairs[0], return_counts=True)
    edge = pairs[:, pairs[0] == anchors[np.argmax(sizes)]]
    assert edge.shape[1] > 250
    assert len(np.unique(blocks_of(*edge, edge[0, :0], 20))) == 1
    assert np.bincount(blocks_of(*edge, edge[0, :1], 20)).max() < 40


@pytest.mark.parametrize(("crowd", "block_bytes"), [(CROWD, BLOCK_BYTES), (CROWD, 9000), (4, 9000), (1, 9000)])
def test_removed_bytes_match_a_scan(spark, monkeypatch, crowd, block_bytes):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    texts = corpus()
    seen, want = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        left = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest())
    cut = remove_repeats(with_clashes(documents(spark, texts)), crowd=crowd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in cut} == want
    assert all(r.text == texts[r.doc_id] for r in cut if not r.n_removed)


def test_removal_of_no_rows_and_of_rows_without_key(spark):
    assert remove_repeats(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = spark.createDataFrame([(None, prose(1, 50), "en", "x", 1), (3, prose(1, 50), "en", "x", 1), (3, prose(1, 50), "en", "x", 1)], COLUMNS)
    assert {r.n_removed for r in remove_repeats(rows).collect()} == {0}


def test_other_text_of_a_copied_key_is_searched(spark):
    copied, passage, shared = prose(1, 50), prose(2, 40), prose(3, 40)
    texts = [(1, copied), (2, f"{prose(4, 9)} {passage}"), (5, copied), (5, f"{passage} {prose(5, 9)} {shared}"), (7, f"{prose(6, 9)} {shared} {prose(7, 9)}")]
    rows = spark.createDataFrame([(key, text, "en", "x", 1) for key, text in texts], COLUMNS)
    cut = {(r.doc_id, r.n_bytes): r.n_removed for r in remove_repeats(rows).collect()}
    removed = [cut[key, len(text)] for key, text in texts]
    assert removed[:3] == [0, 0, len(copied)]
    assert len(passage) <= removed[3] <= len(passage) + 2
    assert len(shared) <= removed[4] <= len(shared) + 2
