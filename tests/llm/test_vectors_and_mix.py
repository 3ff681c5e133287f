import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import COLUMNS, ODD, documents, prose, with_clashes

from warehouse_migrate.llm import vector_search
from warehouse_migrate.llm.source_mix import mixed


@pytest.mark.parametrize("block", [16384, 50])
def test_neighbours_match_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", block)
    draw = np.random.default_rng(1)
    vectors = {i: draw.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}
    odd = {400: None, 420: [0.0] * 8, 440: [1.0, None] + [1.0] * 6, 460: [float("nan")] * 8, 480: [float("inf")] * 8, 500: []}
    table = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>").withColumn("rank", F.lit(1))
    found = sorted(tuple(r) for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect())
    want = []
    for one in range(0, 340, 20):
        near = sorted((-float((np.array(vectors[one]) * np.array(v)).sum()), i) for i, v in vectors.items() if i != one)[:5]
        want += [(one, rank, i, -product) for rank, (product, i) in enumerate(near, 1)]
    assert [f[:3] for f in found] == [w[:3] for w in want]
    assert np.allclose([f[3] for f in found], [w[3] for w in want], rtol=1e-12)


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    search = lambda rows: vector_search.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in search(table)] == [(0, 1, 1, 0.5)]
    assert search(table.where("false")) == []


def test_sources_meet_their_targets(spark):
    source = [("a", "b", "c", None)[i % 4] if i % 3 else "a" for i in range(3000)]
    texts = [prose(i, 5 + i % 90) for i in range(3000)]
    docs = with_clashes(documents(spark, texts + ODD, source=source + ["odd"] * len(ODD)))
    rows = mixed(docs).collect()
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in mixed(docs.repartition(5)).collect())
    size, taken, target = {}, {}, {}
    for r in rows:
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.size == len(re.findall(r"[^\x20\x09-\x0D]+", (texts + ODD)[r.doc_id] or ""))
    weights, level, total = dict(zip(["a", "b", "c", "odd", None], [3, 1, 2, 3, 1], strict=True)), {}, 1.5 * sum(size.values())
    while True:
        free = [s for s in size if s not in level]
        share = (total - sum(level.values())) / sum(weights[s] for s in free)
        full = {s: 2 * size[s] for s in free if weights[s] * share > 2 * size[s]}
        if not full:
            break
        level |= full
    level |= {s: weights[s] * share for s in free}
    assert all(abs(target[s] - level[s]) < 1e-6 * total and abs(taken[s] - target[s]) <= max(100, 0.02 * target[s]) for s in size if s != "odd")


def test_mix_of_no_words(spark):
    assert mixed(spark.createDataFrame([], COLUMNS)).count() == 0
    assert [r.copies for r in mixed(documents(spark, [None, "", None])).collect()] == [0, 0, 0]
