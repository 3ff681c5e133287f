import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD, documents, prose, with_clashes

from warehouse_migrate.llm import fraction_sketch, hard_negatives, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts):
    """form, root, n, n_near and form_n of every word, by comparing all pairs."""
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    first = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: o for w, o in first.items() if words[o] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), words[w], len(near[w]), words.get(form.get(w))) for w in words}


@pytest.mark.parametrize("part, tile", [(4096, 1 << 22), (5, 3)])
def test_variants_match_all_pairs(spark, monkeypatch, part, tile):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part)
    monkeypatch.setattr(spelling_variants, "TILE", tile)
    draw = random.Random(3)
    counts = Counter()
    for i in range(60):
        word = "".join(draw.choice("abcdeé") for _ in range(7 + i % 4))
        counts[word] += (2, 30, 400)[i % 3]
        for _ in range(6):
            k = draw.randrange(len(word))
            changed = word[:k] + draw.choice(("", "z", "ÿ", "b" + word[k])) + word[k + 1 :]
            counts[changed] += draw.choice((1, 2, 3, 40))
    # A chain of ever rarer forms, an exchange of neighbours (two edits), and a very long word.
    counts |= {"abcdefgh": 5000, "abcdefgx": 500, "abcdefyx": 50, "abcdezyx": 5, "abcdefhg": 7, "q" * 3000: 2, "q" * 2999: 30, "seldom": 90}
    rows = spark.createDataFrame([*counts.items(), (None, 4)], "word string, times int").select("word", F.explode(F.sequence(F.lit(1), "times")).alias("n"))
    got = [tuple(r) for r in spelling_variants.group_variants(rows).collect()]
    assert len(got) == len(set(got)) and set(got) == variants(counts)
    assert spelling_variants.group_variants(rows.where("false")).count() == 0


def test_letter_runs(spark):
    docs = documents(spark, [*ODD, "Überlange WÖRTER, straßen2weise ABCDEFGHIJ"])
    runs = {r.doc_id: r.runs for r in docs.select("doc_id", spelling_variants.letter_runs(F.col("text")).alias("runs")).collect()}
    assert runs[len(ODD)] == ["Überlange", "straßen", "abcdefghij"]
    assert runs[0] == runs[1] == runs[2] == [] and runs[5] == ["x" * 20000]


def test_sketches_estimate_containment(spark):
    texts = [prose(1, 2000), prose(1, 2000) + " " + prose(2, 6000), prose(3, 2000), prose(1, 2000).upper()]
    docs = with_clashes(documents(spark, texts)).select("doc_id", fraction_sketch.sketch(F.col("text")).alias("s"))
    pairs = docs.crossJoin(docs.select(F.col("doc_id").alias("other"), F.col("s").alias("t")))
    rows = pairs.select("doc_id", "other", fraction_sketch.containment(F.col("s"), F.col("t")).alias("c"), fraction_sketch.likeness(F.col("s"), F.col("t")).alias("l"))
    found = {(r.doc_id, r.other): (r.c, r.l) for r in rows.collect()}
    assert found[0, 1] == (1, 1) and 0.2 < found[1, 0][0] < 0.3 and found[0, 2] == (0, 0) and found[0, 3] == (1, 1)


def test_sketches_merge_and_are_read_back(spark):
    docs = documents(spark, [prose(4, 900), "two words", " ".join(prose(5, 40).split()[:8]), *ODD])
    rows = docs.select("doc_id", fraction_sketch.sketch(F.col("text")).alias("s"), fraction_sketch.shingle_hashes(F.col("text")).alias("every"))
    rows = rows.select("*", fraction_sketch.parsed(fraction_sketch.fingerprint(F.col("s"))).alias("again")).collect()
    limit = fraction_sketch.FRACTION * 2**63

    def kept(hashes):
        return sorted({h for h in hashes if h < limit}) or sorted(hashes)[:1]

    for r in rows:
        assert r.s == r.again == kept(r.every)
    assert [len(r.every) for r in sorted(rows, key=lambda r: r.doc_id)][:7] == [896, 1, 4, 0, 0, 0, 1]
    cut = spark.createDataFrame([(r.s, q.s, sorted({*r.every, *q.every})) for r in rows for q in rows], "a array<bigint>, b array<bigint>, every array<bigint>")
    for r in cut.select(fraction_sketch.merged(F.col("a"), F.col("b")).alias("m"), "every").collect():
        assert r.m == kept(r.every)


@pytest.mark.parametrize("bucket, stretch", [(16384, 1.0), (40, 3.0)])
def test_negatives_match_all_products(spark, monkeypatch, bucket, stretch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "TRIAL_ROWS", 16)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 12)) * stretch
    rows = [(i, (centres[i % 6] * (1 + i % 5) + draw.normal(size=12) * 0.3).tolist(), int(i % 6 if i % 9 else 1)) for i in range(400)]
    rows += [(i, rows[0][1], i % 2) for i in range(400, 430)] + [(430, [0.0] * 12, 1), (440, [0.0] * 12, 0)]
    # Made-up rows that take no part, and one that meets no other.
    odd = [(500, None, 1), (510, [1.0] * 12, None), (520, [float("nan")] * 12, 1), (530, [None] + [1.0] * 11, 1), (540, [], 1), (550, [1.0, 2.0], 1), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame(rows + odd + rows[:50], "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit(1)).repartition(5)
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label, want = {i: one for i, _, one in rows}, []
    for anchor in (i for i in vectors if i % 10 == 0):
        scores = sorted((-int(vectors[anchor] @ v), i) for i, v in vectors.items() if i != anchor)
        for score, positive in [s for s in scores if label[s[1]] == label[anchor]][:5]:
            fit = [s for s in scores if label[s[1]] != label[anchor] and -80 * score <= -100 * s[0] <= -100 * score][:5]
            want += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fit, 1)]
    assert sorted(got) == sorted(want) and want
    assert hard_negatives.hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0
