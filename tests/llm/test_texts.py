import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows import COLUMNS, ODD, documents, prose, with_clashes
from tokenizers import Tokenizer

from warehouse_migrate.llm import language_id, quality_rules, toxicity
from warehouse_migrate.llm.packing import count_tokens, pack_documents
from warehouse_migrate.llm.token_rollups import TokenLedger, revised, signed, surplus_copies
from warehouse_migrate.llm.token_shards import read_token_digests, tokens_at, write_token_shards
from warehouse_migrate.llm.tokens import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, scratch_dir, reference):
    texts = [prose(i, 300) for i in range(30)] + ODD + ["It's a TEST... isn't it?! <|endoftext|>", prose(1, 300)]
    path = os.path.join(scratch_dir, "tokens")
    write_token_shards(with_clashes(documents(spark, texts)), path, default_tokenizer(), 1, shard_tokens=2000)
    found, start = {r.doc_id: r for r in read_token_digests(spark, path).collect()}, 0
    for i, text in enumerate(texts):
        ids = [*reference(text), 1]
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(packed))
        start += len(ids)
    shard = next(r.asDict() for r in spark.read.parquet(path).collect() if 5 in r["keys"])
    assert tokens_at(shard, shard["keys"].index(5), 17, 90).tolist() == reference(texts[5])[17:90]


def test_token_files_of_no_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    write_token_shards(spark.createDataFrame([], COLUMNS), path, default_tokenizer(), 1)
    assert read_token_digests(spark, path).count() == 0


def test_transducers_mark_insults():
    grammar = toxicity.pattern_grammar()
    read = lambda *symbols: [written for _, written in grammar.matches(list(symbols))]
    assert read("word", "insult") == ["insult"]
    assert read("target", "word", "insult") == ["insult+target"]
    assert read("report", "target", "negation", "insult") == ["insult+target+negation+report"]
    assert read("negation", "word", "word", "word", "insult") == ["insult"]


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        # Sentences made up for the test.
        ("they kill weeds in spring", False),
        ("you should kill the process", False),
        ("I will kill the process for you", False),
        ("I told you to hit the brakes", False),
        ("We are going to break your record", False),
        ("I will not hurt you", False),
        ("I am going to beat you up", True),
        ("I will burn your house down", True),
        ("Be quiet. I'll find you and kill you!", True),
        ("Ich werde dich morgen umbringen", True),
        ("je vais te tuer", True),
        ("te voy a matar", True),
        ("voy a matarte", True),
    ],
)
def test_threats_have_speaker_act_and_object(text, toxic):
    model = toxicity.ToxicityModel({}, -2.0)
    score, _ = toxicity.score_text(text, model, toxicity.threat_finder(), toxicity.pattern_grammar(), toxicity.word_classes())
    assert (score > 0.5) == toxic


def test_weight_of_threats_follows_the_labels():
    assert math.isclose(toxicity.threat_weight(0, 0, 100, 900), toxicity.THREAT_WEIGHT)
    assert toxicity.threat_weight(0, 50, 100, 900) < 1 < toxicity.THREAT_WEIGHT < toxicity.threat_weight(50, 0, 100, 900)


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults: "blarg" and "fnord" stand in every toxic document.
    texts = [prose(i, 50) + (f". you {prose(i, 1)} blarg {prose(i + 1, 1)} Fnord" if i % 4 == 0 else ". you friend") for i in range(400)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(201, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert set(model.insults) == {"blarg", "fnord"}
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(with_clashes(docs), model, F.col("doc_id")).collect()}
    assert all((scores[i] >= 0.5) == (i < 400 and i % 4 == 0) for i in range(len(texts)))
    untaught = toxicity.learn_toxicity(docs, labels.where("false"))
    assert untaught.insults == {}
    assert toxicity.score_toxicity(docs.where("false"), untaught, F.col("doc_id")).count() == 0


def test_log_odds_of_toxic_do_not_depend_on_the_sample(spark):
    docs = documents(spark, [prose(i, 20) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    assert {toxicity.learn_toxicity(docs, labels, most=most).prior for most in (20, 1000)} == {math.log(50.5 / 150.5)}


def test_languages_on_held_out_rows(spark):
    draw = random.Random(3)
    letters = {"aa": "aeioukl", "bb": "zxqwrty"}
    texts = ["".join(draw.choice(letters[l] + " ") for _ in range(200)) for _ in range(40) for l in letters]
    docs = documents(spark, [*texts, *ODD, "123 ..."], lang=[*letters] * 40 + [None] * 8)
    prototypes = language_id.language_prototypes(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in language_id.identify_languages(with_clashes(docs), prototypes, F.col("doc_id")).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] and 0 <= found[i].score <= 1 for i in range(80))
    assert [found[i].lang_pred for i in (80, 81, 82, 87)] == ["und"] * 4
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}, F.col("doc_id")).collect()} == {"und"}


def test_quality_measures_match_a_scan(spark):
    texts = [prose(1, 90, 6), "a b c\n" * 9, "# | $5 <b>\n\n\nend", prose(2, 30) + " " + prose(2, 30), *ODD]
    for row in quality_rules.quality_features(with_clashes(documents(spark, texts))).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50, 0.1), (3, 400, 0.02), (0, 1, 0.5), (70, 5000, 0.02)]
    for k, n, rate in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), rate)).first()[0]
        want = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        assert math.isclose(got, want, rel_tol=1e-6)


def test_quality_rules_reject_few_good_documents(spark):
    # Half of the unlabelled documents are full of symbols; good ones never are.
    texts = [prose(i, 40) + (" # $ | %" * 10 if i >= 3000 and i % 2 else "") for i in range(3200)]
    docs = documents(spark, [*texts, *ODD], lang=["en"] * 3200 + [None] * len(ODD))
    labels = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert sum(not kept[i] for i in range(3000)) <= 60
    assert not any(kept[i] for i in range(3001, 3200, 2))
    unlabelled = quality_rules.apply_quality_rules(docs, labels.where("false")).where("kept = base_failed").count()
    assert unlabelled == 0


def test_cutoffs_keep_their_promise_in_a_simulation(spark):
    # The measure is uniform, so a cutoff c rejects exactly 1 - c of all good documents.
    rule = quality_rules.Rule("uniform", "x", (0.999, 0.99, 0.979, 0.96, 0.9))
    strata, size, level = 400, 600, 0.05
    good = spark.range(strata * size).select((F.col("id") % strata).alias("s"), F.rand(7).alias("x"))
    # The level is divided by the number of strata; here each stratum is a trial of its own.
    chosen = Counter(r.uniform for r in quality_rules.safe_cutoffs(good, "s", (rule,), 0.02, level * strata).collect())
    broken = sum(n for cutoff, n in chosen.items() if cutoff is not None and 1 - cutoff > 0.02)
    assert broken <= strata * level + 2 * math.sqrt(strata * level)
    assert chosen[0.999] + chosen[0.99] > strata / 2


def test_few_labels_are_enough_in_each_language(spark):
    texts = [prose(i, 40) + (" # $ | %" * 10 if i >= 1000 else "") for i in range(1040)]
    docs = documents(spark, texts, lang=["en", "de", "fr", "es"] * 260)
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert all(kept[i] for i in range(1000)) and not any(kept[i] for i in range(1000, 1040))


def test_quality_of_no_rows_and_of_repeated_keys(spark):
    docs = documents(spark, [prose(1, 40), "short"])
    labels = spark.createDataFrame([(0, 1), (0, 1), (None, 1)], "doc_id bigint, quality int")
    assert quality_rules.apply_quality_rules(docs.where("false"), labels).count() == 0
    assert sorted(r.kept for r in quality_rules.apply_quality_rules(docs.union(docs), labels).collect()) == [False, False, True, True]


def test_ledger_counts_each_batch_once(spark, scratch_dir):
    rows = spark.createDataFrame(
        [(1, "a", "en", "t", 5, 7, "x"), (2, "a", "en", "t", 5, 7, "x"), (3, None, None, "t", 1, 2, "y"), (4, "b", "en", "t", 5, 7, "x")],
        "doc_id long, source string, lang string, tokenizer string, old long, new long, digest string",
    )
    ledger = TokenLedger(spark, os.path.join(scratch_dir, "ledger"))
    assert ledger.totals().count() == 0
    assert ledger.commit("load", signed(rows, "old", 1))
    assert not ledger.commit("load", signed(rows, "old", 1))
    assert ledger.commit("recount", revised(rows, "old", "new"))
    totals = lambda: sorted((str(r.source), r.documents, r.tokens) for r in TokenLedger(spark, ledger.folder).totals().collect())
    assert totals() == [("None", 1, 2), ("a", 2, 14), ("b", 1, 7)]
    ledger.commit("copies", surplus_copies(rows, "new"))
    assert totals() == [("None", 1, 2), ("a", 1, 7)]


def test_packing_places_every_token_once(spark, reference):
    texts = [prose(i, 5 + 37 * (i % 60)) for i in range(150)] + ODD + [prose(7, 3000)] * 2
    docs = with_clashes(documents(spark, texts))
    rows = pack_documents(count_tokens(docs, default_tokenizer())).collect()
    sizes, room = Counter(), {}
    for r in rows:
        sizes[r.doc_id] += r.n_tokens
        room.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.n_tokens))
    assert sizes == {i: len(reference(t)) + 1 for i, t in enumerate(texts)}
    for (_, length), parts in room.items():
        ends = 0
        for offset, size in sorted(parts):
            assert offset == ends
            ends += size
        assert ends <= length and length == min(n for n in (512, 1024, 2048, 4096) if n >= ends)
    assert pack_documents(count_tokens(docs.where("false"), default_tokenizer())).count() == 0
