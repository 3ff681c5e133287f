"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule rejects documents with too high (or too low) a value of one measure. How tight the
rules may be is not guessed: joint settings of all rules are tried from loose to tight on the
documents of a stratum that people labelled good, until an exact binomial test no longer shows
that fewer than ``risk`` of the good ones are rejected. As the order is fixed beforehand and the
first failure ends it, the settings need no correction among themselves; the level is divided by
the number of strata only. So with probability ``1 - level`` all strata keep the promise at once,
and about 220 good labels in each of four strata are enough for rules to act. A stratum with
fewer gets no cutoffs and keeps all.

Everything is built from column functions, so the text never leaves the JVM, is read once, and
only a few numbers per document are stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.llm.words import BLANKS, let, without, words
from warehouse_migrate.session import checkpointed

SYMBOLS = "[#*$%&|<>]"[1:-1]
WINDOW = 8
MAX_STRATA = 100_000


@dataclass(frozen=True)
class Rule:
    """Reject where ``measure`` is above a cutoff; one cutoff per joint setting, never looser than the one before."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


#: Measures are SQL over the feature columns; a negated measure rejects low values.
RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", (1.0, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02)),
    Rule("repeated_lines", "n_dup_lines / nullif(n_words, 0)", (0.3, 0.2, 0.15, 0.1, 0.05, 0.02, 0.01)),
    Rule("repeated_words", "n_repeat_words / nullif(n_words, 0)", (0.29, 0.28, 0.26, 0.24, 0.2, 0.15, 0.1)),
    Rule("long_words", "word_chars / nullif(n_words, 0)", (30.0, 20.0, 16.0, 13.0, 11.0, 10.0, 9.0)),
    Rule("short_words", "-word_chars / nullif(n_words, 0)", (-1.0, -1.5, -2.0, -2.5, -3.0, -3.5, -4.0)),
)


def repeated_window_words(found: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds twice or more."""
    hashes = F.when(
        F.size(found) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(found, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeats(ranked: Column) -> Column:
        """Start positions of the windows that equal a neighbour in hash order."""
        same = F.filter(
            ranked,
            lambda one, k: F.coalesce(one.h == F.get(ranked, k - 1).h, F.lit(False)) | F.coalesce(one.h == F.get(ranked, k + 1).h, F.lit(False)),
        )
        return F.sort_array(F.transform(same, lambda one: one.at))

    def counted(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(let(ranked, repeats), covered)
        )

    return let(hashes, counted)


def quality_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the base measures of each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` and ``base_failed``. A null, empty or
    blank text has zeros and fails. Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = words(body)
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(without(line, BLANKS)) > 0)
    own = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    kept = [c for c in docs.columns if c != text and c not in own]
    measured = docs.select(
        *kept,
        let(found, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).alias("r"))).alias("_words"),
        F.length(without(body, BLANKS)).cast("long").alias("word_chars"),
        (F.length(body) - F.length(without(body, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    n, repeated = F.col("_words.n"), F.col("_words.r")
    return measured.select(
        *kept, n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        ((n < 20) | (100 * repeated > 30 * n)).alias("base_failed"),
    )


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1, by Stirling's series after a shift by 8 (absolute error below 1e-11 for small x)."""
    z = x + 8
    series = (z - 0.5) * F.ln(z) - z + 0.5 * log(2 * pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    shift = F.lit(0.0)
    for step in range(8):
        shift = shift + F.ln(x + step)
    return series - shift


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate) where k < n * rate, else 1.

    The terms fall from k downwards; those more than 20 standard deviations away are below
    1e-80 of the first and add nothing to a double.
    """
    k, n = k.cast("double"), n.cast("double")
    first = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * log(rate) + (n - k) * log(1 - rate)
    reach = F.least(k, 20 * F.sqrt(n) + 50).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), reach),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda s, i: F.struct(
            (s.term * (k - i) * (1 - rate) / ((n - k + i + 1) * rate)).alias("term"), (s.total + s.term).alias("total")
        ),
        lambda s: s.total,
    )
    return F.when(k < n * rate, F.exp(first) * total).otherwise(F.lit(1.0))


def safe_cutoffs(good: DataFrame, stratum: str, rules: tuple[Rule, ...] = RULES, risk: float = 0.02, level: float = 0.05) -> DataFrame:
    """Per stratum, the cutoffs of the tightest setting that provably rejects few good documents.

    ``good`` holds the measures of documents labelled good. ``risk`` is the allowed rate of false
    rejections of all rules together. Columns: the stratum and one per rule, null where no
    setting is proven.
    """
    settings = list(zip(*[rule.cutoffs for rule in rules], strict=True))
    rejected = [F.greatest(F.lit(False), *[F.expr(rule.measure) > cutoff for rule, cutoff in zip(rules, setting)]) for setting in settings]
    counts = checkpointed(
        good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(hit).alias(f"_{i}") for i, hit in enumerate(rejected)])
    )
    strata = max(1, counts.count())
    # Tighter settings reject no fewer documents, so the proven ones are the first ones.
    proven = F.lit(0)
    for i in range(len(settings)):
        proven = proven + (binomial_tail(F.col(f"_{i}"), F.col("n"), risk) <= level / strata).cast("int")
    chosen = counts.select(stratum, proven.alias("_proven"))
    return chosen.select(stratum, *[F.get(F.array(*map(F.lit, rule.cutoffs)), F.col("_proven") - 1).alias(rule.name) for rule in rules])


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
    rules: tuple[Rule, ...] = RULES, risk: float = 0.02, level: float = 0.05,
) -> DataFrame:
    """The measures of each document and ``kept``: false where a base or a risk-controlled rule rejects.

    ``labels`` has ``key`` and ``quality`` (1: good); null or unknown labels teach nothing. A null
    stratum counts as one of its own. Without labels every document that passes the base is kept.
    """
    features = checkpointed(quality_features(docs.select(key, text, stratum), text))
    labelled = labels.where("quality = 1").select(F.col(key)).distinct()
    good = features.where("NOT base_failed").join(labelled, key, "left_semi")
    cutoffs = safe_cutoffs(good, stratum, rules, risk, level).withColumnRenamed(stratum, "_stratum")
    judged = features.join(bounded_broadcast(cutoffs, MAX_STRATA), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    rejected = F.lit(False)
    for rule in rules:
        rejected = rejected | F.coalesce(F.expr(rule.measure) > F.col(rule.name), F.lit(False))
    return judged.select(*features.columns, (~F.col("base_failed") & ~rejected).alias("kept"))
