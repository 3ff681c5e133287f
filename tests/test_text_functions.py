"""Text expressions against plain Python renderings, on random tricky strings."""

import random
import re

from pyspark.sql import functions as F

from warehouse_migrate.functions.text import (
    escape_quote,
    escape_value,
    partition_value,
    quote_ident,
    spec_from_columns,
    spec_from_pairs,
)

ALPHABET = list("abcXYZ019_'\\`\" %/=\t\n") + ["é", "ü", "\u0301", "ß"]


def random_strings(n, seed):
    rng = random.Random(seed)
    out = ["", "select", "user", "order", "date", "a", "_x", "9a", "A"]
    out += ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 12))) for _ in range(n)]
    return out


def py_quote_ident(s):
    if re.fullmatch(r"[a-z_][a-z0-9_]*", s) and s not in ("select", "order", "date", "user"):
        return s
    return "`" + s.replace("`", "``") + "`"


def py_escape_value(s):
    return s.replace("\\", "\\\\").replace("'", "\\'")


def test_identifiers_values_and_labels(spark):
    strings = random_strings(400, 1)
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    rows = df.select("s", quote_ident("s").alias("q"), escape_value("s").alias("v"), escape_quote("s").alias("l")).collect()
    for r in rows:
        assert r.q == py_quote_ident(r.s)
        assert r.v == py_escape_value(r.s)
        assert r.l == r.s.replace("'", "\\'")


def test_specs_from_pairs_and_columns_agree(spark):
    rng = random.Random(2)
    strings = random_strings(200, 3)
    rows = [(i, rng.choice(strings), rng.choice(strings + [None])) for i in range(200)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    pairs = F.array(
        F.struct(F.lit(0).alias("idx"), F.lit("k0").alias("key"), F.col("a").alias("value")),
        F.struct(F.lit(1).alias("idx"), F.lit("k1").alias("key"), F.col("b").alias("value")),
    )
    got = df.select("i", "a", "b", spec_from_pairs(pairs).alias("p"),
                    spec_from_columns(["k0", "k1"], [F.col("a"), F.col("b")]).alias("c")).collect()
    for r in got:
        expected = None if r.b is None else f"k0='{py_escape_value(r.a)}',k1='{py_escape_value(r.b)}'"
        assert r.p == expected and r.c == expected


def test_default_partition_value(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "s string")
    assert [r[0] for r in df.select(partition_value("s")).collect()] == [
        "__HIVE_DEFAULT_PARTITION__", "__HIVE_DEFAULT_PARTITION__", " ", "x"
    ]
