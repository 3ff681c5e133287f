"""Partitions in different formats read back as one table."""

from pyspark.sql import functions as F

from warehouse_migrate.functions.delimited import line_of, values_of
from warehouse_migrate.sources.mixed_scan import mixed_partition_scan

# Made-up values that delimited text easily loses.
AWKWARD = [None, "", "\\N", "\\", "a|b\tc", " x ", "line\nbreak\r\n", "\"quoted\"", "\\|", "ü☃\U0001f600", "\\n", "tail\\"]


def test_lines_hold_any_text(spark):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate((a, b) for a in AWKWARD for b in AWKWARD)], "i int, a string, b string")
    for delimiter in ("|", "\t", "\x01", "^", "]"):
        line = line_of([F.col("a"), F.col("b"), F.col("i")], delimiter)
        for r in rows.select("*", line.alias("line"), values_of(line, delimiter).alias("v")).collect():
            assert r.v == [r.a, r.b, str(r.i)] and "\n" not in r.line


def test_one_scan_per_descriptor(spark, scratch_dir):
    schema = "id bigint, memo string, added string, k string"
    rows = [(i, memo, "new", str(i % 4).zfill(2)) for i, memo in enumerate(AWKWARD)]
    parts, want = [], []
    for k in range(4):
        own, folder = spark.createDataFrame([r for r in rows if r[3] == f"0{k}"], schema), f"{scratch_dir}/odd %2B name {k}"
        columns = ["memo", "id"] if k < 2 else None
        (own.select(line_of([F.col(c) for c in columns], "|")).write.text(folder) if columns else own.drop("k").write.parquet(folder))
        parts.append((folder + "/" * (k % 2), "text" if columns else "parquet", "|" if columns else None, columns, f"0{k}" if k else None))
        want += [(r[0], r[1], None if columns else "new", f"0{k}" if k else None) for r in rows if r[3] == f"0{k}"]
    table = spark.createDataFrame(parts, "location string, format string, delimiter string, columns array<string>, k string")
    found = mixed_partition_scan(spark, table, schema, ["k"])
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    assert mixed_partition_scan(spark, table.where("false"), schema, ["k"]).count() == 0
