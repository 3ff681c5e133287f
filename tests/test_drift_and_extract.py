"""Count drift against a brute-force computation, and the metastore extract manifest."""

import math
import os

from warehouse_migrate.operators.drift import MAD_SCALE, MIN_SPREAD, count_drift_anomalies
from warehouse_migrate.plans import catalog_jobs, migration
from warehouse_migrate.sources.catalog import RELATION_SCHEMAS, extract_relations, read_relation


def lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def brute_force(source, target, threshold=5.0, prior_partitions=5):
    src = {(d.replace("_src_", "_dst_"), t, p): c for d, t, p, c in source}
    tgt = {(d, t, p): c for d, t, p, c in target}
    both = {k: ((tgt[k] - src[k]) / max(src[k], 1)) for k in src if k in tgt}
    by_table = {}
    for (d, t, _), g in both.items():
        by_table.setdefault((d, t), []).append(g)
    g_med = lower_median(list(both.values()))
    g_mad = lower_median([abs(g - g_med) for g in both.values()])
    out = set()
    for k, g in both.items():
        gaps = by_table[k[:2]]
        med = lower_median(gaps)
        mad = lower_median([abs(x - med) for x in gaps])
        own = len(gaps) / (len(gaps) + prior_partitions)
        med, mad = own * med + (1 - own) * g_med, own * mad + (1 - own) * g_mad
        spread = max(mad * MAD_SCALE, MIN_SPREAD)
        if abs(g - med) / spread > threshold:
            out.add(k + ("gap_outlier",))
    for k in src.keys() - tgt.keys():
        out.add(k + ("missing_in_target",))
    for k in tgt.keys() - src.keys():
        out.add(k + ("missing_in_source",))
    return out


def test_drift_matches_brute_force(spark):
    # Made-up counts: one table drifts by about 1% everywhere, one partition lost half its rows.
    source = [("a_src_db", "t", f"p='{i}'", 1000 + i) for i in range(20)] + [("a_src_db", "u", None, 50)]
    target = [("a_dst_db", "t", f"p='{i}'", int((1000 + i) * 0.99)) for i in range(20) if i != 3]
    target += [("a_dst_db", "t", "p='3'", 500), ("a_dst_db", "u", None, 50), ("a_dst_db", "v", None, 7)]
    schema = "db string, tbl string, part_spec string, row_count bigint"
    from warehouse_migrate.settings import MigrationSettings

    got = count_drift_anomalies(
        spark.createDataFrame(source, schema), spark.createDataFrame(target, schema), MigrationSettings()
    )
    rows = {(r.db, r.tbl, r.part_spec, r.reason) for r in got.collect()}
    assert rows == brute_force(source, target)
    assert ("a_dst_db", "t", "p='3'", "gap_outlier") in rows


def test_metastore_extract_manifest(spark, sf001):
    manifest = {r.relation: r for r in catalog_jobs.metastore_extract(spark, sf001).collect()}
    for name, r in manifest.items():
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        assert r.row_count == df.count()
    assert set(manifest) == set(RELATION_SCHEMAS)


def test_ddl_from_an_extract_equals_ddl_from_its_source(spark, sf001, scratch_dir):
    extract_relations(lambda name: read_relation(spark, sf001, name), scratch_dir, splits=3)
    got, want = (sorted(migration.create_table_ddl(spark, folder).collect(), key=str) for folder in (scratch_dir, sf001))
    assert got == want
    assert any("WITH SERDEPROPERTIES" in r.statement for r in want) and any("CLUSTERED BY" in r.statement for r in want)
