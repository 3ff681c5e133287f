"""Partition-name check against a plain Python rendering of Hive folder names."""

import os

import duckdb

from warehouse_migrate.plans import catalog_jobs

ESCAPED = set(chr(c) for c in range(0x20)) | set('"#%\'*/:=?\\\x7f{[]^')


def escape(text):
    return "".join(f"%{ord(ch):02X}" if ch in ESCAPED else ch for ch in text)


def brute_force(folder):
    con = duckdb.connect()
    q = lambda name: f"read_parquet('{os.path.join(folder, name + '.parquet')}')"
    kept = {r[0]: (r[1], r[2]) for r in con.sql(
        f"SELECT t.tbl_id, d.name, t.tbl_name FROM {q('ms_tbls')} t JOIN {q('ms_dbs')} d ON t.db_id = d.db_id "
        "WHERE d.name LIKE '%src%' AND t.tbl_type <> 'INDEX_TABLE'").fetchall()}
    keys = {}
    for tbl_id, idx, name in con.sql(f"SELECT tbl_id, integer_idx, pkey_name FROM {q('ms_partition_keys')}").fetchall():
        keys.setdefault(tbl_id, []).append((idx, name))
    vals = {(p, i): v for p, i, v in con.sql(f"SELECT part_id, integer_idx, part_key_val FROM {q('ms_partition_key_vals')}").fetchall()}
    out = set()
    for part_id, tbl_id, part_name in con.sql(f"SELECT part_id, tbl_id, part_name FROM {q('ms_partitions')}").fetchall():
        if tbl_id not in kept:
            continue
        pieces = []
        for idx, key in sorted(keys.get(tbl_id, [])):
            if (part_id, idx) not in vals:
                pieces = None
                break
            v = vals[(part_id, idx)]
            pieces.append(escape(key) + "=" + ("__HIVE_DEFAULT_PARTITION__" if v in (None, "") else escape(v)))
        expected = "/".join(pieces) if pieces is not None else None
        if expected != part_name:
            out.add((part_id, expected))
    return out


def test_partition_name_mismatch(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        got = {(r.part_id, r.expected_name) for r in catalog_jobs.partition_name_mismatch(spark, folder).collect()}
        assert got == brute_force(folder)


def test_migration_readiness_adds_up_the_checks(spark, sf001):
    report = {r.db: r for r in catalog_jobs.migration_readiness(spark, sf001).collect()}
    dbs = {r.name for r in catalog_jobs.filter_databases(spark, sf001).collect()}
    assert set(report) == dbs
    errors = catalog_jobs.partition_spec_errors(spark, sf001).groupBy("db").count().collect()
    for r in errors:
        assert report[r.db].spec_errors == r["count"]
        assert not report[r.db].ready
    custom = catalog_jobs.custom_partition_locations(spark, sf001).groupBy("db").count().collect()
    for r in custom:
        assert report[r.db].custom_locations == r["count"]
    kept = catalog_jobs.exclude_index_tables(spark, sf001).groupBy("db").count().collect()
    for r in kept:
        assert report[r.db].n_tables == r["count"]


def test_view_rename_hazards_against_plain_python(spark, data_root):
    import re

    from warehouse_migrate.plans import migration

    folder = os.path.join(data_root, "sf0.1")
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT t.tbl_id, t.view_expanded_text FROM read_parquet('{folder}/ms_tbls.parquet') t "
        f"JOIN read_parquet('{folder}/ms_dbs.parquet') d ON t.db_id = d.db_id "
        "WHERE d.name LIKE '%src%' AND t.tbl_type IN ('VIRTUAL_VIEW', 'MATERIALIZED_VIEW')"
    ).fetchall()
    expected = set()
    for tbl_id, text in rows:
        text = text or ""
        hits = text.count("_src_")
        in_refs = sum(m.group(0).count("_src_") for m in re.finditer(r"`([^`]*)`\.`([^`]*)`", text))
        if hits > in_refs:
            expected.add((tbl_id, hits, in_refs))
    got = {(r.tbl_id, r.hits, r.hits_in_references) for r in migration.view_rename_hazards(spark, folder).collect()}
    assert got == expected


def test_view_rename_hazards_flags_hits_outside_references(spark):
    from warehouse_migrate.operators.views import view_rename_hazards
    from warehouse_migrate.sources.catalog import Catalog

    class Small(Catalog):
        pass

    # Made-up view texts: the second renames a column alias and a literal too.
    texts = spark.createDataFrame(
        [
            (1, "SELECT `t0`.`id` FROM `a_src_db`.`b_src_t` `t0`"),
            (2, "SELECT `t0`.`id` AS `id_src_x`, 'x_src_y' FROM `a_src_db`.`t` `t0`"),
            (3, None),
        ],
        "tbl_id long, view_expanded_text string",
    )
    catalog = Small(spark, "unused")
    catalog._frames["ms_tbls"] = texts
    views = spark.createDataFrame([(1, "a_src_db", "v1"), (2, "a_src_db", "v2"), (3, "a_src_db", "v3")], "tbl_id long, db string, tbl string")
    got = [(r.tbl_id, r.hits, r.hits_in_references) for r in view_rename_hazards(catalog, views, "_src_").collect()]
    assert got == [(2, 3, 1)]
