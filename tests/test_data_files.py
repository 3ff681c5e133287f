"""File listings, row counts from footers, and profiles of amounts."""

import os
import shutil
from collections import defaultdict

import pytest

from warehouse_migrate.plans import whole_warehouse
from warehouse_migrate.sources import file_manifest
from warehouse_migrate.sources.data_files import footer_row_counts

ODD_KEY = "a/b %=é+'"


@pytest.fixture()
def table(spark, scratch_dir):
    rows = [(ODD_KEY, "01", 1), (ODD_KEY, "01", 2), (None, "1", 3), ("c", "1", 4), ("d", "1", 5)]
    path = os.path.join(scratch_dir, "table")
    spark.createDataFrame(rows, "ds string, region string, x int").coalesce(1).write.partitionBy("ds", "region").parquet(path)
    return path


def data_file(folder):
    return next(os.path.join(folder, f) for f in os.listdir(folder) if f[0] not in "._")


def test_footer_counts_and_cut_off_files(spark, table):
    cut = data_file(f"{table}/ds=c/region=1")
    shutil.copy(cut, f"{table}/ds=c/region=1/whole.parquet")
    os.truncate(cut, os.path.getsize(cut) // 2)
    found = footer_row_counts(spark, table, ["ds", "region"])
    default = "__HIVE_DEFAULT_PARTITION__"
    assert {tuple(r) for r in found.collect()} == {(ODD_KEY, "01", 2, "ok"), (default, "1", 1, "ok"), ("c", "1", None, "damaged"), ("d", "1", 1, "ok")}
    assert found._jdf.queryExecution().executedPlan().toString().count("ReadSchema: struct<>") == 4  # two scans, in the initial and the final plan


def test_refresh_lists_only_changed_folders(spark, table, scratch_dir, monkeypatch):
    listed = []
    real = file_manifest.list_files
    monkeypatch.setattr(file_manifest, "list_files", lambda s, *folders: listed.append(folders) or real(s, *folders))
    known = file_manifest.manifest(spark, os.path.join(scratch_dir, "manifest"))

    def refreshed():
        listed.clear()
        return {(r.folder.split("/table/")[1], r.status, r.files_before, r.files_after) for r in file_manifest.refresh(spark, table, 2, known).collect()}

    assert len(refreshed()) == 4 and listed == [(table,)]
    assert {s for _, s, _, _ in refreshed()} == {"same"} and listed == []
    shutil.copy(data_file(f"{table}/ds=c/region=1"), f"{table}/ds=c/region=1/more.parquet")
    shutil.copytree(f"{table}/ds=c", f"{table}/ds=e")
    shutil.rmtree(f"{table}/ds=d")
    found = refreshed()
    changed = {("ds=c/region=1", "changed", 1, 2), ("ds=e/region=1", "new", 0, 2), ("ds=d/region=1", "gone", 1, 0)}
    assert {f for f in found if f[1] != "same"} == changed and len(found) == 5
    assert sorted(f.rsplit("/table/")[1] for f in listed[0]) == ["ds=c/region=1", "ds=e/region=1"]
    assert known.rows().count() == 6 and {s for _, s, _, _ in refreshed()} == {"same"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_all_amounts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    amounts, count = defaultdict(list), defaultdict(int)
    for r in spark.read.parquet(f"{path}/warehouse_rows.parquet").collect():
        part = None if r.key_vals is None else tuple(v or "__HIVE_DEFAULT_PARTITION__" for v in r.key_vals)
        for key in (("partition", r.tbl_id, part), ("table", r.tbl_id, None)):
            count[key, r.side] += 1
            amounts[key, r.side] += [] if r.amount is None else [r.amount]
    rows = whole_warehouse.stored_column_profiles(spark, path).collect()
    assert {k for k, _ in count} == {(r.scope, r.tbl_id, r.key_vals and tuple(r.key_vals)) for r in rows} and len(rows) == len({k for k, _ in count})
    for r in rows:
        for side in ("source", "target"):
            key = (r.scope, r.tbl_id, r.key_vals and tuple(r.key_vals)), side
            values, middle = amounts[key], r[f"{side}_median"]
            assert r[f"{side}_rows"] == count[key]
            assert (r[f"{side}_min"], r[f"{side}_max"]) == ((min(values), max(values)) if values else (None, None))
            if values:
                assert middle in values and max(sum(v < middle for v in values), sum(v > middle for v in values)) <= 0.52 * len(values)
            else:
                assert middle is None
