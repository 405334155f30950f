"""The lasting history of registry columns. Pages are made up for the tests."""

from __future__ import annotations

import os
from schemadrift.plans import tables
from schemadrift.sources import scan_history as sh
from schemadrift.sources.registry import registry_decode, registry_validate
from tests.helpers import item, one_page, pages_df


def rows(df):
    return sorted(map(tuple, df.collect()))


def files(folder):
    return sorted(os.path.join(path, name) for path, _, names in os.walk(folder) for name in names)


def test_three_scans_and_one_again(spark, tmp_path):
    folder = str(tmp_path / "history")
    first = one_page(spark, [item(1, "t", "kept", "INT"), item(1, "t", "typed", "INT"), item(1, "t", "back", "DATE"), item(2, "gone", "a", None)])
    second = one_page(spark, [item(9, " T ", "KEPT", "INTEGER"), item(1, "t", "typed", "CLOB"), {"table_id": 1, "table_name": "t"}])
    third = one_page(spark, [item(1, "t", "kept", "INT"), item(1, "t", "typed", "CLOB"), item(1, "t", "typed", "CLOB"), item(1, "t", "back", "DATE")])
    assert sh.take_in_scan(spark, folder, "a", first)
    assert rows(sh.history(spark, folder)) == [
        ("GONE", "A", [""], 0, 0), ("T", "BACK", ["DATE"], 0, 0), ("T", "KEPT", ["INT"], 0, 0), ("T", "TYPED", ["INT"], 0, 0),
    ]
    assert sh.take_in_scan(spark, folder, "b", second)
    assert sh.take_in_scan(spark, folder, "c", third)
    expected = [
        ("GONE", "A", [""], 0, 0),
        ("T", "BACK", ["DATE"], 0, 0),
        ("T", "BACK", ["DATE"], 2, 2),
        ("T", "KEPT", ["INT"], 0, 2),
        ("T", "TYPED", ["INT"], 0, 0),
        ("T", "TYPED", ["STRING"], 1, 1),
        ("T", "TYPED", ["STRING", "STRING"], 2, 2),
    ]
    assert rows(sh.history(spark, folder)) == expected
    assert rows(sh.columns_at(spark, folder, 1)) == [("T", "KEPT", ["INT"]), ("T", "TYPED", ["STRING"])]
    assert rows(sh.rejects(spark, folder)) == [("b", 0, 2, "MISSING_KEY")]
    stored = files(folder)
    assert not sh.take_in_scan(spark, folder, "b", third)
    assert files(folder) == stored and rows(sh.history(spark, folder)) == expected


def test_a_scan_that_failed_half_way_is_taken_in_again(spark, tmp_path):
    folder = str(tmp_path / "history")
    sh.take_in_scan(spark, folder, "a", one_page(spark, [item(1, "t", "x", "INT")]))
    # What a run leaves that ended before its log entry.
    sh.history(spark, folder).write.parquet(f"{folder}/runs/part=000001-unfinished/lasts=true")
    assert sh.take_in_scan(spark, folder, "b", one_page(spark, [item(1, "t", "y", "INT")]))
    assert rows(sh.history(spark, folder)) == [("T", "X", ["INT"], 0, 0), ("T", "Y", ["INT"], 1, 1)]


def test_empty_scans_end_every_run(spark, tmp_path):
    folder = str(tmp_path / "history")
    assert rows(sh.history(spark, folder)) == rows(sh.rejects(spark, folder)) == []
    for name, items in (("a", []), ("b", [item(1, "t", "x", "INT")]), ("c", [])):
        sh.take_in_scan(spark, folder, name, one_page(spark, items))
    sh.take_in_scan(spark, folder, "d", pages_df(spark, []))
    assert rows(sh.history(spark, folder)) == [("T", "X", ["INT"], 1, 1)]
