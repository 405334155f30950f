"""Streams of registry pages: out-of-order and repeated arrival, restarts."""

from __future__ import annotations

import os
import random

import pytest

from schemadrift.plans import queries as q
from schemadrift.plans import tables
from schemadrift.streaming import registry_stream as rs
from tests.conftest import data_dir
from tests.rowcompare import spark_rows

FOLDER = data_dir("sf0.001")


def _arrivals(spark, n_files, seed=7):
    """The stored pages cut into shuffled chunks, some pages repeated in later chunks."""
    pages = tables.read(spark, FOLDER, "registry_pages").collect()
    rng = random.Random(seed)
    rows = pages + rng.sample(pages, max(1, len(pages) // 4))
    rng.shuffle(rows)
    return [rows[i::n_files] for i in range(n_files)]


def _drop(spark, tmp_path, chunks, first_index=0):
    for i, chunk in enumerate(chunks, start=first_index):
        spark.createDataFrame(chunk, rs.PAGES_DDL).coalesce(1).write.parquet(str(tmp_path / "arrivals" / f"part-{i:03d}"))


def test_decode_stream_equals_batch_decode(spark, tmp_path):
    _drop(spark, tmp_path, _arrivals(spark, 4))
    stream = rs.read_pages_stream(spark, str(tmp_path / "arrivals" / "*"), max_files_per_trigger=1)
    rs.start_decode_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert spark_rows(rs.decoded_items(spark, str(tmp_path / "out"))) == spark_rows(q.registry_decode(spark, FOLDER))


def test_stored_items_are_read_back_by_bucket(spark, tmp_path):
    pages = tables.pages(spark, FOLDER)
    rs.bucketed_items(pages).write.partitionBy("bucket").parquet(str(tmp_path / "items" / "batch_id=0"))
    some = rs.items_of_buckets(spark, str(tmp_path), [3, 5], last_batch=0)
    folders = {os.path.basename(os.path.dirname(f)) for f in some.inputFiles()}
    read = some._jdf.queryExecution().executedPlan().toString()
    assert len(folders) > 2 and "PartitionFilters: [isnotnull(batch_id" in read and "bucket" in read.split("PartitionFilters")[1].split("PushedFilters")[0]
    expected = rs.bucketed_items(pages).where("bucket in (3, 5)").drop("bucket")
    assert spark_rows(some) == spark_rows(expected)
    assert rs.items_of_buckets(spark, str(tmp_path), [], last_batch=0).count() == 0


def test_unreadable_batches_fail(spark, tmp_path):
    folder = tmp_path / "items" / "batch_id=0" / "bucket=1"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("not a table; made up for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        rs.items_of_buckets(spark, str(tmp_path), [1], last_batch=0).collect()


def test_reconcile_stream_equals_batch_reconcile_across_a_restart(spark, tmp_path):
    chunks = _arrivals(spark, 5)
    catalog = tables.catalog(spark, FOLDER)
    out, ck, pattern = str(tmp_path / "out"), str(tmp_path / "ck"), str(tmp_path / "arrivals" / "*")
    _drop(spark, tmp_path, chunks[:3])
    first = rs.read_pages_stream(spark, pattern, max_files_per_trigger=1)
    rs.start_reconcile_stream(first, catalog, "edw_core", out, ck).awaitTermination()
    partial = rs.current_snapshots(spark, out).count()
    # More pages arrive while the query is stopped; the restart resumes from
    # its checkpoint and processes only the new files.
    _drop(spark, tmp_path, chunks[3:], first_index=3)
    again = rs.read_pages_stream(spark, pattern, max_files_per_trigger=1)
    rs.start_reconcile_stream(again, catalog, "edw_core", out, ck).awaitTermination()
    committed = [f for f in os.listdir(os.path.join(ck, "commits")) if f.isdigit()]
    assert len(committed) == 5
    assert partial > 0
    assert spark_rows(rs.current_snapshots(spark, out)) == spark_rows(q.reconcile(spark, FOLDER))


def test_current_snapshots_are_numbered_without_their_columns(spark, tmp_path):
    row = ("T", False, 0, 0, 1, "T", "SCHEMA_DIFFERENCE", [])
    for batch in range(2):
        spark.createDataFrame([row], rs.UPSERT_DDL).write.parquet(str(tmp_path / "snapshots" / f"batch_id={batch}"))
    current = rs.current_snapshots(spark, str(tmp_path))
    plan = current._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Aggregate" in line and "columns#" in line]
    assert [r.snapshot_no for r in current.collect()] == [0]
