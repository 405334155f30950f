"""End-to-end jobs against a spool folder (no network, no server).

Pages, requests and delivery logs here are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from schemadrift.operators import compare as cmp
from schemadrift.plans import tables
from schemadrift.sources import publish as pub
from tests.helpers import item, one_page, pages_df
from tests.test_compare import REGISTRY


def golden_pages(spark):
    return one_page(spark, [item(i, t, c, ty, placeholder_1=p) for i, t, c, ty, p in REGISTRY])


def spool_files(root):
    folder = os.path.join(root, "oracle", "snapshots")
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


def _serve_pages(root, pages):
    folder = os.path.join(root, "oracle", "metadata")
    os.makedirs(folder, exist_ok=True)
    for token, body in pages.items():
        with open(os.path.join(folder, (token or "_first") + ".json"), "w") as f:
            f.write(json.dumps(body))


def test_pages_helper_is_used(spark):
    assert pages_df(spark, [(0, None, {"items": []})]).count() == 1


def snapshots(spark, pages, catalog):
    rows = cmp.reconcile(pages, catalog, "edw_core").collect()
    return {(r.table_id, r.table_name, r.reason, tuple(map(tuple, r.columns))): r.snapshot_no for r in rows}


def test_bodies_are_sent_one_at_a_time(spark, tmp_path, monkeypatch):
    def counting(base_url, run_id, timeout):
        def send(frames):
            for pdf in frames:
                yield pdf.assign(run_id=run_id, sent_at=pd.Timestamp(0), http_status=200, n_snapshots=len(pdf))[
                    ["run_id", "batch_no", "attempt", "sent_at", "http_status", "n_snapshots"]
                ]

        return send

    monkeypatch.setattr(pub, "_sender", counting)
    bodies = spark.range(5).selectExpr("id as batch_no", "1L as n_snapshots", "'{}' as body")
    bodies.write.parquet(str(tmp_path / "batches"))
    log = pub.publish(spark, str(tmp_path / "batches"), "file:///nowhere", str(tmp_path / "log"), 1)
    assert [r.n_snapshots for r in log.collect()] == [1] * 5
