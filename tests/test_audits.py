"""Cross-database type conflicts and undelivered snapshots on hand-made tables.

The catalog rows and delivery logs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from schemadrift.operators import catalog_stats as cs
from tests.helpers import catalog_df

LOG_DDL = "run_id bigint, batch_no bigint, attempt int, sent_at timestamp, http_status int, n_snapshots int"
SNAP_DDL = "snapshot_no bigint, table_name string, reason string"


def test_type_conflicts_across_databases(spark):
    rows = [
        # same type everywhere: no conflict
        ("core", "t", 1, "id", "bigint"),
        ("stage", "T ", 1, "ID", "BIGINT"),
        # differs between databases, under names that differ only in case and padding
        ("core", "t", 2, "amt", "NUMBER(10,2)"),
        ("STAGE", " t", 2, "Amt", "double"),
        ("stage", "t", 2, "amt", "double"),
        ("raw", "t", 2, "amt", "DOUBLE"),
        # two types inside one database only: not between databases
        ("core", "u", 1, "x", "int"),
        ("core", "u", 2, "x", "string"),
        # nameless and column-less entries are skipped
        ("core", "v", 1, None, "int"),
        ("stage", "v", 1, None, "string"),
        ("stage", "w", None, None, None),
    ]
    got = cs.column_type_conflicts(catalog_df(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.table_key, r.column_key, r.n_databases, r.n_types) == ("T", "AMT", 3, 2)
    assert [(t.type_key, list(t.databases)) for t in r.types] == [
        ("DECIMAL", ["core"]),
        ("DOUBLE", ["raw", "stage"]),
    ]


def _log(spark, rows):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(*r[:3], t, *r[3:]) for r in rows], LOG_DDL)


def _snaps(spark, n):
    return spark.createDataFrame([(i, f"T{i}", "SCHEMA_DIFFERENCE") for i in range(n)], SNAP_DDL)
