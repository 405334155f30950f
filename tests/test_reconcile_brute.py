"""Snapshots (with their column arrays) against a plain Python statement of the rules."""

from __future__ import annotations

import json

import duckdb
import pytest

from schemadrift.functions.keys import DECIMAL_ANY_PRECISION, TYPE_RULES, WHITESPACE
from schemadrift.plans import queries as q
from tests.conftest import data_dir

FIELDS = ("table_id", "table_name", "column_name", "column_type", *[f"placeholder_{i}" for i in range(1, 6)])


def key(s):
    return None if s is None else s.strip(WHITESPACE).upper()


def tkey(t, rules):
    if t is None:
        return ""
    t = t.strip(WHITESPACE).upper().replace(" ", "")
    for prefix, target in rules:
        if t.startswith(prefix):
            return target
    return t


def text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def decode(path):
    pages = dict(duckdb.sql(f"SELECT page_no, any_value(body) FROM read_parquet('{path}/registry_pages.parquet') GROUP BY 1").fetchall())
    items = []
    for page_no in sorted(pages):
        try:
            doc = json.loads(pages[page_no])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("items", []), list):
            continue
        for pos, x in enumerate(doc.get("items", [])):
            if not isinstance(x, dict) or any(k not in x for k in FIELDS[:4]):
                continue
            if not isinstance(x["table_name"], str) or not isinstance(x["column_name"], str):
                continue
            tid = x["table_id"]
            if tid is not None and (isinstance(tid, bool) or not isinstance(tid, int)):
                continue
            if x["column_type"] is not None and not isinstance(x["column_type"], str):
                continue
            items.append((page_no, pos, tuple(text(x.get(f)) if f.startswith("placeholder") else x[f] for f in FIELDS)))
    return items


def _pair_order(p):
    return (p[0] is None, p[0] or "", p[1])


def brute_reconcile(path, rules=TYPE_RULES, ordered=False):
    by_table = {}
    for page_no, pos, it in decode(path):
        by_table.setdefault(key(it[1]), []).append((page_no, pos, it))
    rows = duckdb.sql(
        f"SELECT DISTINCT db_name, table_name, ordinal, column_name, column_type FROM read_parquet('{path}/catalog_columns.parquet')"
    ).fetchall()
    catalog = {}
    for db, table, ordinal, col, typ in rows:
        if db.upper() != "EDW_CORE":
            continue
        cols = catalog.setdefault(key(table), [])
        if ordinal is not None:
            cols.append((ordinal, table, col, typ))
    out = []
    for table, items in by_table.items():
        first = items[0][2]
        reg_sig = [(key(it[2]), tkey(it[3], rules)) for _, _, it in items]
        if table not in catalog:
            out.append((items[0][:2], first[0], table, "TABLE_MISSING_IN_HIVE", [it for _, _, it in items]))
            continue
        cols = sorted(catalog[table], key=lambda c: (c[0], c[1], c[2] or ""))
        cat_sig = [(key(c[2]), tkey(c[3], rules)) for c in cols]
        same = reg_sig == cat_sig if ordered else sorted(reg_sig, key=_pair_order) == sorted(cat_sig, key=_pair_order)
        if not same:
            snap_cols = [(first[0], table, c[2], c[3], *first[4:]) for c in cols]
            out.append((items[0][:2], first[0], table, "SCHEMA_DIFFERENCE", snap_cols))
    out.sort(key=lambda r: r[0])
    return [(i, *r[1:]) for i, r in enumerate(out)]


def spark_snapshots(df):
    rows = sorted(df.collect(), key=lambda r: r.snapshot_no)
    return [(r.snapshot_no, r.table_id, r.table_name, r.reason, [tuple(c) for c in r.columns]) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "variant,kwargs",
    [
        ("reconcile", {}),
        ("reconcile_ordered", {"ordered": True}),
        ("reconcile_custom_rules", {"rules": TYPE_RULES + DECIMAL_ANY_PRECISION}),
    ],
)
def test_snapshots_match_plain_python(spark, folder, variant, kwargs):
    path = data_dir(folder)
    got = spark_snapshots(getattr(q, variant)(spark, path))
    assert got == brute_reconcile(path, **kwargs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, reason", [("snapshot_missing", "TABLE_MISSING_IN_HIVE"), ("snapshot_drift", "SCHEMA_DIFFERENCE")])
def test_snapshots_of_one_reason_keep_their_numbers(spark, folder, query, reason):
    path = data_dir(folder)
    expected = [r for r in brute_reconcile(path) if r[3] == reason]
    assert expected and spark_snapshots(getattr(q, query)(spark, path)) == expected
