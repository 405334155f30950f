"""The fewest columns to move, against the longest common subsequence by the textbook."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from schemadrift.operators import column_moves as mv
from schemadrift.operators import compare as cmp
from schemadrift.plans import queries as q
from tests.conftest import data_dir
from tests.helpers import catalog_df, item, one_page


def common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(row[j], last[j + 1])
    return row[-1]


def without(sequence, moved):
    """What is left of a sequence of names without the moved ones, taken wherever they fit."""
    left, moved = [], list(moved)
    for name in sequence:
        if moved and name == moved[0]:
            moved.pop(0)
        else:
            left.append(name)
    return left


@pytest.mark.parametrize("stretch", [3, 4096])
def test_random_orders_with_repeated_columns(spark, monkeypatch, stretch):
    monkeypatch.setattr(mv, "STRETCH", stretch)
    make, orders = random.Random(stretch), {}
    for t in range(60):
        names = [f"C{make.randrange(9) if t % 3 == 0 else i}" for i in range(make.randrange(1, 14))]
        other = names[:]
        for _ in range(make.randrange(4)):
            other.insert(make.randrange(len(other)), other.pop(make.randrange(len(other))))
        orders[f"T{t}"] = names, other
    items = [item(1, t, c, "INT") for t, (names, _) in orders.items() for c in names]
    catalog = [("db", t, i, c.lower(), "int") for t, (_, names) in orders.items() for i, c in enumerate(names)]
    catalog.append(("db", "T0", 99, "more", "int"))  # this table differs in more than order
    found = {r.table_key: r for r in mv.column_moves(cmp.Inputs.from_tables(one_page(spark, items), catalog_df(spark, catalog), "db")).collect()}
    assert found.keys() == {t for t, (a, b) in orders.items() if a != b and t != "T0"}
    for t, r in found.items():
        registry, listed = orders[t]
        assert r.n_columns == len(registry) and len(r.moved) == r.n_moves == len(registry) - common(registry, listed)
        if len(set(registry)) == len(registry):
            assert without(listed, r.moved) == [c for c in registry if c not in r.moved]


def test_wide_tables_count_whole(spark):
    n = 6000
    items = [item(1, "wide", f"c{i}", "INT") for i in range(n)]
    order = [*range(1, 3000), 0, *range(3001, n), 3000]
    catalog = [("db", "wide", at, f"c{i}", "int") for at, i in enumerate(order)]
    found = mv.column_moves(cmp.Inputs.from_tables(one_page(spark, items), catalog_df(spark, catalog), "db")).collect()
    assert [tuple(r) for r in found] == [("WIDE", n, 2, ["C0", "C3000"])]


def test_stored_tables(spark):
    given, orders = q._inputs(spark, data_dir("sf0.001")), defaultdict(lambda: ([], []))
    match = {r.table_key for r in q.table_status(spark, data_dir("sf0.001")).where("status = 'MATCH'").collect()}
    for r in given.items.orderBy("page_no", "item_pos").collect():
        orders[r.table_key][0].append((r.column_key, r.type_key))
    for r in given.catalog.where("ordinal is not null").orderBy("ordinal").collect():
        orders[r.table_key][1].append((r.column_key, r.type_key))
    expected = {(t, len(a), len(a) - common(a, b)) for t, (a, b) in orders.items() if t in match and a != b}
    assert {tuple(r)[:3] for r in q.column_moves(spark, data_dir("sf0.001")).collect()} == expected != set()
