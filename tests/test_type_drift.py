"""Nested type differences and suggested type rules, against hand-written rows and plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from schemadrift.functions.nested_types import differences
from schemadrift.operators import compare as cmp
from schemadrift.operators import type_drift as td
from schemadrift.plans import queries as q
from tests.conftest import data_dir
from tests.helpers import catalog_df, item, one_page


@pytest.mark.parametrize(
    "left, right, expected",
    [
        ("STRUCT<A:INT,B:ARRAY<INT>>", "STRUCT<A:INT,B:ARRAY<STRING>>", [("B.ELEMENT", "INT", "STRING")]),
        ("STRUCT<A:INT,B:DATE>", "STRUCT<B:DATE,A:INT>", [("", "STRUCT<A:INT,B:DATE>", "STRUCT<B:DATE,A:INT>")]),
        ("STRUCT<A:INT,B:DATE>", "STRUCT<B:DATE,C:INT>", [("A", "INT", None), ("C", None, "INT")]),
        ("STRUCT<A:INT,B:DATE>", "STRUCT<B:INT,A:INT>", [("B", "DATE", "INT")]),
        ("MAP<STRING,MAP<INT,DATE>>", "MAP<INT,MAP<INT,INT>>", [("KEY", "STRING", "INT"), ("VALUE.VALUE", "DATE", "INT")]),
        ("ARRAY<DECIMAL(10,2)>", "ARRAY<DECIMAL(12,2)>", [("ELEMENT", "DECIMAL(10,2)", "DECIMAL(12,2)")]),
        ("STRUCT<>", "STRUCT<A:INT>", [("A", None, "INT")]),
        ("ARRAY<INT>", "MAP<INT,INT>", [("", "ARRAY<INT>", "MAP<INT,INT>")]),
        # Not whole types, or fields of one name: compared as texts.
        ("STRUCT<A:INT,A:DATE>", "STRUCT<A:INT>", [("", "STRUCT<A:INT,A:DATE>", "STRUCT<A:INT>")]),
        ("STRUCT<A:INT", "STRUCT<A:DATE>", [("", "STRUCT<A:INT", "STRUCT<A:DATE>")]),
        ("MAP<INT>", "MAP<INT,INT>", [("", "MAP<INT>", "MAP<INT,INT>")]),
        ("ARRAY<INT)>", "ARRAY<INT>", [("", "ARRAY<INT)>", "ARRAY<INT>")]),
        ("STRUCT<A>", "STRUCT<A:INT>", [("", "STRUCT<A>", "STRUCT<A:INT>")]),
    ],
)
def test_innermost_differences(left, right, expected):
    assert list(differences(left, right)) == expected
    assert sorted((p, b, a) for p, a, b in differences(right, left)) == expected


def test_deeply_nested_types():
    left, right = ("ARRAY<" * 2000 + name + ">" * 2000 for name in ("INT", "DATE"))
    assert list(differences(left, right)) == [(".".join(["ELEMENT"] * 2000), "INT", "DATE")]


def inputs(spark, items, catalog):
    return cmp.Inputs.from_tables(one_page(spark, items), catalog_df(spark, catalog), "db")


def test_nested_columns_of_both_sides(spark):
    items = [item(1, "t", "s", "struct<a:int, b:int>"), item(1, "T ", "S", "STRUCT<A:INT,B:INT>"), item(1, "t", "flat", "INT"), item(1, "t", "none", None), item(1, "t", "list", "string")]
    catalog = [("db", "t", 0, "s", "struct<a:int,b:date>"), ("db", "t", 1, "flat", "date"), ("db", "t", 2, "none", "array<int>"), ("db", "t", 3, "list", "array<int>")]
    found = td.nested_type_drift(inputs(spark, items, catalog))
    assert sorted(map(tuple, found.collect())) == [("T", "LIST", "", "STRING", "ARRAY<INT>"), ("T", "S", "B", "INT", "DATE")]
    assert td.nested_type_drift(inputs(spark, [], [])).count() == 0


def plan(tables):
    """The greedy plan over sets of differing families."""
    left, rows = [set(t) for t in tables if t], []
    while True:
        counts = Counter(next(iter(t)) for t in left if len(t) == 1)
        if not counts:
            return rows
        best = min(counts, key=lambda pair: (-counts[pair], pair))
        left = [t - {best} for t in left if t != {best}]
        rows.append((len(rows) + 1, *best, counts[best], len(left)))


def test_rules_that_end_most_drift_come_first(spark):
    types = {
        "a": [("DECIMAL(10,2)", "decimal(12,2)")], "b": [("DECIMAL", "decimal(12,2)"), ("INT", "int")], "c": [("INT", "bigint"), ("NUMBER", "decimal(1,0)")],
        "d": [("INT", "bigint")], "e": [("DATE", "timestamp")], "f": [("INT", "int")],
        "g": [("BLOB", "binary"), ("XML", "string")],  # no single rule ends it
        "empty": [(None, "int")],
    }
    items = [item(1, t, f"c{i}", r) for t, pairs in types.items() for i, (r, _) in enumerate(pairs)]
    catalog = [("db", t, i, f"C{i}", c) for t, pairs in types.items() for i, (_, c) in enumerate(pairs)]
    # Other drift than that of types: a column listed twice, one without a name, one the registry lacks.
    for t in ("twice", "nameless", "more"):
        items += [item(1, t, "x", "DATE")] * (1 + (t == "twice"))
        catalog += [("db", t, 0, "x", "timestamp")] + ([("db", t, 1, None, "int")] if t == "nameless" else [("db", t, 1, "y", "int")] if t == "more" else [])
    expected = [(1, "DECIMAL", "DECIMAL", 2, 4), (2, "INT", "BIGINT", 2, 2), (3, "DATE", "TIMESTAMP", 1, 1)]
    assert [tuple(r) for r in td.type_rule_plan(inputs(spark, items, catalog)).collect()] == expected
    assert td.type_rule_plan(inputs(spark, [], [])).count() == 0


def test_plan_of_a_stored_registry(spark):
    given = q._inputs(spark, data_dir("sf0.001"))
    tables = defaultdict(lambda: (defaultdict(list), defaultdict(list)))
    for side, rows in enumerate((given.items, given.catalog.where("ordinal is not null"))):
        for r in rows.select("table_key", "column_key", "type_key").collect():
            tables[r.table_key][side][r.column_key].append(r.type_key)
    family = lambda t: t.split("(")[0].split("<")[0]
    sets = []
    for left, right in tables.values():
        if left.keys() == right.keys() and None not in left and all(len(x[c]) == 1 for x in (left, right) for c in left):
            differ = [(left[c][0], right[c][0]) for c in left if left[c] != right[c]]
            if all(a and b for a, b in differ):
                sets.append({(family(a), family(b)) for a, b in differ})
    assert [tuple(r) for r in q.type_rule_plan(spark, data_dir("sf0.001")).collect()] == plan(sets) != []
