"""Hand-written expected rows for the per-table views of registry and catalog."""

from __future__ import annotations

import pytest

from schemadrift.functions.keys import TYPE_RULES
from schemadrift.operators import catalog_stats as cs
from schemadrift.operators import compare as cmp
from schemadrift.operators import registry_tables as rt
from schemadrift.plans import queries as q
from schemadrift.sources import catalog as cat
from schemadrift.sources.registry import registry_decode
from tests.conftest import data_dir
from tests.helpers import catalog_df, item, pages_df


def keyed(spark):
    first = [item(1, "b", "z", "VARCHAR2(9)", placeholder_1="p"), item(1, "a", "y", "INT", placeholder_2="q")]
    later = [item(2, " B ", "a", None, placeholder_1="p"), item(1, "b", "Z", "CLOB", placeholder_1="p", placeholder_3="r")]
    return rt.with_keys(registry_decode(pages_df(spark, [(2, None, {"items": later}), (1, None, {"items": first})])), TYPE_RULES)


def test_registry_by_table(spark):
    rows = {r.table_key: r for r in rt.by_table(keyed(spark)).collect()}
    assert {k: (r.first_page_no, r.first_item_pos, r.n_items) for k, r in rows.items()} == {"B": (1, 0, 3), "A": (1, 1, 1)}
    assert [(i.table_id, i.table_name, i.column_name, i.column_type) for i in rows["B"]["items"]] == [
        (1, "b", "z", "VARCHAR2(9)"), (2, " B ", "a", None), (1, "b", "Z", "CLOB"),
    ]


def test_registry_signature(spark):
    rows = {r.table_key: [tuple(p) for p in r.signature] for r in rt.signature(keyed(spark)).collect()}
    assert rows == {"B": [("A", ""), ("Z", "STRING"), ("Z", "STRING")], "A": [("Y", "INT")]}


def test_placeholder_conflicts(spark):
    assert [tuple(r) for r in rt.placeholder_conflicts(keyed(spark)).collect()] == [("B", 3, ["placeholder_3"])]


def test_catalog_signature(spark):
    rows = [("Core", "t", 1, "a", "int"), ("core", "t", 0, "b", "string"), ("core", "t", 0, "b", "string"), ("core", "e", None, None, None), ("x", "t", 2, "c", "int")]
    found = cs.signature(cat.database_rows(catalog_df(spark, rows), "CORE", TYPE_RULES)).collect()
    assert {r.table_key: [tuple(p) for p in r.signature] for r in found} == {"T": [("A", "INT"), ("B", "STRING")], "E": []}


def test_partition_columns(spark):
    rows = [("d", "t", 2, "p2", "int", True), ("d", "t", 0, "a", "int", False), ("d", "t", 1, "p1", "int", True), ("d", "t", 1, "p1", "int", True), ("d", "u", 0, "a", "int", False), ("d", "e", None, None, None, None)]
    table = spark.createDataFrame(rows, "db_name string, table_name string, ordinal int, column_name string, column_type string, is_partition boolean")
    assert [tuple(r) for r in cs.partition_columns(table).collect()] == [("d", "t", ["p1", "p2"], 3)]


def test_pairs_with_null_names_are_equal(spark):
    rows = [(db, "t", i, None, "int") for db in ("l", "r") for i in (0, 1)] + [("l", "u", 0, None, "int"), ("r", "u", 0, "a", "int")]
    found = cs.database_pair_drift(catalog_df(spark, rows), "l", "r").collect()
    assert sorted(tuple(r) for r in found) == [("T", 2, 2, True), ("U", 1, 1, False)]


@pytest.mark.parametrize("source", ["mixed case", "sf0.001"])
def test_every_database_is_compared_as_if_alone(spark, source):
    if source == "mixed case":
        pages = pages_df(spark, [(1, None, {"items": [item(1, "t", "a", "INT"), item(1, "t", "b", "INT"), item(2, "u", "a", "INT")]})])
        catalog = catalog_df(spark, [("Core", "t", 0, "a", "int"), ("core", "t", 1, "b", "int"), ("CORE", "t", 0, "a", "int"), ("core", "v", 0, "a", "int"), ("Other", "u", 0, "a", "int")])
    else:
        pages, catalog = (spark.read.parquet(f"{data_dir(source)}/{t}.parquet") for t in ("registry_pages", "catalog_columns"))
    together = cmp.reconcile_by_database(pages, catalog).collect()
    for db in {r.db_name.lower() for r in catalog.select("db_name").distinct().collect()}:
        alone = cmp.reconcile(pages, catalog, db).collect()
        assert sorted((tuple(r)[1:] for r in together if r.db_name == db), key=lambda r: r[0]) == sorted(map(tuple, alone), key=lambda r: r[0])


def test_table_template_and_worklist(spark):
    items = keyed(spark)
    assert sorted(map(tuple, rt.template(items).collect())) == [("A", 1, None, "q", None, None, None), ("B", 1, "p", None, None, None, None)]
    assert sorted(map(tuple, rt.worklist(items).collect())) == [("A", "a", 1, 1), ("B", "b", 1, 0)]
    # The first item decides, also where it has no id and a later one does.
    pages = pages_df(spark, [(5, None, {"items": [item(None, " c", "x", None), item(7, "C", "y", None, placeholder_1="late")]})] * 2)
    items = rt.with_keys(registry_decode(pages), TYPE_RULES)
    assert [tuple(r) for r in rt.template(items).collect()] == [("C", None, None, None, None, None, None)]
    assert [tuple(r) for r in rt.worklist(items).collect()] == [("C", " c", 5, 0)]
    assert rt.template(items.where("false")).count() == rt.worklist(items.where("false")).count() == 0


CATALOG = [
    ("Core", "T", 1, "b", None), ("core", "T", 0, "a", "int"), ("core", "T", 0, "a", "int"), ("core", "e", None, None, None),
    ("core", "other", 0, "x", "int"), ("stage", "t", 0, "x", "int"), ("core", "b", 2, None, "date"),
]


def test_columns_of_one_table(spark):
    catalog = catalog_df(spark, CATALOG)
    found = cat.table_columns(catalog, "CORE", " t　")
    assert sorted(map(tuple, found.collect())) == [(" t　", 0, "a", "int"), (" t　", 1, "b", None)]
    assert cat.table_columns(catalog, "core", "e").count() == cat.table_columns(catalog.where("false"), "core", "t").count() == 0


def test_catalog_tables_that_the_registry_names(spark):
    names = [item(1, " t", "a", None), item(1, "T", "a", None), item(1, "E", "a", None), item(1, "b", "a", None), item(1, "absent", "a", None)]
    registry = cs.registry_table_keys(rt.with_keys(registry_decode(pages_df(spark, [(1, None, {"items": names})])), TYPE_RULES))
    rows = cat.database_rows(catalog_df(spark, CATALOG), "core", TYPE_RULES)
    assert sorted({r.table_name for r in cs.in_scope(rows, registry).collect()}) == ["T", "b", "e"]
    found = sorted(((r.table_key, r.ordinal, r.column_name, r.column_type) for r in cs.database_columns(rows, registry).collect()), key=str)
    # A table without columns is one row.
    assert found == [("B", 2, None, "date"), ("E", None, None, None), ("T", 0, "a", "int"), ("T", 1, "b", None)]
    for empty in (cs.in_scope(rows, registry.where("false")), cs.database_columns(rows.where("false"), registry)):
        assert empty.count() == 0
