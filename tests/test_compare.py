"""The registry/catalog comparison: golden cases, variants and laws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schemadrift.functions.keys import DECIMAL_ANY_PRECISION, TYPE_RULES
from schemadrift.operators import compare as cmp
from tests.conftest import data_dir
from tests.helpers import catalog_df, item, one_page

REGISTRY = [
    (1, "same", "id", "INTEGER", "a"),
    (2, "Changed", "id", "INTEGER", None),
    (1, " SAME ", "name", "VARCHAR2(20)", "b"),
    (9, "changed", "old", "CLOB", "c"),
    (3, "gone", "x", "DATE", "d"),
    (8, "Gone", "y", None, "e"),
    (4, "money", "amt", "NUMBER(10,2)", "f"),
    (5, "twice", "k", "INTEGER", "g"),
    (5, "twice", "K", "INTEGER", "h"),
    (6, "hollow", "z", "CHAR(1)", "i"),
]
CATALOG = [
    ("db", "same", 0, "NAME", "string"),
    ("db", "same", 1, "id", "int"),
    ("db", "changed", 0, "New", "string"),
    ("db", "changed", 1, "id", "bigint"),
    ("db", "money", 0, "amt", "decimal(10,2)"),
    ("db", "twice", 0, "k", "int"),
    ("db", "hollow", None, None, None),
    ("db", "extra", 0, "q", "int"),
    ("other", "gone", 0, "x", "date"),
]


def golden_inputs(spark, type_rules=TYPE_RULES, db="DB"):
    pages = one_page(spark, [item(i, t, c, ty, placeholder_1=p) for i, t, c, ty, p in REGISTRY])
    return cmp.Inputs.from_tables(pages, catalog_df(spark, CATALOG), db, type_rules)


def snapshot_tuples(df):
    rows = sorted(df.collect(), key=lambda r: r.snapshot_no)
    return [
        (r.snapshot_no, r.table_id, r.table_name, r.reason, [(c.table_id, c.table_name, c.column_name, c.column_type, c.placeholder_1) for c in r.columns])
        for r in rows
    ]


def test_golden_snapshots(spark):
    got = snapshot_tuples(golden_inputs(spark).snapshots())
    assert got == [
        (0, 2, "CHANGED", "SCHEMA_DIFFERENCE", [(2, "CHANGED", "New", "string", None), (2, "CHANGED", "id", "bigint", None)]),
        (1, 3, "GONE", "TABLE_MISSING_IN_HIVE", [(3, "gone", "x", "DATE", "d"), (8, "Gone", "y", None, "e")]),
        (2, 4, "MONEY", "SCHEMA_DIFFERENCE", [(4, "MONEY", "amt", "decimal(10,2)", "f")]),
        (3, 5, "TWICE", "SCHEMA_DIFFERENCE", [(5, "TWICE", "k", "int", "g")]),
        (4, 6, "HOLLOW", "SCHEMA_DIFFERENCE", []),
    ]


def test_golden_status(spark):
    rows = {r.table_key: (r.status, r.n_registry_columns, r.n_catalog_columns) for r in cmp.table_status(golden_inputs(spark)).collect()}
    assert rows == {
        "SAME": ("MATCH", 2, 2),
        "CHANGED": ("DRIFT", 2, 2),
        "GONE": ("MISSING", 2, None),
        "MONEY": ("DRIFT", 1, 1),
        "TWICE": ("DRIFT", 2, 1),
        "HOLLOW": ("DRIFT", 1, 0),
    }


def test_decimal_rule_removes_number_drift(spark):
    got = snapshot_tuples(golden_inputs(spark, TYPE_RULES + DECIMAL_ANY_PRECISION).snapshots())
    assert [r[2] for r in got] == ["CHANGED", "GONE", "TWICE", "HOLLOW"]
    assert [r[0] for r in got] == [0, 1, 2, 3]


def test_ordered_comparison_sees_reordered_columns(spark):
    pages = one_page(spark, [item(1, "t", "a", "INT"), item(1, "t", "b", "INT")])
    catalog = catalog_df(spark, [("db", "t", 0, "b", "int"), ("db", "t", 1, "a", "int")])
    inputs = cmp.Inputs.from_tables(pages, catalog, "db")
    assert inputs.snapshots().count() == 0
    ordered = snapshot_tuples(inputs.snapshots(ordered=True))
    assert ordered == [(0, 1, "T", "SCHEMA_DIFFERENCE", [(1, "T", "b", "int", None), (1, "T", "a", "int", None)])]


def test_by_database_compares_every_database(spark):
    pages = one_page(spark, [item(i, t, c, ty, placeholder_1=p) for i, t, c, ty, p in REGISTRY])
    out = cmp.reconcile_by_database(pages, catalog_df(spark, CATALOG))
    by_db = {}
    for r in out.collect():
        by_db.setdefault(r.db_name, []).append((r.snapshot_no, r.table_name, r.reason))
    assert sorted(by_db["db"]) == [(0, "CHANGED", "SCHEMA_DIFFERENCE"), (1, "GONE", "TABLE_MISSING_IN_HIVE"), (2, "MONEY", "SCHEMA_DIFFERENCE"), (3, "TWICE", "SCHEMA_DIFFERENCE"), (4, "HOLLOW", "SCHEMA_DIFFERENCE")]
    other = sorted(by_db["other"])
    assert [t for _, t, _ in other] == ["SAME", "CHANGED", "GONE", "MONEY", "TWICE", "HOLLOW"]
    assert dict((t, r) for _, t, r in other)["GONE"] == "SCHEMA_DIFFERENCE"


def test_strict_lists_absent_tables_with_first_spelling(spark):
    rows = [tuple(r) for r in cmp.strict_missing(golden_inputs(spark)).collect()]
    assert rows == [("GONE", "gone")]


def test_result_does_not_depend_on_partitioning(spark):
    a = golden_inputs(spark)
    b = cmp.Inputs(a.items.repartition(7), a.catalog.repartition(3))
    assert snapshot_tuples(a.snapshots()) == snapshot_tuples(b.snapshots())


# ---- laws ------------------------------------------------------------------

COLS = st.lists(
    st.tuples(st.sampled_from(["id", "amt", "name", "ts", "flag", "qty"]), st.sampled_from(["INTEGER", "CLOB", "DATE", "BIGINT"])),
    min_size=1,
    max_size=5,
    unique_by=lambda x: x[0],
)
CATALOG_TYPE = {"INTEGER": "int", "CLOB": "string", "DATE": "date", "BIGINT": "bigint"}
CHANGES = ["reorder", "case", "pad", "add", "drop", "repeat"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables=st.lists(st.tuples(COLS, st.sampled_from(CHANGES)), min_size=1, max_size=6))
def test_order_case_padding_never_drift_while_add_drop_repeat_always_do(spark, tables):
    items, catalog, expected = [], [], {}
    for n, (cols, change) in enumerate(tables):
        name = f"t{n}"
        reg_name = {"case": name.upper(), "pad": f"  {name}\t"}.get(change, name)
        for c, t in cols:
            reg_col = {"case": c.upper(), "pad": f" {c} "}.get(change, c)
            items.append(item(n, reg_name, reg_col, t))
        cat_cols = [(c, CATALOG_TYPE[t]) for c, t in cols]
        if change == "reorder":
            cat_cols = list(reversed(cat_cols))
        elif change == "add":
            cat_cols = cat_cols + [("extra_col", "int")]
        elif change == "drop":
            cat_cols = cat_cols[1:]
        elif change == "repeat":
            items.append(item(n, reg_name, cols[0][0], cols[0][1]))
        if change == "drop" and not cat_cols:
            catalog.append(("db", name, None, None, None))
        for i, (c, t) in enumerate(cat_cols):
            catalog.append(("db", name, i, c, t))
        expected[name.upper()] = "MATCH" if change in ("reorder", "case", "pad") else "DRIFT"
    inputs = cmp.Inputs.from_tables(one_page(spark, items), catalog_df(spark, catalog), "db")
    got = {r.table_key: r.status for r in cmp.table_status(inputs).collect()}
    assert got == expected


def test_snapshot_columns_flatten_with_positions(spark):
    flat = cmp.snapshot_columns(golden_inputs(spark).snapshots()).where(F.col("snapshot_no") <= 1)
    rows = sorted((r.snapshot_no, r.position, r.column_name) for r in flat.collect())
    assert rows == [(0, 0, "New"), (0, 1, "id"), (1, 0, "x"), (1, 1, "y")]
    hollow = cmp.snapshot_columns(golden_inputs(spark).snapshots()).where(F.col("snapshot_no") == 4).collect()
    assert len(hollow) == 1 and hollow[0].position is None and hollow[0].table_name is None


def _flat_rows(df):
    return sorted(tuple(r) for r in df.select(*FLAT_COLUMNS).collect())


FLAT_COLUMNS = ["snapshot_no", "reason", "position", *[f.name for f in cmp.SNAPSHOT_COLUMN.fields]]


def test_long_form_columns_equal_flattened_arrays(spark):
    inputs = golden_inputs(spark)
    assert _flat_rows(inputs.snapshot_columns()) == _flat_rows(cmp.snapshot_columns(inputs.snapshots()))


def test_long_form_columns_equal_flattened_arrays_on_odd_tables(spark):
    from schemadrift.plans import tables

    d = data_dir("odd")
    inputs = cmp.Inputs.from_tables(tables.pages(spark, d), tables.catalog(spark, d), "edw_core")
    long_form = _flat_rows(inputs.snapshot_columns())
    assert long_form and long_form == _flat_rows(cmp.snapshot_columns(inputs.snapshots()))


def test_golden_column_changes(spark):
    rows = sorted(tuple(r) for r in cmp.drift_column_changes(golden_inputs(spark)).collect())
    assert rows == [
        ("CHANGED", "ID", "TYPE_CHANGED", ["INT"], ["BIGINT"], 1, 1),
        ("CHANGED", "NEW", "EXTRA_IN_CATALOG", [], ["STRING"], 0, 1),
        ("CHANGED", "OLD", "MISSING_IN_CATALOG", ["STRING"], [], 1, 0),
        ("HOLLOW", "Z", "MISSING_IN_CATALOG", ["STRING"], [], 1, 0),
        ("MONEY", "AMT", "TYPE_CHANGED", ["DECIMAL"], ["DECIMAL(10,2)"], 1, 1),
        ("TWICE", "K", "COUNT_CHANGED", ["INT"], ["INT"], 2, 1),
    ]


def test_pages_are_decoded_once_for_all_steps_of_a_comparison(spark):
    inputs = cmp.Inputs.from_tables(one_page(spark, [item(1, "t", "c", "int")]), catalog_df(spark, CATALOG), "db")
    plan = inputs.status()._jdf.queryExecution().optimizedPlan().toString()
    assert "table_key" in plan and "parse" not in plan.lower()
