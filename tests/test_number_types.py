"""Which number types hold all values of others, against values tried one by one."""

from __future__ import annotations

from fractions import Fraction
from struct import pack, unpack

import pytest

from schemadrift.functions.number_types import fits
from schemadrift.operators import compare as cmp
from schemadrift.operators import type_drift as td
from tests.helpers import catalog_df, item, one_page

WHOLE = {"TINYINT": 8, "SMALLINT": 16, "INT": 32, "BIGINT": 64}


def edges(kind, p, s):
    """Values at the edges of a type: if these fit, all do."""
    if kind in WHOLE:
        return {Fraction(x) for x in (-(2 ** (WHOLE[kind] - 1)), 2 ** (WHOLE[kind] - 1) - 1, 1, -1)}
    unit = Fraction(10) ** -s
    return {k * unit for k in (1, -1, 10**p - 1, 3)}


def holds(kind, p, s, x):
    if kind in WHOLE:
        return x.denominator == 1 and -(2 ** (WHOLE[kind] - 1)) <= x < 2 ** (WHOLE[kind] - 1)
    if kind in ("FLOAT", "DOUBLE"):
        form = "f" if kind == "FLOAT" else "d"
        return Fraction(unpack(form, pack(form, float(x)))[0]) == x
    return (x * Fraction(10) ** s).denominator == 1 and abs(x) < Fraction(10) ** (p - s)


def name(kind, p, s):
    return kind if p is None else f"{kind}({p},{s})" if s else f"{kind}({p})"


EXACT = [*((kind, None, None) for kind in WHOLE), *(("DECIMAL", p, s) for p in (1, 2, 3, 5, 7, 8, 10, 16, 19, 20) for s in (-2, -1, 0, 1, 2, 7))]


def test_every_pair_of_exact_types_and_floats():
    for left in EXACT:
        for right in [*EXACT, ("FLOAT", None, None), ("DOUBLE", None, None)]:
            expected = all(holds(*right, x) for x in edges(*left))
            assert fits(name(*left), name(*right)) == expected, (left, right)


@pytest.mark.parametrize(
    "left, right, expected",
    [
        ("NUMBER(10,2)", "DECIMAL(12,2)", True), ("NUMBER(10,2)", "DECIMAL(10,4)", False), ("INT", "BIGINT", True), ("INT", "FLOAT", False),
        ("NUMBER", "DECIMAL(38,10)", False), ("NUMBER", "NUMBER", True), ("NUMBER", "STRING", True), ("DOUBLE", "NUMBER", True), ("FLOAT", "DOUBLE", True),
        ("DOUBLE", "FLOAT", False), ("FLOAT", "DECIMAL(38,18)", False), ("FLOAT", "BIGINT", False), ("INT", "DATE", False), ("INT", "DECIMAL", False),
    ],
)
def test_other_types(left, right, expected):
    assert fits(left, right) is expected


def test_columns_whose_types_differ(spark):
    items = [item(1, "t", "a", "number(10, 2)"), item(1, "t", "A", "INTEGER"), item(1, "t", "b", "integer"), item(1, "t", "c", "DATE"), item(1, "t", "d", "INT"), item(1, "t", "e", "INT")]
    catalog = [("db", "t", 0, "a", "bigint"), ("db", "t", 1, "b", "int"), ("db", "t", 2, "c", "int"), ("db", "t", 3, "d", None), ("db", "t", 4, "e", "string")]
    found = td.number_type_fit(cmp.Inputs.from_tables(one_page(spark, items), catalog_df(spark, catalog), "db"))
    assert sorted(map(tuple, found.collect())) == [("T", "A", "INTEGER", "BIGINT", True), ("T", "A", "NUMBER(10,2)", "BIGINT", False), ("T", "E", "INT", "STRING", True)]
