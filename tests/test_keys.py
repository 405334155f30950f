"""Normalization of names, types and qualified names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from schemadrift.functions.keys import TYPE_RULES, DECIMAL_ANY_PRECISION, name_key, type_key, type_rule
from schemadrift.operators.inventory import qualified_key_of, split_qualified

NAMES = [
    (" orders ", "ORDERS"),
    ("\tOrder Id\n", "ORDER ID"),
    ("", ""),
    ("straße", "STRASSE"),
    ("　Cust_Id ", "CUST_ID"),
    ("col​", "COL​"),
    ("   x   \x85\x1c", "X"),
]

TYPES = [
    (None, ""),
    ("  ", ""),
    (" varchar2 (100 char) ", "STRING"),
    ("VARCHAR(5)", "STRING"),
    ("character varying(9)", "STRING"),
    ("CLOB", "STRING"),
    ("string", "STRING"),
    ("NVARCHAR2(10)", "NVARCHAR2(10)"),
    ("NUMBER(10, 2)", "DECIMAL"),
    ("decimal(10, 2)", "DECIMAL(10,2)"),
    ("NUMERIC(5)", "NUMERIC(5)"),
    ("Integer", "INT"),
    ("INTEGER[]", "INT"),
    ("bigint", "BIGINT"),
    ("interval day to second", "INTERVALDAYTOSECOND"),
    ("TIMESTAMP(6)", "TIMESTAMP(6)"),
    ("array<varchar(5)>", "ARRAY<VARCHAR(5)>"),
    ("double\tprecision", "DOUBLE\tPRECISION"),
]


def test_name_key(spark):
    df = spark.createDataFrame(NAMES, "name string, expected string")
    rows = df.select(name_key("name").alias("got"), "expected").collect()
    assert [r.got for r in rows] == [r.expected for r in rows]


def test_name_key_is_idempotent(spark):
    df = spark.createDataFrame(NAMES, "name string, expected string")
    rows = df.select(name_key(name_key("name")).alias("a"), name_key("name").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_type_key(spark):
    df = spark.createDataFrame(TYPES, "t string, expected string")
    rows = df.select("t", type_key("t").alias("got"), "expected").collect()
    assert {r.t: r.got for r in rows} == {r.t: r.expected for r in rows}


def test_type_rule_names_the_matching_prefix(spark):
    df = spark.createDataFrame([("varchar2(4)",), ("NUMBER",), ("date",), (None,)], "t string")
    got = [r.r for r in df.select(type_rule("t").alias("r")).collect()]
    assert got == ["VARCHAR2", "NUMBER", None, None]


def test_extra_decimal_rule(spark):
    df = spark.createDataFrame([("NUMBER(10,2)",), ("decimal(12,4)",), ("int",)], "t string")
    got = [r.k for r in df.select(type_key("t", TYPE_RULES + DECIMAL_ANY_PRECISION).alias("k")).collect()]
    assert got == ["DECIMAL", "DECIMAL", "INT"]


@pytest.mark.parametrize(
    "text,key",
    [
        ("schema1.table1", "SCHEMA1.TABLE1"),
        ("schema1.table2", "SCHEMA1.TABLE2"),
        ("schema2.table3", "SCHEMA2.TABLE3"),
        (" Schema2 . table1 ", "SCHEMA2.TABLE1"),
        ("table1", None),
        ("a.b.c", None),
        ("a. ", None),
        (".b", None),
        ("", None),
        (None, None),
        ("edw_core table", None),
    ],
)
def test_qualified_names(spark, text, key):
    df = spark.createDataFrame([(text,)], "q string")
    db, table, valid = split_qualified(F.col("q"))
    row = df.select(F.when(valid, qualified_key_of(db, table)).alias("k"), valid.alias("v")).first()
    assert row.k == key
    assert row.v == (key is not None)
