"""Decoding and validation of registry pages, including malformed input.

All page bodies here are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from schemadrift.sources import registry
from schemadrift.sources.registry import page_items, registry_decode, registry_validate
from tests.helpers import item, pages_df

GOOD = item(1, "t", "c", "CLOB")


def _pages(spark):
    return pages_df(
        spark,
        [
            (0, None, {"items": [GOOD, item(None, " T ", "d", None, placeholder_1="x", comment="ignored")],
                       "nextPageToken": "p1"}),
            (0, None, {"items": [GOOD, item(None, " T ", "d", None, placeholder_1="x", comment="ignored")],
                       "nextPageToken": "p1"}),
            (1, "p1", {"items": [], "nextPageToken": "p2"}),
            (2, "p2", {"nextPageToken": "p3"}),
            (3, "p3", {"items": None, "nextPageToken": "p4"}),
            (4, "p4", '{"items": [{"table_id": 1, "table_na'),
            (5, "p5", {"items": "not a list"}),
            (6, "p6", "[1, 2]"),
            (
                7,
                "p7",
                {
                    "items": [
                        item(2, "u", "a", "INT", placeholder_5=3, placeholder_4=True, placeholder_3=None),
                        {"table_id": 2, "table_name": "u", "column_name": "b"},
                        item(2, None, "c", "INT"),
                        item(2, "u", None, "INT"),
                        item(2, "u", 7, "INT"),
                        item("2", "u", "d", "INT"),
                        item(2.5, "u", "e", "INT"),
                        item(True, "u", "f", "INT"),
                        item(1e3, "u", "g", "INT"),
                        item(2, "u", "h", 12),
                        "just text",
                        None,
                        item(-4, "u", "i", "INT"),
                    ],
                    "nextPageToken": None,
                },
            ),
        ],
    )


def test_decode_keeps_valid_items_with_raw_values(spark):
    rows = sorted(tuple(r) for r in registry_decode(_pages(spark)).collect())
    assert rows == [
        (0, 0, 1, "t", "c", "CLOB", None, None, None, None, None),
        (0, 1, None, " T ", "d", None, "x", None, None, None, None),
        (7, 0, 2, "u", "a", "INT", None, None, None, "true", "3"),
        (7, 12, -4, "u", "i", "INT", None, None, None, None, None),
    ]


def test_placeholders_keep_their_json_text(spark):
    written = {"placeholder_1": '{"b": 1, "a": ["x  y", 2.50]}', "placeholder_2": "1.50", "placeholder_3": "1e3", "placeholder_4": "[ ]", "placeholder_5": '"1.50  x"'}
    body = '{"items": [7, {"table_id": 1, "table_name": "t", "column_name": "c", "column_type": null, %s}, {"table_id": 1, "table_name": "t", "column_name": "d", "column_type": null, "placeholder_1": 12345678901234567890123, "placeholder_2": null, "placeholder_3": false}]}'
    pages = spark.createDataFrame([(0, body % ", ".join(f'"{k}": {v}' for k, v in written.items()))], "page_no bigint, body string")
    assert sorted(tuple(r)[6:] for r in registry_decode(pages).collect()) == [
        ("12345678901234567890123", None, "false", None, None),
        ('{"b":1,"a":["x  y",2.50]}', "1.50", "1e3", "[]", "1.50  x"),
    ]


def test_validate_lists_every_rejected_page_and_item(spark):
    rows = sorted(registry_validate(_pages(spark)).collect(), key=lambda r: (r.page_no, r.item_pos if r.item_pos is not None else -1))
    assert [(r.page_no, r.item_pos, r.problem) for r in rows] == [
        (3, None, "ITEMS_NOT_ARRAY"),
        (4, None, "PAGE_NOT_JSON"),
        (5, None, "ITEMS_NOT_ARRAY"),
        (6, None, "PAGE_NOT_JSON"),
        (7, 1, "MISSING_KEY"),
        (7, 2, "NULL_NAME"),
        (7, 3, "NULL_NAME"),
        (7, 4, "NULL_NAME"),
        (7, 5, "BAD_TABLE_ID"),
        (7, 6, "BAD_TABLE_ID"),
        (7, 7, "BAD_TABLE_ID"),
        (7, 8, "BAD_TABLE_ID"),
        (7, 9, "BAD_COLUMN_TYPE"),
        (7, 10, "NOT_OBJECT"),
        (7, 11, "NOT_OBJECT"),
    ]


def test_decode_is_independent_of_partitioning(spark):
    pages = _pages(spark)
    a = sorted(tuple(r) for r in registry_decode(pages.repartition(5)).collect())
    b = sorted(tuple(r) for r in registry_decode(pages.coalesce(1)).collect())
    assert a == b


def test_bodies_are_one_whole_object_in_any_session(spark):
    good = '{"items": [{"table_id": 1, "table_name": "t", "column_name": "a", "column_type": "INT"}]}'
    twice = good[:-1] + ', "note": 1, "note": 2}'
    bodies = [good, f" {good}\n", twice, f"{good} trailing", good + good, f"{good}, {good}", f"[{good}]", ""]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_no bigint, body string")
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    try:
        assert sorted(r.page_no for r in registry_decode(pages).collect()) == [0, 1, 2]
        problems = {r.page_no: r.problem for r in registry_validate(pages).collect()}
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)
    assert problems == dict.fromkeys(range(3, 8), "PAGE_NOT_JSON")


def test_items_leave_the_page_as_plain_values(spark):
    # Made-up items: one is no object, and minus zero is a number here and a text there.
    body = '{"items":[5,{"table_id":1,"table_name":"t","column_name":"c","column_type":null,"placeholder_1":-0,"placeholder_2":"-0","placeholder_3":true}]}'
    items = registry_decode(pages_df(spark, [(0, None, body)]))
    assert [tuple(r) for r in items.collect()] == [(0, 1, 1, "t", "c", None, "0", "-0", "true", None, None)]
    exploded = page_items(pages_df(spark, [(0, None, body)]))
    assert "variant" not in [kind for _, kind in exploded.dtypes] and "struct" not in str(exploded.dtypes)


def test_pages_of_regular_form_are_read_without_a_variant(spark, monkeypatch):
    """Each body is decoded as the other way of reading would; only those of regular form are spared it."""
    whole = json.dumps({"items": [GOOD, item(None, " \u00e9\\\" ", "d", None, placeholder_1='{"table_id":', placeholder_2=7)], "nextPageToken": None})
    one = '{"items":[{%s}]}'
    keys = '"table_id":1,"table_name":"t","column_name":"c","column_type":"INT"'
    regular = [
        whole,
        " " + whole.replace(", ", " ,\n").replace("{", "{ ") + "\n",
        '{"nextPageToken":"p","items":[]}',
        one % '"column_type":null,"note":true,"column_name":"c","table_name":"t","table_id":-3',
        one % (keys + ',"column_type":null,"placeholder_1":"a","placeholder_1":null'),
    ]
    other = [
        one % keys.replace('"table_id":1,', ""),
        one % keys.replace('"table_id":1,', '"placeholder_1":"table_id",'),
        one % keys.replace(',"column_type":"INT"', ""),
        one % keys.replace(":1,", ':"1",'),
        one % keys.replace(":1,", ":01,"),
        one % keys.replace(":1,", ":1.0,"),
        one % keys.replace('"c"', "null"),
        one % (keys + ',"problem":"p"'),
        one % (keys + ',"placeholder_1":[1]'),
        one % (keys + ',"placeholder_1":-0'),
        one % (keys + ',"placeholder_1":"\t"'),
        one % keys + "]",
        (one % keys)[:-1],
        '{"items":[null]}',
        "{}",
    ]
    pages = pages_df(spark, [(i, None, body) for i, body in enumerate(regular + other)])
    told = {r.page_no for r in pages.where(registry._is_regular()).collect()}
    assert told == set(range(len(regular)))
    read = lambda: [sorted(map(str, f(pages).collect())) for f in (registry_decode, registry_validate)]
    found = read()
    monkeypatch.setattr(registry, "_is_regular", lambda: F.lit(False))
    assert read() == found


def test_a_long_regular_page_is_read_whole(spark):
    many = [item(i, "wide", f"c{i}", "INT", placeholder_1="x" * 40) for i in range(30_000)]
    pages = pages_df(spark, [(0, None, {"items": many})])
    assert pages.where(registry._is_regular()).count() == 1
    assert registry_decode(pages).agg(F.count("*"), F.sum("table_id")).first()[:] == (30_000, sum(range(30_000)))
