"""Builders of small registry and catalog tables for tests."""

from __future__ import annotations

import json

PAGE_DDL = "page_no bigint, request_token string, body string"
CATALOG_DDL = "db_name string, table_name string, ordinal int, column_name string, column_type string"


def item(table_id, table_name, column_name, column_type, **placeholders):
    out = {"table_id": table_id, "table_name": table_name, "column_name": column_name, "column_type": column_type}
    out.update(placeholders)
    return out


def pages_df(spark, pages):
    """pages: list of (page_no, request_token, body) where body may be a dict or raw text."""
    rows = [(p, tok, b if isinstance(b, str) else json.dumps(b)) for p, tok, b in pages]
    return spark.createDataFrame(rows, PAGE_DDL)


def one_page(spark, items, page_no=0):
    return pages_df(spark, [(page_no, None, {"items": items, "nextPageToken": None})])


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, CATALOG_DDL)
