"""Every query with reference SQL returns the same rows as DuckDB on it."""

from __future__ import annotations

import os

import duckdb
import pytest

from schemadrift.plans import queries as q
from schemadrift.plans.reference_sql import reference_sql
from tests.conftest import DATA_ROOT, data_dir
from tests.rowcompare import duckdb_rows, spark_rows

QUERY_FUNCTIONS = {
    "table_key": q.table_key_query,
    "column_key": q.column_key_query,
    "type_key": q.type_key_query,
}
# The odd folder (nulls, repeated rows and keys) is used when present.
FOLDERS = ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(DATA_ROOT, "odd")) else [])
TABLES = ("registry_pages", "catalog_columns", "table_requests", "deliveries")


def _function(name):
    return QUERY_FUNCTIONS.get(name) or getattr(q, name)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    expected = duckdb_rows(con, reference_sql()[name])
    got = spark_rows(_function(name)(spark, path))
    assert len(got) == len(expected)
    assert got == expected
