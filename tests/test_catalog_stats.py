"""Approximate catalog statistics stay within their stated error."""

from __future__ import annotations

import duckdb

from schemadrift.plans import queries as q
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def test_distinct_columns_within_five_percent(spark):
    got = {r.db_name: r.approx_distinct_columns for r in q.approx_distinct_columns_by_database(spark, FOLDER).collect()}
    exact = {
        r.db_name: r.n
        for r in spark.sql(
            f"SELECT db_name, count(DISTINCT upper(btrim(column_name, ' '))) AS n FROM parquet.`{FOLDER}/catalog_columns.parquet` GROUP BY db_name"
        ).collect()
    }
    assert set(got) == set(exact)
    for db, n in exact.items():
        assert abs(got[db] - n) <= 0.05 * max(n, 1) + 1e-9


def test_width_quantiles_are_widths_near_the_exact_rank(spark):
    widths = duckdb.sql(
        f"""SELECT db_name, table_name, count(ordinal) AS w
            FROM (SELECT DISTINCT db_name, table_name, ordinal FROM read_parquet('{FOLDER}/catalog_columns.parquet'))
            GROUP BY ALL"""
    ).fetchall()
    by_db = {}
    for db, _, w in widths:
        by_db.setdefault(db, []).append(w)
    for r in q.approx_table_width_quantiles(spark, FOLDER).collect():
        ws = sorted(by_db[r.db_name])
        n = len(ws)
        assert r.n_tables == n
        for quantile, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, w in enumerate(ws, start=1) if w == value]
            assert ranks, value
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1
