"""Physical plans: no Python evaluation in the comparison, pruned scans."""

from __future__ import annotations

from schemadrift.plans import queries as q
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_comparison_runs_without_python_workers(spark):
    text = plan_text(q.table_status(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_catalog_scan_reads_only_needed_columns(spark):
    text = plan_text(q.table_status(spark, data_dir("sf0.001")))
    assert "comment" not in text
    assert "listed_at" not in text


def test_decode_parses_each_body_once(spark):
    from schemadrift.sources.registry import registry_decode

    pages = spark.read.parquet(data_dir("sf0.001") + "/registry_pages.parquet")
    optimized = registry_decode(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("parseJson") == 1
