"""Inventory requests: parsing, grouping, lookup and rejects."""

from __future__ import annotations

from schemadrift.operators import inventory as inv
from tests.helpers import catalog_df


def requests(spark, names):
    return spark.createDataFrame(list(enumerate(names)), "request_id bigint, qualified_name string")


def test_repeats_collapse_to_one_upper_case_key(spark):
    req = requests(spark, ["s.t", "s.T", "S.t"])
    groups = {r.db_part: (r.n_requests, r.tables) for r in inv.tables_by_database(req).collect()}
    assert groups == {"s": (2, ["t", "T"]), "S": (1, ["t"])}
    keys = {r.qualified_key for r in inv.qualified_keys(req).collect()}
    assert keys == {"S.T"}


def test_inventory_rows_and_rejects(spark):
    catalog = catalog_df(
        spark,
        [
            ("core", "t", 0, "a", "int"),
            ("core", "t", 1, "b", "string"),
            ("core", "t", 1, "b", "string"),
            ("stage", "t", 0, "a", "bigint"),
            ("core", "empty", None, None, None),
        ],
    )
    req = requests(spark, [" Core . T ", "stage.t", "core.empty", "core.absent", "bad", None, "core.t"])
    rows = sorted((r.qualified_key, r.ordinal, r.column_name) for r in inv.inventory_rows(req, catalog).collect() if r.ordinal is not None)
    assert rows == [("CORE.T", 0, "a"), ("CORE.T", 1, "b"), ("STAGE.T", 0, "a")]
    empty = [r for r in inv.inventory_rows(req, catalog).collect() if r.qualified_key == "CORE.EMPTY"]
    assert len(empty) == 1 and empty[0].ordinal is None
    counts = {r.qualified_key: r.n_columns for r in inv.column_counts(req, catalog).collect()}
    assert counts == {"CORE.T": 2, "STAGE.T": 1, "CORE.EMPTY": 0}
    listing = {r.qualified_key: [tuple(c) for c in r.columns] for r in inv.catalog_inventory(req, catalog).collect()}
    assert listing["CORE.T"] == [(0, "a", "int"), (1, "b", "string")] and listing["CORE.EMPTY"] == []
    rejects = sorted((r.request_id, r.problem) for r in inv.request_rejects(req, catalog).collect())
    assert rejects == [(3, "NOT_FOUND"), (4, "INVALID_NAME"), (5, "INVALID_NAME")]
