import numpy as np
from pyspark.sql import functions as F

from schemadrift.llm.cover_tree import Cells, scaled_integers, top_inner_products
from schemadrift.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.helpers import components

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, id string, unit int, vector string"


def vectors(spark, parts):
    return spark.createDataFrame([(i, v, "clash", 0, "clash") for i, v in parts], SCHEMA)


def clustered(n, dim=16):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((n // 3, dim))
    near = points[rng.integers(0, 9, n - len(points))]
    points = np.concatenate([points, near + 0.12 * rng.standard_normal(near.shape)]).astype(np.float32)
    points[-5:] = points[0]
    return points


ODD = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [NAN] + [1.0] * 15), (9005, [INF] + [1.0] * 15), (9006, [None] + [1.0] * 15), (None, [1.0] * 16)]


def test_near_duplicates_equal_brute_force(spark):
    points = clustered(900)
    table = vectors(spark, [(i, v.tolist()) for i, v in enumerate(points)] + ODD + [(9100, [1.0, 0.0]), (9101, [3.0, 0.001])])
    got = {r.vec_id: r for r in near_duplicate_vectors(table, block=100).collect()}
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    a, b = np.nonzero(np.triu(units @ units.T >= 0.9, 1))
    expected = components(range(900), zip(a.tolist(), b.tolist()))
    links = np.bincount(np.concatenate([a, b]), minlength=900)
    found = sum(got[i].n_links for i in range(900))
    assert all(got[i].n_links <= links[i] for i in range(900))
    assert found >= 0.99 * links.sum()
    assert {i: got[i].component_id for i in range(900)} == expected
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in ODD)
    assert (got[9100].n_links, got[9101].component_id, got[9101].kept) == (1, 9100, False)


def test_every_link_of_a_large_dense_group_is_found(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((6000, 16))
    points[::3] = points[0] + 0.3 * points[::3]
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(vectors(spark, list(enumerate(points.astype(np.float32).tolist())))).collect()}
    units = points.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    assert got == dict(enumerate(((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()))


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_vectors(vectors(spark, [])).collect() == []


def test_top_k_equals_brute_force_with_ties(spark):
    points = clustered(700)
    table = vectors(spark, [(i, v.tolist()) for i, v in enumerate(points)] + ODD)
    table = table.withColumn("vector", scaled_integers("embedding", 1024))
    got = top_inner_products(table, table.where("vec_id % 10 = 0"), 10, block=150).collect()
    whole = np.floor(points.astype(float) * 1024).astype(np.int64)
    expected = []
    for q in range(0, 700, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_queries_skip_regions_that_hold_no_better_score():
    rng = np.random.default_rng(5)
    group = np.repeat(np.arange(20), 100)
    points = np.floor(1024 * (np.eye(20)[group] + 0.02 * rng.standard_normal((2000, 20))))
    sampled = rng.permutation(2000)[:600]
    cells = Cells(points[sampled], sampled, 40)
    apart = cells.distances(points)
    cell = apart.argmin(axis=1)
    np.maximum.at(cells.radii, cell, apart.min(axis=1))
    floors, regions = cells.reach(points, np.arange(2000), 10)
    assert np.mean([len(r) for r in regions]) < 10
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    kth = np.sort(scores, axis=1)[:, -10]
    assert (floors <= kth).all()
    for query in range(0, 2000, 20):
        assert set(cells.region[cell[scores[query] >= kth[query]]]) <= set(regions[query])


def test_top_k_with_few_candidates(spark):
    table = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (2, [5, 5]), (3, None), (4, [1]), (5, [9, None])], "vec_id long, vector array<long>")
    rows = top_inner_products(table.distinct(), table.where("vec_id = 1").distinct(), 10).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 2, 15)]
    assert top_inner_products(table.limit(0), table.limit(0), 10).count() == 0
    assert table.select(F.size("vector")).count() == 6
