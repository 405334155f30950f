import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from schemadrift.llm import simhash
from schemadrift.llm.components import connected_components
from tests.llm.helpers import components

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text, words=4):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", low)
    runs = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def sample_rows():
    """Texts made up for the test: random words, edited copies, and odd ones."""
    rng = random.Random(3)
    words = ["alpha", "Beta", "γάμμα", "delta,", "EPS", "z z", "É"]
    rows = []
    for i in range(60):
        text = [rng.choice(words) + str(rng.randrange(40)) for _ in range(rng.choice([2, 5, 300]))]
        rows.append(" ".join(text))
        for _ in range(3):
            text[rng.randrange(len(text))] = "changed"
            rows.append("\n ".join(text))
    rows += [None, "", " \t\r\n", "one", "ONE", "a b c d", "a b c d"]
    return [(i * 7 % 1009, t, "clash") for i, t in enumerate(rows)]


def test_groups_equal_brute_force(spark):
    rows = sample_rows()
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components(prints, pairs)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c", ""), (4, "a b c", ""), (4, "a b c", ""), (4, "x y", ""), (9, "x y", "")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 4), (4, 4), (4, 4), (4, 4), (9, 4)]


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_every_pair_within_the_radius_shares_a_mask(radius):
    masks = simhash.covering_masks(radius)
    rng = random.Random(radius)
    for _ in range(3000):
        differ = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(differ & m == 0 for m in masks)


@pytest.mark.parametrize("radius", [3, 4])
def test_dense_buckets_give_the_same_groups(spark, radius):
    rng = random.Random(5)
    prints = sorted({rng.getrandbits(64) & 7 ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(300)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= radius]
    expected = components(range(len(prints)), pairs)
    for dense in (1024, 3):
        links = simhash.near_links(table, radius, dense=dense)
        got = links.union(table.select("node", F.col("node"))).toDF("a", "b")
        assert {r.node: r.component for r in connected_components(got).collect()} == expected
