"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

from schemadrift.llm import lexical_search as search
from schemadrift.llm.queries import documents_for_items, read
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    """Scores of all documents for all items, the best k of each."""
    counts = [(doc, Counter(found), len(found)) for doc, text in docs if (found := terms(text))]
    n_docs, n_terms = len(counts), sum(n for _, _, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    rows = set()
    for item, text in items:
        scored = []
        for doc, tf, n in counts:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in terms(text))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return rows


def found(spark, docs, items, k):
    docs, items = spark.createDataFrame([(*d, "") for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)
    return {tuple(r) for r in search.best_documents(docs.repartition(3), items, k).collect()}


def test_every_score_of_random_texts(spark, monkeypatch):
    monkeypatch.setattr(search, "MOST_WEIGHTS", 600)  # several blocks of items
    make = random.Random(3)
    words = [make.choice(("a", "Bc", "é", "É", "7", "x y", "_", " ", "名")) + str(make.randrange(9)) for _ in range(60)]
    text = lambda n: make.choice(" \n-\x7f").join(make.choices(words, k=make.randrange(n)))
    docs = [(i, text(40)) for i in range(400)] + [(400 + i, "same words") for i in range(60)] + [(900, None), (None, text(40)), (901, ""), (902, text(9000))]
    items = [(i, text(20)) for i in range(40)] + [(50, "same SAME"), (51, None), (52, "unheard"), (53, "")]
    expected = brute_force(docs, items, 7)
    assert found(spark, docs, items, 7) == expected
    assert [doc for _, _, doc, _ in sorted(r for r in expected if r[0] == 50)] == list(range(400, 407))  # ties by id


def test_rows_of_one_item_and_empty_tables(spark):
    docs = [(1, "red sky"), (2, "sky"), (3, "sea")]
    assert found(spark, docs, [(1, "red"), (1, "sky"), (None, "sea")], 2) == brute_force(docs, [(1, "red sky"), (None, "sea")], 2)
    assert found(spark, docs, [], 2) == found(spark, [], [(1, "sky")], 2) == set()


def test_large_weights_stay_exact(spark):
    # So many repeats that a score passes 2^53.
    docs = [(i, "rare" if i == 5 else f"other {i}") for i in range(40)]
    once = brute_force(docs, [(1, "rare")], 1)
    assert found(spark, docs, [(1, "rare " * 4_000_000)], 1) == {(item, rank, doc, 4_000_000 * score) for item, rank, doc, score in once}


def test_all_documents_of_a_table(spark):
    folder = data_dir("sf0.001")
    docs, items = ([tuple(r) for r in read(spark, folder, t).select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in documents_for_items(spark, folder).collect()} == brute_force(docs, items, 10)
