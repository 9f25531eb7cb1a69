"""Ranked search against scores computed one by one. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gazetteer.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top):
    texts = [(i, plain_terms(t)) for i, t in docs]
    texts = [(i, t, Counter(t)) for i, t in texts if t]
    n_docs, n_terms = len(texts), sum(len(t) for _, t, _ in texts)
    found = []
    for item, query in items:
        ranked = []
        for doc_id, words, counts in texts:
            norm, score = 75 + 25 * len(words) * n_docs // n_terms, 0
            for term in plain_terms(query):
                if tf := counts[term]:
                    df = sum(term in c for _, _, c in texts)
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * norm))
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id or 0))
        found += [(item, k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(ranked)[:top])]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    words = ["Ab", "ab", "É", "é", "x7", "it", "s", "漢字", "ff", "q1", "zz", "K"]
    draw = lambda n: " ".join(rng.choice(words) + rng.choice(["", ",", "'", "_"]) for _ in range(n))
    docs = [(i, draw(rng.randrange(40))) for i in range(150)]
    docs += [(900 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "?!"), (None, "K k zz"), (503, "ab " * 30_000)]
    return docs, [(3, draw(12)), (1, "ff"), (2, None), (4, "unheard of"), (5, "k" + " ZZ" * 5), (None, "ab AB")]


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_plain_scores(spark, monkeypatch, tables, small):
    if small:  # many tiles and blocks, and sums that one tile may not hold
        for name, value in {"QUERIES": 2, "DOCUMENTS": 7, "TERMS": 3, "EXACT": 2_000}.items():
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 rank", "2 score").repartition(4)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(frame, queries, top=6).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, got), key=str) == plain_search(docs, items, 6)


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a")]))
    queries = one.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(none, queries).count() == 0 == lexical_search.search(one, queries.limit(0)).count()


def test_tiles_hold_all_weights():
    queries = [Counter({1: 5, 2: 1}), Counter({2: 10**7})]
    tiles = lexical_search.weight_tiles(queries, {1: 7, 2: 10_000})
    assert all((w.sum(1) <= lexical_search.EXACT).all() for _, w in tiles)
    assert np.sum([w.sum(1) for _, w in tiles], axis=0).tolist() == [10_035, 10**11]
