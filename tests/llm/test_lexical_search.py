"""Ranked search against scores of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tickertape.llm import lexical_search
from tickertape.llm.lexical_search import lexical_search as search

DOCS = "doc_id long, text string, score long, term string"
ITEMS = "item_id long, text string, row string"


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    length, n_docs = sum(c.total() for _, c in counted), len(counted)
    df = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for i, t in items:
        if i is not None:
            asked[i] |= set(terms(t))
    rows = set()
    for item, words in asked.items():
        scored = []
        for i, c in counted:
            m = 50 + (50 * c.total() * n_docs) // length
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                                for t in words if t in c), i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)}
    return rows


@pytest.mark.parametrize("part, k", [(500_000, 7), (300, 7), (300, 1000)])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, part, k):
    monkeypatch.setattr(lexical_search, "PART", part)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    rng = random.Random(7)
    words = [f"w{round(rng.paretovariate(0.6))}" for _ in range(400)] + ["É", "é", "STRASSE", "straße", "a_b", "x y"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(250)]
    docs += [(900 + i, docs[5][1]) for i in range(20)]
    docs += [(1000, None), (1001, ""), (1002, " .,"), (1003, "w1 " * 50_000), (1004, "w2"), (1004, "w2"), (None, "w2 w3")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(9)]
    items += [(20, None), (21, "unheard"), (22, docs[5][1]), (23, "w2"), (23, "w3"), (None, "w2"), (24, "w2 W2, w2")]
    found = search(spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS), spark.createDataFrame([(*i, "x") for i in items], ITEMS), k)
    rows = [tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(docs, items, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 1, "x")], DOCS), spark.createDataFrame([(1, "a", "x")], ITEMS)
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
