"""Ranked search against scoring every document by hand, on small invented texts."""

import collections
import math
import random
import re

import pytest

from reviewhouse.llm import lexical_search
from reviewhouse.llm.lexical_search import search


def terms(text):
    return [t.lower() for t in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())]


def scored_one_by_one(docs, queries, k):
    counts = [(i, collections.Counter(terms(text))) for i, text in docs if terms(text)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    asked = collections.defaultdict(set)
    for item, text in queries:
        asked[item].update(terms(text))
    rows = []
    for item, own in asked.items():
        scores = []
        for i, c in counts:
            spread = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * spread)) for t in own if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.mark.parametrize("block, terms_per_pass", [(32, 50_000), (2, 50_000), (2, 40)])
def test_results_equal_scoring_every_document(spark, monkeypatch, block, terms_per_pass):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", terms_per_pass)
    draw = random.Random(3)
    # A few words are frequent, most are rare.
    text = lambda n: " ".join(f"w{int(300 * draw.random() ** 3)}" for _ in range(n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(None, docs[7][1]), (2000, None), (2001, " .,- ")]
    docs += [(2002, text(5000)), (2003, "Ärger über W1, w2!"), (5, docs[5][1])]
    queries = [(i, text(12)) for i in range(20)] + [(20, docs[7][1].upper()), (21, "Ärger W1"), (22, ""), (23, None),
                                                   (24, "nowhere"), (0, "w299 w298"), (None, "w5 w6")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                   spark.createDataFrame(queries, "item_id long, text string"), k=10)
    expected = scored_one_by_one(docs, queries, 10)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_without_documents_or_queries_nothing_is_found(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "words")], "item_id string, text string")
    assert search(docs.limit(0), queries).collect() == []
    assert search(docs, queries.limit(0)).collect() == []
