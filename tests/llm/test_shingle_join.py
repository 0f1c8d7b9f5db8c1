import itertools
import random
import tracemalloc

import pyarrow as pa
import pytest

from reviewhouse.llm import shingle_join
from reviewhouse.llm.shingle_join import similar_groups


def grouped(texts, similarity, words=5):
    """The smallest linked id of each text, by comparing all pairs."""
    sets = {}
    for i, text in enumerate(texts):
        w = text.split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def family(seed, n, steps):
    """Invented texts, each with one word changed from the one before or, if not in steps, from the first."""
    draw = random.Random(seed)
    texts = [[f"v{seed}x{k}" for k in range(120)]]
    for i in range(1, n):
        text = list(texts[-1] if steps else texts[0])
        for _ in range(1 if steps else draw.randint(1, 4)):
            text[draw.randrange(120)] = f"n{seed}x{i}x{draw.random()}"
        texts.append(text)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("block", [None, 4])
def test_large_families_keep_every_link(spark, monkeypatch, block):
    if block:
        # Families far beyond a block: frequent signatures and large clusters are split.
        monkeypatch.setattr(shingle_join, "BLOCK", block)
        monkeypatch.setattr(shingle_join, "LEADERS", 2)
        monkeypatch.setattr(shingle_join, "MEETING", 5)
    texts = family(1, 40, True) + family(2, 40, False) + ["", "one two", "one  TWO"] + family(1, 3, True)
    expected = grouped([t.lower() for t in texts], 0.8)
    assert 5 < len(set(expected.values())) < len(texts) - 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == expected


def test_hashing_takes_little_memory():
    # Invented texts of 2 MB in all, which a task reads at once.
    texts = [" ".join(f"w{i}x{k}" for k in range(300)) for i in range(900)]
    batch = pa.record_batch({"doc_id": list(range(900)), "text": texts})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in shingle_join._profiles(5)([batch])) == 900
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_no_documents_and_no_links(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(none).collect() == []
    apart = spark.createDataFrame([(1, "a b c"), (2, None), (None, "a b c")], "doc_id long, text string")
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(apart).collect()} == {
        (1, 1, 1), (2, 0, 2), (None, 1, None)}
