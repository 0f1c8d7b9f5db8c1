"""Runs found through a grammar against trying every period, and what collapsing them leaves."""

import random

import numpy as np

from reviewhouse.llm.periodic_runs import collapse_runs, word_runs


def runs_by_trying_all(words):
    """(start, end, smallest period) of all runs."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def with_repeats(draw):
    kinds = draw.choice([1, 2, 3, 6])
    words = [draw.randrange(kinds) for _ in range(draw.randint(0, 60))]
    for _ in range(draw.randint(0, 3)):
        repeated = [draw.randrange(kinds) for _ in range(draw.randint(1, 7))] * draw.randint(2, 9)
        at = draw.randint(0, len(words))
        words[at:at] = repeated[:len(repeated) - draw.randint(0, len(repeated) // 3)]
    return words


def test_runs_equal_those_of_trying_every_period():
    draw = random.Random(1)
    for _ in range(300):
        texts = [with_repeats(draw) for _ in range(draw.randint(1, 6))]
        expected, before = [], 0
        for words in texts:
            expected += [(start + before, end + before, period) for start, end, period in runs_by_trying_all(words)]
            before += len(words)
        # Equal words of different texts get different numbers.
        words = np.array([w + 10 * i for i, own in enumerate(texts) for w in own], np.int64)
        text = np.array([i for i, own in enumerate(texts) for _ in own], np.int64)
        found = [tuple(map(int, run)) for run in zip(*word_runs(words, text))]
        assert found == sorted(expected, key=lambda run: (run[0], run[2]))


def test_long_and_overlap_free_texts():
    bits = np.array([bin(i).count("1") % 2 for i in range(1 << 14)])  # never repeats anything three times
    assert len(word_runs(bits, np.zeros(len(bits), np.int64))[0]) == 0
    same = np.zeros(200_000, np.int64)
    assert [int(column[0]) for column in word_runs(same, same)] == [0, 200_000, 1]


def test_collapsed_texts_and_odd_rows(spark):
    texts = [None, "", " \n ", "one", "a b " * 4, "x  a b\ta b a b\na b a y", "no no no no no", "no no no no no no!",
             "no no no no no no", "é é é é é é é", "aab " * 2000]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, `other column` int")
    rows = {r.doc_id: r for r in collapse_runs(docs.union(docs)).dropDuplicates(["doc_id"]).collect()}
    assert collapse_runs(docs.union(docs)).count() == 2 * len(texts)
    assert [rows[i].collapsed for i in range(len(texts))] == [
        "", "", "", "one", "a b", "x a b y", "no no no no no", "no no no no no no!", "no", "é", "aab"]
    assert [tuple(r) for r in rows[5].runs] == [(1, 9, 2)]
    assert rows[10].n_words == 2000 and rows[5]["other column"] == 1 and rows[0].runs == []
    assert collapse_runs(docs.limit(0)).collect() == []
