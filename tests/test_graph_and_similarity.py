"""Graph and similarity jobs against brute-force versions computed in Python."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import regex
from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.functions.minhash import band_keys, band_keys_of
from reviewhouse.operators.staging import current_fact
from reviewhouse.sources.landing import LandingArea, read_reviews


def fact_rows(spark, folder):
    return current_fact(read_reviews(spark, LandingArea.at(folder).reviews)).collect()


def test_components_match_union_find(spark, medium):
    rows = fact_rows(spark, medium)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r.customer_id is not None and r.product_id is not None:
            a, b = find(("c", r.customer_id)), find(("p", r.product_id))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        customers = [n[1] for n in nodes if n[0] == "c"]
        products = [n for n in nodes if n[0] == "p"]
        for c in customers:
            expected[c] = (min(customers), len(customers), len(products))
    got = {r.customer_id: (r.component_id, r.component_customers, r.component_products)
           for r in jobs.reviewer_product_components(spark, medium).collect()}
    assert got == expected


def test_co_reviewed_pairs_match_counting(spark, medium):
    rows = [r for r in fact_rows(spark, medium) if r.customer_id is not None and r.product_id is not None]
    per_customer_rows = Counter(r.customer_id for r in rows)
    products = defaultdict(set)
    for r in rows:
        if per_customer_rows[r.customer_id] <= 500:
            products[r.customer_id].add(r.product_id)
    shared = Counter()
    reviewers = Counter()
    for ps in products.values():
        reviewers.update(ps)
        shared.update(itertools.combinations(sorted(ps), 2))
    expected = {k: (n, n / (reviewers[k[0]] + reviewers[k[1]] - n)) for k, n in shared.items() if n >= 3}
    got = {(r.product_a, r.product_b): (r.shared_customers, r.jaccard)
           for r in jobs.co_reviewed_products(spark, medium).collect()}
    assert got.keys() == expected.keys()
    for k, (n, j) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - j) < 1e-12


WORD = regex.compile(r"\p{L}+")


def shingles(body):
    words = [w.lower() for w in WORD.findall(body or "")]
    if len(words) < 10:
        return None
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_exact_jaccard(spark, medium):
    sets = {}
    for r in fact_rows(spark, medium):
        s = shingles(r.review_body)
        if s:
            sets[r.review_id] = s
    index = defaultdict(set)
    for rid, s in sets.items():
        for sh in s:
            index[sh].add(rid)
    candidates = set()
    for ids in index.values():
        if len(ids) > 1:
            candidates.update(itertools.combinations(sorted(ids), 2))
    exact = {p: len(sets[p[0]] & sets[p[1]]) / len(sets[p[0]] | sets[p[1]]) for p in candidates}
    got = {(r.review_id_a, r.review_id_b): r.similarity for r in jobs.near_duplicate_reviews(spark, medium).collect()}
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        assert abs(exact[pair] - sim) < 1e-9 and sim >= 0.7
    strong = [p for p, s in exact.items() if s >= 0.8]
    found = sum(1 for p in strong if p in got)
    assert found >= 0.9 * len(strong)


def test_trust_scores_are_bounded_and_cover_reviewers(spark, small):
    out = jobs.reviewer_trust_scores(spark, small).collect()
    assert out
    assert all(0.0 <= r.trust_score <= 1.0 for r in out)
    assert len({r.customer_id for r in out}) == len(out)


def test_trust_settles_where_a_few_reviewers_take_long(spark):
    # Invented ratings: reviewers 1 and 2 disagree on one product, and 2 loses all trust ever more slowly.
    from reviewhouse.plans.graph import reviewer_trust_scores

    rows = [(1, "p", 5), (2, "p", 1), (1, "own", 5), (3, "q", 4), (4, "q", 4)]
    fact = spark.createDataFrame(rows, "customer_id bigint, product_id string, star_rating smallint")
    out = {r.customer_id: r for r in reviewer_trust_scores(fact, rounds=30, tolerance=1e-3).collect()}
    assert out[3].trust_score == out[4].trust_score == 1.0
    assert out[1].trust_score > 0.95 and out[2].trust_score < 0.05
    assert out[1].rated_reviews == 2 and out[1].rounds > 30


def test_components_of_a_long_chain(spark):
    # Invented reviews linking customers 1..60 into one chain through products p1..p59.
    from reviewhouse.plans.graph import reviewer_product_components

    rows = []
    for c in range(1, 61):
        if c > 1:
            rows.append((c, f"p{c - 1}"))
        if c < 60:
            rows.append((c, f"p{c}"))
    rows.append((100, "lonely"))
    fact = spark.createDataFrame(rows, "customer_id bigint, product_id string")
    out = {r.customer_id: r for r in reviewer_product_components(fact).collect()}
    assert all(out[c].component_id == 1 and out[c].component_customers == 60 and out[c].component_products == 59
               for c in range(1, 61))
    assert out[100].component_id == 100 and out[100].component_customers == 1


def test_band_keys_of_many_sets_at_once_are_those_of_each_alone(spark):
    draw = np.random.default_rng(3)
    sets = [draw.integers(-2**63, 2**63 - 1, size).tolist() for size in draw.integers(1, 30, 600)]
    rows = spark.createDataFrame(list(enumerate(sets)), "n int, hashes array<bigint>").coalesce(1)
    found = {r.n: r.k for r in rows.select("n", band_keys(F.col("hashes"), 4, 2, 17).alias("k")).collect()}
    for n, hashes in enumerate(sets):
        assert found[n] == band_keys_of(np.array(hashes), np.array([0]), 4, 2, 17)[0].tolist()
