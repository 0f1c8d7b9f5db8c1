"""Reviewer-product graph analyses: communities, co-reviewed pairs and reviewer trust.

Iterative algorithms run as a short loop of DataFrame steps; each round's
state is checkpointed to the session's checkpoint folder so the lineage
(and a lost executor's recomputation) stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.columns import rated


def review_edges(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) links of fact rows with both set."""
    return (fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
            .select("customer_id", "product_id").distinct())


def reviewer_product_components(fact: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected communities of reviewers and products linked by reviews.

    Labels start as each customer's own id. Each round, every product takes
    the smallest label among its reviewers and every reviewer the smallest
    label among its products; then each reviewer jumps to its label's own
    label (labels are customer ids), which shortens long chains so the rounds
    grow with the logarithm of the community diameter rather than the
    diameter. It stops when no label changes; the final label is the smallest
    customer id of the community. Per-product minima are combined inside each
    task before the shuffle, so a product reviewed by a third of all
    customers costs one row per task.
    """
    edges = review_edges(fact).checkpoint()
    labels = edges.select("customer_id").distinct().withColumn("label", F.col("customer_id")).checkpoint()
    for _ in range(max_rounds):
        product_labels = (edges.join(labels, "customer_id")
                          .groupBy("product_id").agg(F.min("label").alias("label")))
        proposed = (edges.join(product_labels, "product_id")
                    .groupBy("customer_id").agg(F.min("label").alias("proposed")))
        stepped = (labels.join(proposed, "customer_id", "left")
                   .select("customer_id", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                           F.col("label").alias("_before")))
        parents = stepped.select(F.col("customer_id").alias("label"), F.col("label").alias("_parent"))
        updated = (stepped.join(parents, "label", "left")
                   .select("customer_id", F.least("label", F.coalesce("_parent", "label")).alias("label"),
                           "_before")
                   .checkpoint())
        changed = updated.where(F.col("label") != F.col("_before")).limit(1).count()
        labels = updated.drop("_before")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_customers"))
    products = (edges.join(labels, "customer_id").groupBy("label")
                .agg(F.count_distinct("product_id").alias("component_products")))
    return (labels.join(sizes, "label").join(products, "label")
            .select("customer_id", F.col("label").alias("component_id"), "component_customers",
                    "component_products"))


def co_reviewed_products(fact: DataFrame, max_reviews: int = 500, min_shared: int = 3) -> DataFrame:
    """Product pairs reviewed by at least ``min_shared`` common reviewers, with their Jaccard index.

    Reviewers with more than ``max_reviews`` reviews are left out as bulk
    reviewers; that bound also caps the pairs one reviewer contributes.
    Products with fewer than ``min_shared`` remaining reviewers cannot be in a
    pair and are dropped before pairs are formed. Pair counts are combined per
    task before the shuffle.
    """
    # One pass over the fact: review counts per (reviewer, product), kept as a narrow table.
    counted = (fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
               .groupBy("customer_id", "product_id").agg(F.count("*").alias("n"))
               .checkpoint())
    # Per-reviewer totals are combined per task before the shuffle; the anti join
    # lets adaptive execution split a hot reviewer's partition.
    bulk = counted.groupBy("customer_id").agg(F.sum("n").alias("rows")).where(F.col("rows") > max_reviews)
    links = counted.join(bulk.select("customer_id"), "customer_id", "left_anti").select("customer_id", "product_id")
    degree = links.groupBy("product_id").agg(F.count("*").alias("reviewers"))
    kept = links.join(degree.where(F.col("reviewers") >= min_shared).select("product_id"), "product_id")
    a = kept.select("customer_id", F.col("product_id").alias("product_a"))
    b = kept.select("customer_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "customer_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("shared_customers"))
             .where(F.col("shared_customers") >= min_shared))
    da = degree.select(F.col("product_id").alias("product_a"), F.col("reviewers").alias("_ra"))
    db = degree.select(F.col("product_id").alias("product_b"), F.col("reviewers").alias("_rb"))
    return (pairs.join(da, "product_a").join(db, "product_b")
            .select("product_a", "product_b", "shared_customers",
                    (F.col("shared_customers") / (F.col("_ra") + F.col("_rb") - F.col("shared_customers")))
                    .alias("jaccard")))


def _trust_round(ratings: DataFrame, trust: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """One round: each reviewer's error against the trust-weighted consensus, new trust, and how far it moved.

    ``others`` has what reviewers outside ``ratings`` add to each product's sums.
    """
    sums = ratings.join(trust, "customer_id").groupBy("product_id").agg(
        F.sum(F.col("trust") * F.col("star")).alias("stars"), F.sum("trust").alias("weight"),
        F.sum("star").alias("plain_stars"), F.count("*").alias("n"))
    if others is not None:
        names = ["stars", "weight", "plain_stars", "n"]
        more = others.select("product_id", *[F.col(c).alias(f"_{c}") for c in names])
        sums = sums.join(more, "product_id", "left").select(
            "product_id", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in names])
    consensus = sums.select("product_id", F.when(F.col("weight") > 0, F.col("stars") / F.col("weight"))
                            .otherwise(F.col("plain_stars") / F.col("n")).alias("consensus"))
    errors = (ratings.join(consensus, "product_id")
              .groupBy("customer_id").agg(F.avg(F.abs(F.col("star") - F.col("consensus"))).alias("mean_abs_error")))
    new = F.greatest(F.lit(0.0), 1.0 - F.col("mean_abs_error") / 4.0)
    return (trust.join(errors, "customer_id")
            .select("customer_id", "mean_abs_error", new.alias("trust"), F.abs(new - F.col("trust")).alias("_moved"))
            .checkpoint())


def _settle_stragglers(ratings: DataFrame, state: DataFrame, rounds: int, tolerance: float) -> tuple[DataFrame, int]:
    """Go on with the reviewers of ``state`` that still move, while all others keep their trust."""
    moving = state.where(F.col("_moved") > tolerance).select("customer_id", "trust").checkpoint()
    theirs = ratings.join(moving.select("customer_id"), "customer_id", "left_semi").checkpoint()
    others = (ratings.join(theirs.select("product_id").distinct(), "product_id", "left_semi")
              .join(moving.select("customer_id"), "customer_id", "left_anti")
              .join(state.select("customer_id", "trust"), "customer_id")
              .groupBy("product_id").agg(F.sum(F.col("trust") * F.col("star")).alias("stars"), F.sum("trust").alias("weight"),
                                         F.sum("star").alias("plain_stars"), F.count("*").alias("n")).checkpoint())
    for done in range(1, rounds + 1):
        after = _trust_round(theirs, moving, others)
        moving = after.select("customer_id", "trust")
        if after.where(F.col("_moved") > tolerance).isEmpty():
            break
    settled = moving.withColumnRenamed("trust", "_settled")
    return (state.join(settled, "customer_id", "left")
            .select("customer_id", F.coalesce("_settled", "trust").alias("trust")).checkpoint()), done


def reviewer_trust_scores(fact: DataFrame, rounds: int = 100, tolerance: float = 1e-4,
                          min_reviews: int = 1, together: int = 20) -> DataFrame:
    """Trust per reviewer from agreement with trust-weighted product consensus.

    Each round, a product's consensus is the trust-weighted mean of its
    stars; a reviewer's error is the mean absolute distance of their stars
    from those consensus values, and trust is ``1 - error / 4`` (stars span
    1 to 5). Rounds go on until no trust moves by more than ``tolerance``.

    Most reviewers settle in about ten rounds, but the more there are, the
    longer the last few take. After ``together`` rounds, those that still move
    go on alone, over their own ratings, before the next round over all. Only a
    round over all reviewers ends the search; scores that have not settled
    after ``rounds`` of these are an error.
    Returns ``customer_id, rated_reviews, mean_abs_error, trust_score,
    rounds``, where ``rounds`` counts both kinds.
    """
    ratings = (fact.where(rated() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
               .select("customer_id", "product_id", F.col("star_rating").cast("double").alias("star"))
               .checkpoint())
    counts = ratings.groupBy("customer_id").agg(F.count("*").alias("rated_reviews"))
    trust = counts.select("customer_id", F.lit(1.0).alias("trust")).checkpoint()
    alone = 0
    for done in range(1, rounds + 1):
        state = _trust_round(ratings, trust)
        moved = state.agg(F.max("_moved")).first()[0] or 0.0
        if moved <= tolerance:
            break
        trust = state.select("customer_id", "trust")
        if done >= together:
            trust, more = _settle_stragglers(ratings, state, 10 * rounds, tolerance)
            alone += more
    else:
        raise RuntimeError(f"trust scores still move by {moved} after {rounds} rounds")
    return (counts.where(F.col("rated_reviews") >= min_reviews).join(state, "customer_id")
            .select("customer_id", "rated_reviews", "mean_abs_error", F.col("trust").alias("trust_score"),
                    F.lit(done + alone).alias("rounds")))
