"""Near-duplicate review bodies by MinHash locality-sensitive hashing.

Bodies become sets of three-word shingles (words are lower-cased runs of
letters). Reviews that share a MinHash band key are candidates; every
candidate pair is then scored with the exact Jaccard index of the two
shingle sets, so reported similarities are exact and only recall is
probabilistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.columns import letter_words
from reviewhouse.functions.minhash import band_keys


def shingle_hashes(fact: DataFrame, min_words: int = 10, width: int = 3) -> DataFrame:
    """``review_id, shingles``: distinct hashed ``width``-word shingles of bodies with ``min_words`` words."""
    words = fact.select("review_id", letter_words("review_body").alias("w")).where(F.size("w") >= min_words)
    starts = F.sequence(F.lit(0), F.size("w") - width)
    shingles = F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", *[F.get("w", i + k) for k in range(width)])))
    return words.select("review_id", F.sort_array(F.array_distinct(shingles)).alias("shingles"))


def near_duplicate_reviews(fact: DataFrame, threshold: float = 0.7, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of distinct reviews (``review_id_a < review_id_b``) with body Jaccard index at least ``threshold``.

    Reviews with identical shingle sets are first collapsed to one set each,
    so copied bodies neither repeat the MinHash work nor crowd the band
    buckets; their own pairs (similarity 1) are formed directly. Distinct sets
    sharing a band key are candidates, scored exactly and expanded back to
    their reviews. With 20 bands of 5 rows a pair at similarity 0.8 becomes a
    candidate with probability above 0.999, and at 0.7 above 0.97.
    """
    reviews = (shingle_hashes(fact)
               .withColumn("set_id", F.xxhash64("shingles"))
               .withColumn("set_check", F.hash("shingles"))
               .checkpoint())
    members = reviews.select("review_id", "set_id", "set_check")
    sets = (reviews.groupBy("set_id", "set_check").agg(F.any_value("shingles").alias("shingles"))
            .checkpoint())

    # Each band has keys of its own.
    keyed = sets.select("set_id", "set_check", F.explode(band_keys(F.col("shingles"), bands, rows)).alias("key"))
    a = keyed.select(F.struct("set_id", "set_check").alias("sa_id"), "key")
    b = keyed.select(F.struct("set_id", "set_check").alias("sb_id"), "key")
    candidates = (a.join(b, "key").where(F.col("sa_id") < F.col("sb_id"))
                  .select("sa_id", "sb_id").distinct())
    shingles_a = sets.select(F.struct("set_id", "set_check").alias("sa_id"), F.col("shingles").alias("sa"))
    shingles_b = sets.select(F.struct("set_id", "set_check").alias("sb_id"), F.col("shingles").alias("sb"))
    similar_sets = (candidates.join(shingles_a, "sa_id").join(shingles_b, "sb_id")
                    .select("sa_id", "sb_id",
                            (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
                            .alias("similarity"))
                    .where(F.col("similarity") >= threshold))

    ma = members.select(F.col("review_id").alias("review_id_a"), F.struct("set_id", "set_check").alias("sa_id"))
    mb = members.select(F.col("review_id").alias("review_id_b"), F.struct("set_id", "set_check").alias("sb_id"))
    across = (similar_sets.join(ma, "sa_id").join(mb, "sb_id")
              .select(F.least("review_id_a", "review_id_b").alias("review_id_a"),
                      F.greatest("review_id_a", "review_id_b").alias("review_id_b"), "similarity"))
    same = (ma.join(mb, ma.sa_id == mb.sb_id).where(F.col("review_id_a") < F.col("review_id_b"))
            .select("review_id_a", "review_id_b", F.lit(1.0).alias("similarity")))
    return same.unionByName(across)
