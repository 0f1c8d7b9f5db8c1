"""Analyses of review text: lexicon sentiment, lengths, headline words, copies.

Words are split with built-in regular expressions on the executors; scores
are summed per review inside the task that holds the review, so the only
shuffles carry one narrow row per review or per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions.columns import letter_words, rated, whitespace_words
from reviewhouse.operators.sizing import broadcast_if_small
from reviewhouse.operators.staging import CURRENT_FACT_SQL


def lexicon_weights(lexicon: DataFrame) -> DataFrame:
    """Lexicon as ``(word, weight)`` with lower-cased words and no NULL weights."""
    return (lexicon.where(F.col("weight").isNotNull() & F.col("word").isNotNull())
            .select(F.lower("word").alias("word"), F.col("weight").cast("double").alias("weight")))


def review_scores(fact: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each review's sentiment score: summed lexicon weights of every word occurrence.

    Returns the fact's ``review_id``, ``star_rating`` and ``product_id`` with
    ``score`` (0 when no word matches). Words are maximal runs of Unicode
    letters in headline and body, lower-cased.
    """
    words = fact.select("review_id", "star_rating", "product_id", F.explode_outer(F.concat(
        letter_words("review_headline"), letter_words("review_body"))).alias("word"))
    matched = words.join(broadcast_if_small(lexicon_weights(lexicon)), "word", "left")
    # The fact arrives partitioned by review id, so this aggregation needs no further shuffle.
    return (matched.groupBy("review_id", "star_rating", "product_id")
            .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("score"))
            .select("review_id", "star_rating", "product_id", "score"))


def review_sentiment(fact: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per star rating (invalid and NULL ratings included): mean score and shares."""
    scored = review_scores(fact, lexicon)
    return scored.groupBy("star_rating").agg(
        F.count("*").alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.avg((F.col("score") > 0).cast("double")).alias("positive_share"),
        F.avg((F.col("score") < 0).cast("double")).alias("negative_share"))


def sentiment_star_disagreement(fact: DataFrame, lexicon: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Reviews rated 4-5 stars with score at most ``-threshold``, or 1-2 stars with at least ``threshold``."""
    scored = review_scores(fact, lexicon)
    star = F.col("star_rating")
    cond = (star.isin(4, 5) & (F.col("score") <= -threshold)) | (star.isin(1, 2) & (F.col("score") >= threshold))
    return scored.where(cond).select("review_id", "star_rating", "score", "product_id")


def review_length_by_rating(fact: DataFrame) -> DataFrame:
    """Body length in code points and words per star rating (all ratings)."""
    body = F.col("review_body")
    return fact.groupBy("star_rating").agg(
        F.count("*").alias("reviews"),
        F.count(body).alias("with_body"),
        F.avg(F.char_length(body)).alias("avg_chars"),
        F.avg(whitespace_words(body)).alias("avg_words"),
        F.max(F.char_length(body)).cast("int").alias("max_chars"))


def headline_top_words(fact: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent headline words per star rating."""
    words = (fact.where(rated() & F.col("review_headline").isNotNull())
             .select("star_rating", F.explode(letter_words("review_headline")).alias("word")))
    counts = words.groupBy("star_rating", "word").agg(F.count("*").alias("occurrences"))
    w = Window.partitionBy("star_rating").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("star_rating", "rank", "word", "occurrences"))


def trimmed_body(col: str = "review_body"):
    """Body text without leading and trailing whitespace."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def duplicate_review_bodies(fact: DataFrame, min_chars: int = 20) -> DataFrame:
    """Trimmed bodies of at least ``min_chars`` posted under two or more reviews.

    Bodies are grouped on a SHA-256 digest, so the shuffle carries a 32-byte
    key per review rather than the whole text; one copy of the text rides
    along per group.
    """
    rows = (fact.select("review_id", "customer_id", "product_id", trimmed_body().alias("body"))
            .where(F.char_length("body") >= min_chars)
            .withColumn("digest", F.sha2("body", 256)))
    return (rows.groupBy("digest").agg(
        F.any_value("body").alias("body"),
        F.count_distinct("review_id").alias("reviews"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"))
        .where(F.col("reviews") >= 2)
        .select("body", "reviews", "customers", "products"))


# ----- DuckDB restatements over the landing tables, for checking on small data -------------

_FACT = f"({CURRENT_FACT_SQL})"

REVIEW_LENGTH_BY_RATING_SQL = f"""
SELECT star_rating, CAST(count(*) AS BIGINT) AS reviews, CAST(count(review_body) AS BIGINT) AS with_body,
       avg(length(review_body)) AS avg_chars,
       avg(len(regexp_extract_all(review_body, '\\S+'))) AS avg_words,
       CAST(max(length(review_body)) AS INT) AS max_chars
FROM {_FACT} GROUP BY star_rating
"""

DUPLICATE_REVIEW_BODIES_SQL = f"""
WITH t AS (SELECT review_id, customer_id, product_id,
                  regexp_replace(review_body, '^\\s+|\\s+$', '', 'g') AS body FROM {_FACT})
SELECT body, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM t WHERE length(body) >= 20 GROUP BY body HAVING count(DISTINCT review_id) >= 2
"""

HEADLINE_TOP_WORDS_SQL = f"""
WITH w AS (SELECT star_rating, lower(unnest(regexp_extract_all(review_headline, '\\p{{L}}+'))) AS word
           FROM {_FACT} WHERE star_rating BETWEEN 1 AND 5 AND review_headline IS NOT NULL),
c AS (SELECT star_rating, word, count(*) AS occurrences FROM w GROUP BY 1, 2)
SELECT star_rating, CAST(rank AS INT) AS rank, word, CAST(occurrences AS BIGINT) AS occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY star_rating ORDER BY occurrences DESC, word ASC) AS rank FROM c)
WHERE rank <= 20
"""

_SCORES = f"""
(WITH f AS {_FACT},
 w AS (SELECT review_id, lower(unnest(regexp_extract_all(coalesce(review_headline, '') || ' ' ||
                                                         coalesce(review_body, ''), '\\p{{L}}+'))) AS word FROM f),
 lex AS (SELECT lower(word) AS word, weight FROM sentiment_lexicon WHERE weight IS NOT NULL),
 s AS (SELECT review_id, sum(weight) AS score FROM w JOIN lex USING (word) GROUP BY review_id)
 SELECT f.review_id, f.star_rating, f.product_id, coalesce(s.score, 0.0) AS score FROM f LEFT JOIN s USING (review_id))
"""

REVIEW_SENTIMENT_SQL = f"""
SELECT star_rating, CAST(count(*) AS BIGINT) AS reviews, avg(score) AS avg_score,
       avg(CASE WHEN score > 0 THEN 1.0 ELSE 0.0 END) AS positive_share,
       avg(CASE WHEN score < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM {_SCORES} GROUP BY star_rating
"""

SENTIMENT_STAR_DISAGREEMENT_SQL = f"""
SELECT review_id, star_rating, score, product_id FROM {_SCORES}
WHERE (star_rating IN (4, 5) AND score <= -3) OR (star_rating IN (1, 2) AND score >= 3)
"""
