"""The daily product-ratings mart and the date selection used to refresh it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.columns import count_where, is_yes, rated
from reviewhouse.sources.schemas import MART_COLUMNS


def product_rating_day(fact: DataFrame) -> DataFrame:
    """Fourteen rating measures per (review day, product, marketplace).

    Rows without a review date are left out; NULL products or marketplaces
    form groups of their own. One hash aggregation with a partial (map-side)
    step, so a hot product costs no more than a cold one after the combine.
    """
    star = F.col("star_rating")
    votes = F.col("helpful_votes")
    measures = [count_where(star == k).alias(f"star_rating_cnt_{k}") for k in range(1, 6)]
    measures += [
        F.sum(F.when(star == k, votes).otherwise(F.lit(0))).cast("bigint")
        .alias(f"star_helpful_votes_cnt_{k}")
        for k in range(1, 6)
    ]
    measures += [
        count_where(rated(star)).alias("rating_cnt"),
        F.sum(votes).cast("bigint").alias("helpful_votes_cnt"),
        count_where(is_yes("verified_purchase")).alias("verified_purchase_cnt"),
        count_where(is_yes("vine")).alias("is_vine_member_cnt"),
    ]
    return (fact.where(F.col("review_date").isNotNull())
            .groupBy(F.col("review_date").alias("cdate"), "product_id", "marketplace")
            .agg(*measures)
            .select(*MART_COLUMNS))


def facts_on_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """All fact rows whose review date is one of ``dates.cdate`` (NULL never matches).

    The date list is one row per calendar day, so its size is bounded by the
    calendar and it is broadcast.
    """
    days = dates.select(F.col("cdate").alias("review_date")).where(F.col("review_date").isNotNull()).distinct()
    return fact.join(F.broadcast(days), "review_date", "left_semi").select(*fact.columns)


def rating_day_sql(fact_sql: str) -> str:
    """DuckDB restatement of :func:`product_rating_day` over the rows of ``fact_sql``."""
    star_counts = ",\n".join(f"CAST(count(*) FILTER (WHERE star_rating = {k}) AS BIGINT) AS star_rating_cnt_{k}"
                             for k in range(1, 6))
    star_votes = ",\n".join(
        f"CAST(sum(CASE WHEN star_rating = {k} THEN helpful_votes ELSE 0 END) AS BIGINT) AS star_helpful_votes_cnt_{k}"
        for k in range(1, 6))
    return f"""
SELECT review_date AS cdate, product_id, marketplace,
{star_counts},
{star_votes},
CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rating_cnt,
CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes_cnt,
CAST(count(*) FILTER (WHERE verified_purchase = 'Y') AS BIGINT) AS verified_purchase_cnt,
CAST(count(*) FILTER (WHERE vine = 'Y') AS BIGINT) AS is_vine_member_cnt
FROM ({fact_sql}) WHERE review_date IS NOT NULL
GROUP BY review_date, product_id, marketplace
"""
