"""Rating analyses over the review fact and the daily ratings mart.

"Rated" always means 1 to 5 stars. Every analysis aggregates first (with a
map-side partial step) and joins small results afterwards, so hot products or
reviewers are combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions.columns import count_where, is_yes, mean_of_rated, rated, safe_ratio, star_sum_over
from reviewhouse.operators.generated import CALENDAR_END, CALENDAR_START
from reviewhouse.operators.mart import rating_day_sql
from reviewhouse.operators.staging import CURRENT_FACT_SQL
from reviewhouse.sources.schemas import MART_MEASURES


def rating_breakdown(fact: DataFrame) -> DataFrame:
    """Rated count, mean stars and star histogram by three groupings.

    The groupings are the verified-purchase flag, the marketplace and the
    product category; each fact row is expanded into one row per grouping and
    aggregated in a single pass.
    """
    star = F.col("star_rating")
    expanded = fact.select(
        "star_rating",
        F.explode(F.array(
            F.struct(F.lit("verified_purchase").alias("dimension"), F.col("verified_purchase").cast("string").alias("value")),
            F.struct(F.lit("marketplace").alias("dimension"), F.col("marketplace").cast("string").alias("value")),
            F.struct(F.lit("product_category").alias("dimension"), F.col("product_category_code").cast("string").alias("value")),
        )).alias("g"),
    ).select("g.dimension", "g.value", "star_rating")
    return expanded.groupBy("dimension", "value").agg(
        count_where(rated(star)).alias("rated_cnt"),
        mean_of_rated().alias("avg_stars"),
        *[count_where(star == k).alias(f"star_{k}") for k in range(1, 6)],
    )


def _period_trend(mart: DataFrame, calendar: DataFrame, unit: str) -> DataFrame:
    """Ratings per period with empty periods filled and the change from the previous one."""
    period = F.trunc("cdate", unit)
    days = (mart.groupBy("cdate").agg(F.sum("rating_cnt").alias("r"), F.sum(star_sum_over()).alias("s"))
            .join(F.broadcast(calendar.select("cdate")), "cdate"))
    # One row per period: checkpointed so the mart is computed once for both uses below.
    per = (days.groupBy(period.alias("p")).agg(F.sum("r").cast("bigint").alias("rating_cnt"),
                                               F.sum("s").cast("bigint").alias("star_sum"))
           .checkpoint())
    bounds = per.where(F.col("rating_cnt") > 0).agg(F.min("p").alias("lo"), F.max("p").alias("hi"))
    step = F.expr("interval 1 month") if unit == "month" else F.expr("interval 1 year")
    periods = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", step)).alias("p"))
    filled = periods.join(per, "p", "left").select(
        "p",
        F.coalesce("rating_cnt", F.lit(0)).cast("bigint").alias("rating_cnt"),
        F.coalesce("star_sum", F.lit(0)).cast("bigint").alias("star_sum"),
    )
    # One row per period over a bounded calendar: a single ordered window is cheap.
    w = Window.orderBy("p")
    return filled.select(
        "p", "rating_cnt",
        safe_ratio(F.col("star_sum"), F.col("rating_cnt")).alias("avg_stars"),
        (F.col("rating_cnt") - F.lag("rating_cnt").over(w)).cast("bigint").alias("rating_cnt_change"),
    )


def rating_trend(mart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly ratings and mean stars with the change from the previous month."""
    return _period_trend(mart, calendar, "month").select(
        F.col("p").alias("month_start"), "rating_cnt", "avg_stars", "rating_cnt_change")


def yearly_rating_trend(mart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Yearly ratings and mean stars with the change from the previous year."""
    return _period_trend(mart, calendar, "year").select(
        F.year("p").cast("smallint").alias("year"), "rating_cnt", "avg_stars", "rating_cnt_change")


def rating_helpfulness(fact: DataFrame, ratings: DataFrame) -> DataFrame:
    """Helpful and total votes per star rating, over rows with both counts."""
    rows = fact.where(rated() & F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull())
    per = rows.groupBy("star_rating").agg(
        F.count("*").alias("reviews"),
        F.sum("helpful_votes").cast("bigint").alias("helpful_votes"),
        F.sum("total_votes").cast("bigint").alias("total_votes"),
    )
    return (per.join(F.broadcast(ratings), "star_rating", "left")
            .select("star_rating", "rating_title", "reviews", "helpful_votes", "total_votes",
                    safe_ratio(F.col("helpful_votes"), F.col("total_votes")).alias("helpful_ratio")))


def reviewer_behaviour(fact: DataFrame) -> DataFrame:
    """Per reviewer: volume, breadth, mean stars, verified share and active period."""
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.count("*").alias("reviews"),
                F.count_distinct("product_id").alias("distinct_products"),
                count_where(rated()).alias("rated_reviews"),
                mean_of_rated().alias("avg_stars"),
                (count_where(is_yes("verified_purchase")) / F.count("*")).alias("verified_share"),
                F.min("review_date").alias("first_review_date"),
                F.max("review_date").alias("last_review_date"),
            ))


def country_ratings(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Ratings per country of the marketplace (placeholders included).

    The fact is aggregated per marketplace first; the country dimension is
    joined to that small result.
    """
    per = (fact.where(F.col("marketplace").isNotNull())
           .groupBy("marketplace").agg(
               F.count("*").alias("reviews"),
               count_where(rated()).alias("rated_cnt"),
               F.sum(F.when(rated(), F.col("star_rating"))).alias("_s")))
    joined = per.join(countries, per.marketplace == countries.country_code)
    return (joined.groupBy("country_code", "country_name", "continent_name").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        F.sum("rated_cnt").cast("bigint").alias("rated_cnt"),
        F.sum("_s").alias("_s"))
        .select("country_code", "country_name", "continent_name", "reviews", "rated_cnt",
                safe_ratio(F.col("_s"), F.col("rated_cnt")).alias("avg_stars")))


def category_monthly_ratings(fact: DataFrame) -> DataFrame:
    """Monthly reviews, ratings, mean stars and verified share per category."""
    return (fact.where(F.col("review_date").isNotNull())
            .groupBy("product_category_code", F.trunc("review_date", "month").alias("month_start")).agg(
                F.count("*").alias("reviews"),
                count_where(rated()).alias("rated_cnt"),
                mean_of_rated().alias("avg_stars"),
                (count_where(is_yes("verified_purchase")) / F.count("*")).alias("verified_share")))


def day_of_week_ratings(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reviews and ratings by ISO weekday of the review date (calendar days only)."""
    per_day = (fact.where(F.col("review_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
               .groupBy(F.col("review_date").alias("cdate")).agg(
                   F.count("*").alias("reviews"),
                   count_where(rated()).alias("rated_cnt"),
                   F.sum(F.when(rated(), F.col("star_rating"))).alias("_s")))
    joined = per_day.join(F.broadcast(calendar.select("cdate", "day_of_week", "day_of_week_name")), "cdate")
    return (joined.groupBy("day_of_week", "day_of_week_name").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        F.sum("rated_cnt").cast("bigint").alias("rated_cnt"),
        F.sum("_s").alias("_s"))
        .select("day_of_week", "day_of_week_name", "reviews", "rated_cnt",
                safe_ratio(F.col("_s"), F.col("rated_cnt")).alias("avg_stars")))


def _flag_gap(fact: DataFrame, flag: str, yes_name: str, no_name: str) -> DataFrame:
    rows = fact.where(rated())
    yes = F.col(flag) == "Y"
    no = F.col(flag) == "N"
    star = F.col("star_rating")
    return (rows.groupBy("product_category_code").agg(
        count_where(yes).alias(f"{yes_name}_cnt"),
        count_where(no).alias(f"{no_name}_cnt"),
        F.avg(F.when(yes, star)).alias(f"{yes_name}_avg"),
        F.avg(F.when(no, star)).alias(f"{no_name}_avg"))
        .withColumn("gap", F.col(f"{yes_name}_avg") - F.col(f"{no_name}_avg")))


def verified_rating_gap(fact: DataFrame) -> DataFrame:
    """Per category: mean stars of verified ('Y') versus unverified ('N') purchases."""
    return _flag_gap(fact, "verified_purchase", "verified", "unverified")


def vine_rating_gap(fact: DataFrame) -> DataFrame:
    """Per category: mean stars of paid-programme ('Y') versus ordinary ('N') reviews."""
    return _flag_gap(fact, "vine", "vine", "other")


def _product_days(mart: DataFrame) -> DataFrame:
    """Mart rows per (product, day), marketplaces added together.

    At most one row per product and calendar day, so per-product windows
    stay bounded by the number of days however hot a product is.
    """
    return (mart.where(F.col("product_id").isNotNull())
            .groupBy("product_id", "cdate")
            .agg(F.sum("rating_cnt").cast("bigint").alias("rated"),
                 F.sum(star_sum_over()).cast("bigint").alias("star_sum")))


def product_cumulative_ratings(mart: DataFrame) -> DataFrame:
    """Running rating count and running mean stars per product, day by day."""
    w = Window.partitionBy("product_id").orderBy("cdate").rowsBetween(Window.unboundedPreceding, 0)
    days = _product_days(mart)
    return days.select(
        "product_id", "cdate", F.col("rated").alias("day_rated"),
        F.sum("rated").over(w).cast("bigint").alias("cum_rated"),
        safe_ratio(F.sum("star_sum").over(w), F.sum("rated").over(w)).alias("cum_avg_stars"))


def product_rolling_30_day_ratings(mart: DataFrame) -> DataFrame:
    """Thirty-calendar-day moving rating count and mean stars per product."""
    w = Window.partitionBy("product_id").orderBy(F.unix_date("cdate")).rangeBetween(-29, 0)
    days = _product_days(mart)
    return days.select(
        "product_id", "cdate",
        F.sum("rated").over(w).cast("bigint").alias("rated_30d"),
        safe_ratio(F.sum("star_sum").over(w), F.sum("rated").over(w)).alias("avg_stars_30d"))


def top_products_per_category(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-rated products of each category."""
    per = (fact.where(F.col("product_id").isNotNull())
           .groupBy("product_category_code", "product_id").agg(
               count_where(rated()).alias("rated_cnt"), mean_of_rated().alias("avg_stars"))
           .where(F.col("rated_cnt") > 0))
    w = Window.partitionBy("product_category_code").orderBy(F.col("rated_cnt").desc(), F.col("product_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("product_category_code", "rank", "product_id", "rated_cnt", "avg_stars"))


def top_reviewers(fact: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` reviewers by number of reviews (ties by customer id)."""
    per = (fact.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count("*").alias("reviews"), mean_of_rated().alias("avg_stars")))
    best = per.orderBy(F.col("reviews").desc(), F.col("customer_id").asc()).limit(top)
    w = Window.orderBy(F.col("reviews").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "customer_id", "reviews", "avg_stars")


def product_rating_volatility(fact: DataFrame, min_rated: int = 20) -> DataFrame:
    """Spread of stars for products with at least ``min_rated`` rated reviews."""
    star = F.col("star_rating")
    return (fact.where(F.col("product_id").isNotNull() & rated())
            .groupBy("product_id").agg(
                F.count("*").alias("rated_cnt"),
                F.avg(star).alias("avg_stars"),
                F.stddev_pop(star).alias("stddev_stars"),
                (count_where(star == 1) / F.count("*")).alias("share_1_star"),
                (count_where(star == 5) / F.count("*")).alias("share_5_star"))
            .where(F.col("rated_cnt") >= min_rated))


def review_burst_days(fact: DataFrame, min_days: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Product days whose review count exceeds the product's mean plus ``sigmas`` deviations."""
    daily = (fact.where(F.col("product_id").isNotNull() & F.col("review_date").isNotNull())
             .groupBy("product_id", F.col("review_date").alias("cdate")).agg(
                 F.count("*").alias("reviews"), count_where(F.col("star_rating") == 1).alias("_one")))
    # A product has at most one row per calendar day, so the per-product window stays
    # bounded however many reviews a hot product draws.
    w = Window.partitionBy("product_id")
    stats = daily.select("*", F.count("*").over(w).alias("_days"), F.avg("reviews").over(w).alias("mean_daily"),
                         F.stddev_pop("reviews").over(w).alias("sd_daily"))
    return (stats.where((F.col("_days") >= min_days)
                        & (F.col("reviews") > F.col("mean_daily") + F.lit(sigmas) * F.col("sd_daily")))
            .select("product_id", "cdate", "reviews", "mean_daily", "sd_daily",
                    (F.col("_one") / F.col("reviews")).alias("one_star_share")))


def marketplace_daily_volume(mart: DataFrame) -> DataFrame:
    """Daily products, rated volume, mean stars and verified count per marketplace."""
    return (mart.groupBy("marketplace", "cdate").agg(
        F.count("*").alias("products"),
        F.sum("rating_cnt").cast("bigint").alias("rated_cnt"),
        F.sum(star_sum_over()).alias("_s"),
        F.sum("verified_purchase_cnt").cast("bigint").alias("verified_cnt"))
        .select("marketplace", "cdate", "products", "rated_cnt",
                safe_ratio(F.col("_s"), F.col("rated_cnt")).alias("avg_stars"), "verified_cnt"))


def monthly_product_ratings(mart: DataFrame) -> DataFrame:
    """The daily mart rolled up to months per product and marketplace.

    All fourteen measures are additive, so the month is the sum of its days
    (sums stay NULL only when every day is NULL). One aggregation with a
    partial step; the output is at most one row per product, marketplace and
    month.
    """
    return (mart.groupBy(F.trunc("cdate", "month").alias("month_start"), "product_id", "marketplace")
            .agg(F.count("*").alias("active_days"),
                 *[F.sum(m).cast("bigint").alias(m) for m in MART_MEASURES]))


def product_rating_summary(mart: DataFrame) -> DataFrame:
    """Lifetime ratings per product from the mart, all marketplaces together.

    Days rated, rated reviews, mean stars, shares of 1- and 5-star ratings,
    helpful votes and the first and last day with a rated review.
    """
    rows = mart.where(F.col("product_id").isNotNull())
    rated_day = F.when(F.col("rating_cnt") > 0, F.col("cdate"))
    per = rows.groupBy("product_id").agg(
        F.count_distinct(rated_day).alias("days_rated"),
        F.sum("rating_cnt").cast("bigint").alias("rated_cnt"),
        F.sum(star_sum_over()).alias("_s"),
        F.sum("star_rating_cnt_1").alias("_one"),
        F.sum("star_rating_cnt_5").alias("_five"),
        F.sum("helpful_votes_cnt").cast("bigint").alias("helpful_votes"),
        F.min(rated_day).alias("first_rated_day"),
        F.max(rated_day).alias("last_rated_day"))
    return per.select("product_id", "days_rated", "rated_cnt",
                      safe_ratio(F.col("_s"), F.col("rated_cnt")).alias("avg_stars"),
                      safe_ratio(F.col("_one"), F.col("rated_cnt")).alias("share_1_star"),
                      safe_ratio(F.col("_five"), F.col("rated_cnt")).alias("share_5_star"),
                      "helpful_votes", "first_rated_day", "last_rated_day")


def approx_distinct_reviewers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per category, with exact row counts."""
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy("product_category_code").agg(
                F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_reviewers"),
                F.count("*").alias("reviews")))


def approx_helpful_votes_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of helpful votes per star rating.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx("helpful_votes", [0.5, 0.9, 0.99], accuracy)
    return (fact.where(rated() & F.col("helpful_votes").isNotNull())
            .groupBy("star_rating").agg(F.count("*").alias("rows"), q.alias("_q"))
            .select("star_rating", "rows",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def frequent_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products drawing at least ``min_share`` of all reviews, with their share.

    Counts are combined per task before the shuffle, so even the hottest
    product costs one row per task; the shares are exact.
    """
    # One row per product, checkpointed so the fact is aggregated once for counts and total.
    per = (fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("n"))
           .checkpoint())
    total = per.agg(F.sum("n")).scalar()
    return (per.select("product_id", (F.col("n") / total).alias("est_share"))
            .where(F.col("est_share") >= min_share))


def sample_reviews_by_category(fact: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each review independently with probability ``fraction``.

    The draw is a seeded hash of the review id, so a rerun keeps the same
    reviews however the data is partitioned.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("review_id"), F.lit(seed)), F.lit(scale))
    return fact.where(draw < F.lit(int(round(fraction * scale)))).select("review_id", "product_category_code")


def helpful_vote_ratio_histogram(fact: DataFrame) -> DataFrame:
    """Distribution of the helpful share of votes in tenths, per star rating."""
    rows = fact.where(rated() & F.col("helpful_votes").isNotNull() & (F.col("total_votes") >= 1))
    bucket = F.least(F.floor(F.col("helpful_votes") * 10 / F.col("total_votes")), F.lit(10)).cast("int")
    per = rows.groupBy("star_rating", bucket.alias("bucket")).agg(F.count("*").alias("reviews"))
    # At most 5 x 11 rows: the per-star total is a window over a tiny result.
    w = Window.partitionBy("star_rating")
    return per.select("star_rating", "bucket", "reviews",
                      (F.col("reviews") / F.sum("reviews").over(w)).alias("share"))


# ----- DuckDB restatements over the landing tables, for checking on small data -------------

_FACT = f"({CURRENT_FACT_SQL})"
_MART = f"({rating_day_sql(CURRENT_FACT_SQL)})"
_STAR_SUM = " + ".join(f"{k} * star_rating_cnt_{k}" for k in range(1, 6))

RATING_BREAKDOWN_SQL = f"""
WITH f AS {_FACT},
g AS (
  SELECT 'verified_purchase' AS dimension, CAST(verified_purchase AS VARCHAR) AS value, star_rating FROM f
  UNION ALL SELECT 'marketplace', CAST(marketplace AS VARCHAR), star_rating FROM f
  UNION ALL SELECT 'product_category', CAST(product_category_code AS VARCHAR), star_rating FROM f)
SELECT dimension, value,
  CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated_cnt,
  avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars,
  CAST(count(*) FILTER (WHERE star_rating = 1) AS BIGINT) AS star_1,
  CAST(count(*) FILTER (WHERE star_rating = 2) AS BIGINT) AS star_2,
  CAST(count(*) FILTER (WHERE star_rating = 3) AS BIGINT) AS star_3,
  CAST(count(*) FILTER (WHERE star_rating = 4) AS BIGINT) AS star_4,
  CAST(count(*) FILTER (WHERE star_rating = 5) AS BIGINT) AS star_5
FROM g GROUP BY dimension, value
"""


def _trend_sql(unit: str) -> str:
    period = f"date_trunc('{unit}', cdate)"
    return f"""
WITH m AS {_MART},
d AS (SELECT CAST({period} AS DATE) AS p, sum(rating_cnt) AS r, sum({_STAR_SUM}) AS s
      FROM m WHERE cdate BETWEEN DATE '1995-01-01' AND DATE '2024-12-31' GROUP BY 1),
b AS (SELECT min(p) AS lo, max(p) AS hi FROM d WHERE r > 0),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 {unit.upper()})) AS DATE) AS p FROM b WHERE lo IS NOT NULL),
j AS (SELECT s.p, CAST(coalesce(d.r, 0) AS BIGINT) AS rating_cnt, CAST(coalesce(d.s, 0) AS BIGINT) AS star_sum
      FROM s LEFT JOIN d ON s.p = d.p)
SELECT {{period}}, rating_cnt,
       CASE WHEN rating_cnt = 0 THEN NULL ELSE star_sum / rating_cnt END AS avg_stars,
       CAST(rating_cnt - lag(rating_cnt) OVER (ORDER BY p) AS BIGINT) AS rating_cnt_change
FROM j
"""


RATING_TREND_SQL = _trend_sql("month").replace("{period}", "p AS month_start")
YEARLY_RATING_TREND_SQL = _trend_sql("year").replace("{period}", "CAST(year(p) AS SMALLINT) AS year")

RATING_HELPFULNESS_SQL = f"""
SELECT star_rating,
  CASE star_rating WHEN 1 THEN 'Very bad' WHEN 2 THEN 'Bad' WHEN 3 THEN 'Not good' WHEN 4 THEN 'Good'
                   WHEN 5 THEN 'VeryExcellent' END AS rating_title,
  CAST(count(*) AS BIGINT) AS reviews, CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes,
  CAST(sum(total_votes) AS BIGINT) AS total_votes,
  CASE WHEN sum(total_votes) = 0 THEN NULL ELSE sum(helpful_votes) / sum(total_votes) END AS helpful_ratio
FROM {_FACT} WHERE star_rating BETWEEN 1 AND 5 AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
GROUP BY star_rating
"""

REVIEWER_BEHAVIOUR_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products,
  CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated_reviews,
  avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars,
  count(*) FILTER (WHERE verified_purchase = 'Y') / count(*) AS verified_share,
  min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM {_FACT} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CATEGORY_MONTHLY_RATINGS_SQL = f"""
SELECT product_category_code, CAST(date_trunc('month', review_date) AS DATE) AS month_start,
  CAST(count(*) AS BIGINT) AS reviews,
  CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated_cnt,
  avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars,
  count(*) FILTER (WHERE verified_purchase = 'Y') / count(*) AS verified_share
FROM {_FACT} WHERE review_date IS NOT NULL GROUP BY 1, 2
"""

DAY_OF_WEEK_RATINGS_SQL = f"""
SELECT CAST(isodow(review_date) AS SMALLINT) AS day_of_week, dayname(review_date) AS day_of_week_name,
  CAST(count(*) AS BIGINT) AS reviews,
  CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated_cnt,
  avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars
FROM {_FACT} WHERE review_date BETWEEN DATE '1995-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
"""


def _gap_sql(flag: str, yes: str, no: str) -> str:
    return f"""
SELECT product_category_code,
  CAST(count(*) FILTER (WHERE {flag} = 'Y') AS BIGINT) AS {yes}_cnt,
  CAST(count(*) FILTER (WHERE {flag} = 'N') AS BIGINT) AS {no}_cnt,
  avg(star_rating) FILTER (WHERE {flag} = 'Y') AS {yes}_avg,
  avg(star_rating) FILTER (WHERE {flag} = 'N') AS {no}_avg,
  avg(star_rating) FILTER (WHERE {flag} = 'Y') - avg(star_rating) FILTER (WHERE {flag} = 'N') AS gap
FROM {_FACT} WHERE star_rating BETWEEN 1 AND 5 GROUP BY product_category_code
"""


VERIFIED_RATING_GAP_SQL = _gap_sql("verified_purchase", "verified", "unverified")
VINE_RATING_GAP_SQL = _gap_sql("vine", "vine", "other")

_PRODUCT_DAYS = f"""
(SELECT product_id, cdate, sum(rating_cnt) AS rated, sum({_STAR_SUM}) AS star_sum
 FROM {_MART} WHERE product_id IS NOT NULL GROUP BY product_id, cdate)
"""

PRODUCT_CUMULATIVE_RATINGS_SQL = f"""
SELECT product_id, cdate, CAST(rated AS BIGINT) AS day_rated,
  CAST(sum(rated) OVER w AS BIGINT) AS cum_rated,
  CASE WHEN sum(rated) OVER w = 0 THEN NULL ELSE sum(star_sum) OVER w / sum(rated) OVER w END AS cum_avg_stars
FROM {_PRODUCT_DAYS}
WINDOW w AS (PARTITION BY product_id ORDER BY cdate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PRODUCT_ROLLING_30_DAY_RATINGS_SQL = f"""
SELECT a.product_id, a.cdate, CAST(sum(b.rated) AS BIGINT) AS rated_30d,
  CASE WHEN sum(b.rated) = 0 THEN NULL ELSE sum(b.star_sum) / sum(b.rated) END AS avg_stars_30d
FROM {_PRODUCT_DAYS} a JOIN {_PRODUCT_DAYS} b
  ON a.product_id = b.product_id AND b.cdate BETWEEN a.cdate - INTERVAL 29 DAY AND a.cdate
GROUP BY a.product_id, a.cdate
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT product_category_code, CAST(rank AS INT) AS rank, product_id, rated_cnt, avg_stars FROM (
  SELECT product_category_code, product_id, rated_cnt, avg_stars,
         row_number() OVER (PARTITION BY product_category_code ORDER BY rated_cnt DESC, product_id ASC) AS rank
  FROM (SELECT product_category_code, product_id,
               CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated_cnt,
               avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars
        FROM {_FACT} WHERE product_id IS NOT NULL GROUP BY 1, 2) WHERE rated_cnt > 0)
WHERE rank <= 10
"""

TOP_REVIEWERS_SQL = f"""
SELECT CAST(rank AS INT) AS rank, customer_id, reviews, avg_stars FROM (
  SELECT customer_id, reviews, avg_stars, row_number() OVER (ORDER BY reviews DESC, customer_id ASC) AS rank
  FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS reviews,
               avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars
        FROM {_FACT} WHERE customer_id IS NOT NULL GROUP BY customer_id))
WHERE rank <= 100
"""

PRODUCT_RATING_VOLATILITY_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS rated_cnt, avg(star_rating) AS avg_stars,
  stddev_pop(star_rating) AS stddev_stars,
  count(*) FILTER (WHERE star_rating = 1) / count(*) AS share_1_star,
  count(*) FILTER (WHERE star_rating = 5) / count(*) AS share_5_star
FROM {_FACT} WHERE product_id IS NOT NULL AND star_rating BETWEEN 1 AND 5
GROUP BY product_id HAVING count(*) >= 20
"""

REVIEW_BURST_DAYS_SQL = f"""
WITH d AS (SELECT product_id, review_date AS cdate, count(*) AS reviews,
                  count(*) FILTER (WHERE star_rating = 1) AS one
           FROM {_FACT} WHERE product_id IS NOT NULL AND review_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT product_id, count(*) AS days, avg(reviews) AS mean_daily, stddev_pop(reviews) AS sd_daily
      FROM d GROUP BY product_id HAVING count(*) >= 30)
SELECT d.product_id, d.cdate, CAST(d.reviews AS BIGINT) AS reviews, s.mean_daily, s.sd_daily,
       d.one / d.reviews AS one_star_share
FROM d JOIN s USING (product_id) WHERE d.reviews > s.mean_daily + 3 * s.sd_daily
"""

MARKETPLACE_DAILY_VOLUME_SQL = f"""
SELECT marketplace, cdate, CAST(count(*) AS BIGINT) AS products, CAST(sum(rating_cnt) AS BIGINT) AS rated_cnt,
  CASE WHEN sum(rating_cnt) = 0 THEN NULL ELSE sum({_STAR_SUM}) / sum(rating_cnt) END AS avg_stars,
  CAST(sum(verified_purchase_cnt) AS BIGINT) AS verified_cnt
FROM {_MART} GROUP BY marketplace, cdate
"""

MONTHLY_PRODUCT_RATINGS_SQL = f"""
SELECT CAST(date_trunc('month', cdate) AS DATE) AS month_start, product_id, marketplace,
       CAST(count(*) AS BIGINT) AS active_days,
       {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in
                  [f"star_rating_cnt_{k}" for k in range(1, 6)] + [f"star_helpful_votes_cnt_{k}" for k in range(1, 6)]
                  + ["rating_cnt", "helpful_votes_cnt", "verified_purchase_cnt", "is_vine_member_cnt"])}
FROM {_MART} GROUP BY 1, 2, 3
"""

PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT product_id,
       CAST(count(DISTINCT cdate) FILTER (WHERE rating_cnt > 0) AS BIGINT) AS days_rated,
       CAST(sum(rating_cnt) AS BIGINT) AS rated_cnt,
       CASE WHEN sum(rating_cnt) = 0 THEN NULL ELSE sum({_STAR_SUM}) / sum(rating_cnt) END AS avg_stars,
       CASE WHEN sum(rating_cnt) = 0 THEN NULL ELSE sum(star_rating_cnt_1) / sum(rating_cnt) END AS share_1_star,
       CASE WHEN sum(rating_cnt) = 0 THEN NULL ELSE sum(star_rating_cnt_5) / sum(rating_cnt) END AS share_5_star,
       CAST(sum(helpful_votes_cnt) AS BIGINT) AS helpful_votes,
       min(cdate) FILTER (WHERE rating_cnt > 0) AS first_rated_day,
       max(cdate) FILTER (WHERE rating_cnt > 0) AS last_rated_day
FROM {_MART} WHERE product_id IS NOT NULL GROUP BY product_id
"""

HELPFUL_VOTE_RATIO_HISTOGRAM_SQL = f"""
WITH b AS (SELECT star_rating, CAST(least(floor(helpful_votes * 10 / total_votes), 10) AS INT) AS bucket
           FROM {_FACT} WHERE star_rating BETWEEN 1 AND 5 AND helpful_votes IS NOT NULL AND total_votes >= 1)
SELECT star_rating, bucket, CAST(count(*) AS BIGINT) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY star_rating) AS share
FROM b GROUP BY star_rating, bucket
"""
