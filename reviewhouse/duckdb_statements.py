"""DuckDB statements restating jobs, gathered by job name for checking on small data.

Each statement runs over the landing tables registered as views under their
names (``reviews``, ``countries``, ``category_presets``, ``sentiment_lexicon``,
``quality_checks``, ``review_votes``). The statements live beside the code they restate; this
module only names them. Jobs with approximate, random or time-stamped results
have no statement.
"""

from __future__ import annotations

from reviewhouse.operators import staging as S
from reviewhouse.operators.mart import rating_day_sql
from reviewhouse.plans import analyses as A
from reviewhouse.plans import batches as B
from reviewhouse.plans import history as H
from reviewhouse.plans import text as X
from reviewhouse.streaming.reader_votes import READER_VOTES_SQL

_REVIEWS_SQL = """
SELECT marketplace, CAST(customer_id AS BIGINT) AS customer_id, review_id, product_id,
       CAST(product_parent AS BIGINT) AS product_parent, product_title, CAST(star_rating AS SMALLINT) AS star_rating,
       CAST(helpful_votes AS INT) AS helpful_votes, CAST(total_votes AS INT) AS total_votes, vine, verified_purchase,
       review_headline, review_body, review_date, CAST(year AS SMALLINT) AS year, product_category,
       CAST(batch_id AS INT) AS batch_id, landed_at
FROM reviews
"""

_COUNTRY_ROWS_SQL = """
SELECT Continent_Name, Continent_Code, Country_Name, Two_Letter_Country_Code, Three_Letter_Country_Code,
       CAST(Country_Number AS INT) AS Country_Number FROM countries
"""

_MART_SQL = rating_day_sql(S.CURRENT_FACT_SQL)

# The mart had the last but one batch never landed.
WITHDRAWN_MART_SQL = f"""
WITH kept AS (SELECT * FROM reviews WHERE batch_id IS DISTINCT FROM (
    SELECT DISTINCT batch_id FROM reviews ORDER BY batch_id DESC LIMIT 1 OFFSET 1))
{rating_day_sql(S.CURRENT_FACT_SQL.replace("FROM reviews", "FROM kept"))}
"""

FACTS_ON_DATES_SQL = f"""
SELECT * FROM ({S.CURRENT_FACT_SQL})
WHERE review_date IN (SELECT review_date FROM reviews
                      WHERE batch_id = (SELECT max(batch_id) FROM reviews) AND review_date IS NOT NULL)
"""

COUNTRY_RATINGS_SQL = f"""
WITH d AS ({S.COUNTRIES_WITH_PLACEHOLDERS_SQL})
SELECT d.country_code, d.country_name, d.continent_name, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated_cnt,
       avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars
FROM ({S.CURRENT_FACT_SQL}) f JOIN d ON f.marketplace = d.country_code
GROUP BY d.country_code, d.country_name, d.continent_name
"""

INGEST_MODERATE_SQL = _REVIEWS_SQL + """
WHERE product_category IN (SELECT product_category FROM category_presets
                           WHERE preset = 'moderate' AND product_category IS NOT NULL)
"""

ORPHAN_COUNTS_SQL = f"""
WITH f AS ({S.CURRENT_FACT_SQL})
SELECT 'customer_id' AS fact_column, 'dds.dim_customer' AS dimension_table,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN ({S.DISTINCT_CUSTOMERS_SQL}))
            AS BIGINT) AS orphan_count FROM f
UNION ALL
SELECT 'product_id', 'dds.dim_product',
       CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
            (SELECT product_id FROM ({S.CURRENT_PRODUCTS_SQL}))) AS BIGINT) FROM f
"""

ROW_COUNTS_SQL = f"""
SELECT 'dds.dim_country' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({S.COUNTRIES_WITH_PLACEHOLDERS_SQL})
UNION ALL SELECT 'dds.dim_customer', count(*) FROM ({S.DISTINCT_CUSTOMERS_SQL})
UNION ALL SELECT 'dds.dim_product', count(*) FROM ({S.CURRENT_PRODUCTS_SQL})
UNION ALL SELECT 'dds.dim_product_category', count(*) FROM ({S.CATEGORY_DIMENSION_SQL})
UNION ALL SELECT 'dds.dim_rating', 5
UNION ALL SELECT 'dds.fct_review', count(*) FROM ({S.CURRENT_FACT_SQL})
UNION ALL SELECT 'dm.product_rating_day', count(*) FROM ({_MART_SQL})
"""

STAGE_REVIEW_BATCHES_SQL = f"""
WITH b AS (SELECT batch_id, count(*) AS review, count(DISTINCT customer_id) AS customer,
                  count(DISTINCT product_id) AS product, count(DISTINCT product_category) AS product_category,
                  count(DISTINCT upper(marketplace)) + max(CASE WHEN marketplace IS NULL THEN 1 ELSE 0 END)
                    AS marketplace,
                  CASE WHEN batch_id = (SELECT min(batch_id) FROM reviews)
                       THEN (SELECT count(*) FROM ({S.CLEAN_COUNTRIES_SQL})) ELSE 0 END AS country
           FROM reviews GROUP BY batch_id)
SELECT batch_id, entity, CAST(row_count AS BIGINT) AS row_count
FROM (UNPIVOT b ON review, customer, product, product_category, marketplace, country
      INTO NAME entity VALUE row_count)
"""


STREAM_ARRIVALS_BY_HOUR_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS TIMESTAMP) AS window_start,
       product_category, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_id_rows,
       CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_ids
FROM reviews GROUP BY 1, 2
"""

STREAM_LATE_REVIEW_ALERTS_SQL = """
SELECT review_id, CAST(batch_id AS INT) AS batch_id, product_id, review_date, landed_at,
       CAST(date_diff('day', review_date, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS INT) AS lateness_days
FROM (SELECT DISTINCT * FROM reviews)
WHERE review_date IS NOT NULL
  AND date_diff('day', review_date, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) > 365
"""

STREAM_CATEGORY_TOTALS_SQL = f"""
SELECT product_category_code, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated_cnt,
       avg(star_rating) FILTER (WHERE star_rating BETWEEN 1 AND 5) AS avg_stars,
       CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes
FROM ({S.CURRENT_FACT_SQL}) GROUP BY product_category_code
"""


def statements() -> dict[str, str]:
    """DuckDB statement per job name."""
    return {
        "read_reviews": _REVIEWS_SQL,
        "read_countries": _COUNTRY_ROWS_SQL,
        "working_zone_round_trip": _REVIEWS_SQL,
        "ingest_categories": INGEST_MODERATE_SQL,
        "review_facts": S.REVIEW_FACTS_SQL,
        "distinct_customers": S.DISTINCT_CUSTOMERS_SQL,
        "distinct_marketplaces": S.DISTINCT_MARKETPLACES_SQL,
        "product_categories": S.PRODUCT_CATEGORIES_SQL,
        "clean_countries": S.CLEAN_COUNTRIES_SQL,
        "latest_products": S.LATEST_PRODUCTS_SQL,
        "unknown_marketplaces": S.UNKNOWN_MARKETPLACES_SQL,
        "countries_with_placeholders": S.COUNTRIES_WITH_PLACEHOLDERS_SQL,
        "product_rating_day": _MART_SQL,
        "facts_on_dates": FACTS_ON_DATES_SQL,
        "upsert_reviews": S.CURRENT_FACT_SQL,
        "load_review_batches": S.CURRENT_FACT_SQL,
        "upsert_customers": S.DISTINCT_CUSTOMERS_SQL,
        "upsert_products": S.CURRENT_PRODUCTS_SQL,
        "upsert_categories": S.CATEGORY_DIMENSION_SQL,
        "upsert_countries": S.COUNTRIES_WITH_PLACEHOLDERS_SQL,
        "refresh_rating_mart": _MART_SQL,
        "stream_new_review_files": S.CURRENT_FACT_SQL,
        "stream_rating_mart": _MART_SQL,
        "stream_category_totals": STREAM_CATEGORY_TOTALS_SQL,
        "stream_arrivals_by_hour": STREAM_ARRIVALS_BY_HOUR_SQL,
        "stream_late_review_alerts": STREAM_LATE_REVIEW_ALERTS_SQL,
        "withdraw_batch": WITHDRAWN_MART_SQL,
        "rebuild_warehouse": rating_day_sql(S.REVIEW_FACTS_SQL),
        "orphan_counts": ORPHAN_COUNTS_SQL,
        "row_counts": ROW_COUNTS_SQL,
        "stage_review_batches": STAGE_REVIEW_BATCHES_SQL,
        "null_key_counts": B.NULL_KEY_COUNTS_SQL,
        "batch_change_summary": B.BATCH_CHANGE_SUMMARY_SQL,
        "batch_touched_dates": B.BATCH_TOUCHED_DATES_SQL,
        "replaced_review_changes": B.REPLACED_REVIEW_CHANGES_SQL,
        "late_arrivals": B.LATE_ARRIVALS_SQL,
        "invalid_review_rows": B.INVALID_REVIEW_ROWS_SQL,
        "customer_first_batch": B.CUSTOMER_FIRST_BATCH_SQL,
        "category_preset_sizes": B.CATEGORY_PRESET_SIZES_SQL,
        "marketplace_spellings": B.MARKETPLACE_SPELLINGS_SQL,
        "product_title_variants": B.PRODUCT_TITLE_VARIANTS_SQL,
        "product_history": H.PRODUCT_HISTORY_SQL,
        "review_star_extract": H.REVIEW_STAR_EXTRACT_SQL,
        "reviewer_retention": H.REVIEWER_RETENTION_SQL,
        "stream_reader_votes": READER_VOTES_SQL,
        "rating_breakdown": A.RATING_BREAKDOWN_SQL,
        "rating_trend": A.RATING_TREND_SQL,
        "yearly_rating_trend": A.YEARLY_RATING_TREND_SQL,
        "rating_helpfulness": A.RATING_HELPFULNESS_SQL,
        "reviewer_behaviour": A.REVIEWER_BEHAVIOUR_SQL,
        "country_ratings": COUNTRY_RATINGS_SQL,
        "category_monthly_ratings": A.CATEGORY_MONTHLY_RATINGS_SQL,
        "day_of_week_ratings": A.DAY_OF_WEEK_RATINGS_SQL,
        "verified_rating_gap": A.VERIFIED_RATING_GAP_SQL,
        "vine_rating_gap": A.VINE_RATING_GAP_SQL,
        "product_cumulative_ratings": A.PRODUCT_CUMULATIVE_RATINGS_SQL,
        "product_rolling_30_day_ratings": A.PRODUCT_ROLLING_30_DAY_RATINGS_SQL,
        "top_products_per_category": A.TOP_PRODUCTS_PER_CATEGORY_SQL,
        "top_reviewers": A.TOP_REVIEWERS_SQL,
        "product_rating_volatility": A.PRODUCT_RATING_VOLATILITY_SQL,
        "review_burst_days": A.REVIEW_BURST_DAYS_SQL,
        "marketplace_daily_volume": A.MARKETPLACE_DAILY_VOLUME_SQL,
        "helpful_vote_ratio_histogram": A.HELPFUL_VOTE_RATIO_HISTOGRAM_SQL,
        "monthly_product_ratings": A.MONTHLY_PRODUCT_RATINGS_SQL,
        "product_rating_summary": A.PRODUCT_RATING_SUMMARY_SQL,
        "review_length_by_rating": X.REVIEW_LENGTH_BY_RATING_SQL,
        "duplicate_review_bodies": X.DUPLICATE_REVIEW_BODIES_SQL,
        "headline_top_words": X.HEADLINE_TOP_WORDS_SQL,
        "review_sentiment": X.REVIEW_SENTIMENT_SQL,
        "sentiment_star_disagreement": X.SENTIMENT_STAR_DISAGREEMENT_SQL,
    }
