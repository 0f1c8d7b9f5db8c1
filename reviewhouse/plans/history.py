"""How the warehouse changes over landing batches, and its wide extract for reporting tools.

All of these read the landed rows at once: a version of a review, a product or
a mart row is valid from the batch that began it until the batch that began
the next one, so no batch has to be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions.columns import is_yes, rated
from reviewhouse.operators.generated import CALENDAR_END, CALENDAR_START, RATING_LABELS
from reviewhouse.operators.mart import rating_day_sql
from reviewhouse.operators.sizing import broadcast_if_small
from reviewhouse.operators.staging import (
    CATEGORY_DIMENSION_SQL,
    COUNTRIES_WITH_PLACEHOLDERS_SQL,
    CURRENT_FACT_SQL,
    CURRENT_PRODUCTS_SQL,
    REVIEW_TEXTS,
    fact_rows,
    keep_first,
    product_order,
    review_order,
)
from reviewhouse.sources.schemas import MART_COLUMNS

MART_KEYS, MART_MEASURES = MART_COLUMNS[:3], MART_COLUMNS[3:]


def product_history(reviews: DataFrame) -> DataFrame:
    """Every version of each product's attributes, with the batches that began and ended it.

    A batch carries the attributes of its newest review of the product. Only a
    difference from the version before, NULLs included, begins a new one.
    """
    rows = (reviews.where(F.col("product_id").isNotNull())
            .select("product_id", "batch_id", "product_parent", "product_title",
                    F.col("product_category").alias("category_code"), "review_date"))
    carried = keep_first(rows, ["product_id", "batch_id"], product_order())
    batches = Window.partitionBy("product_id").orderBy("batch_id")
    attributes = F.struct("product_parent", "product_title", "category_code")
    begun = (carried.withColumn("before", F.lag(attributes).over(batches))
             .where(~attributes.eqNullSafe(F.col("before"))))
    return begun.select("product_id", F.row_number().over(batches).alias("version"), "product_parent", "product_title",
                        "category_code", F.col("batch_id").alias("from_batch"),
                        F.lead("batch_id").over(batches).alias("until_batch"))


def mart_change_feed(reviews: DataFrame) -> DataFrame:
    """The daily mart rows that each batch inserts, updates or deletes.

    A review's version adds to its mart row in the batch that brings it and is
    taken off again in the batch that replaces it. Running totals of these
    movements are the mart row after each batch, so the work follows the
    landed rows, not batches times mart rows. A sum of votes is NULL while none
    of its votes is known, as in the mart itself.
    """
    rows = fact_rows(reviews).drop(*REVIEW_TEXTS)
    kept = keep_first(rows, ["review_id", "batch_id"], review_order(False, rows.columns))
    replaced = F.lead("batch_id").over(Window.partitionBy("review_id").orderBy("batch_id"))
    moves = (kept.withColumn("replaced", replaced).where(F.col("review_date").isNotNull())
             .withColumn("move", F.explode(F.array(F.struct(F.col("batch_id").alias("at"), F.lit(1).alias("sign")),
                                                   F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")))))
             .where("move.at IS NOT NULL"))

    star, votes, sign = F.col("star_rating"), F.col("helpful_votes"), F.col("move.sign")
    counted = {f"star_rating_cnt_{k}": star == k for k in range(1, 6)} | {
        "rating_cnt": rated(star), "verified_purchase_cnt": is_yes("verified_purchase"), "is_vine_member_cnt": is_yes("vine")}
    summed = {f"star_helpful_votes_cnt_{k}": F.when(star == k, votes).otherwise(F.lit(0)) for k in range(1, 6)} | {
        "helpful_votes_cnt": votes}
    moved = (moves.groupBy(F.col("review_date").alias("cdate"), "product_id", "marketplace",
                           F.col("move.at").alias("batch_id"))
             .agg(F.sum(sign).alias("reviews"),
                  *[F.sum(F.when(cond, sign).otherwise(0)).alias(name) for name, cond in counted.items()],
                  *[F.coalesce(F.sum(sign * value), F.lit(0)).alias(name) for name, value in summed.items()],
                  *[F.sum(F.when(value.isNotNull(), sign).otherwise(0)).alias(f"known_{name}")
                    for name, value in summed.items()]))

    batches = Window.partitionBy(*MART_KEYS).orderBy("batch_id")
    so_far = batches.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> F.Column:
        value = F.sum(name).over(so_far)
        return F.when(F.sum(f"known_{name}").over(so_far) > 0, value) if name in summed else value

    states = moved.select("batch_id", *MART_KEYS, (F.sum("reviews").over(so_far) > 0).alias("present"),
                          F.struct(*[total(m).alias(m) for m in MART_MEASURES]).alias("after"))
    compared = (states.withColumn("was_present", F.lag("present", 1, False).over(batches))
                .withColumn("before", F.lag("after").over(batches)))
    present, was_present = F.col("present"), F.col("was_present")
    change = (F.when(present & ~was_present, "insert").when(~present & was_present, "delete")
              .when(present & ~F.col("after").eqNullSafe(F.col("before")), "update"))
    return (compared.withColumn("change", change).where("change IS NOT NULL")
            .select("batch_id", *MART_KEYS, "change",
                    *[F.when(present, F.col(f"after.{m}")).alias(m) for m in MART_MEASURES]))


def reviewer_retention(fact: DataFrame) -> DataFrame:
    """How many reviewers of each starting year write again in the years after it.

    Reviews outside the calendar and without a reviewer are left out.
    """
    years = (fact.where(F.col("customer_id").isNotNull() & F.col("review_date").between(CALENDAR_START, CALENDAR_END))
             .select("customer_id", F.year("review_date").alias("year")).distinct())
    started = F.min("year").over(Window.partitionBy("customer_id"))
    active = (years.withColumn("cohort", started)
              .groupBy(F.col("cohort").cast("smallint").alias("cohort_year"),
                       (F.col("year") - F.col("cohort")).alias("years_since"))
              .agg(F.count("*").alias("active_reviewers")))
    # Everyone is active in the year they start.
    size = F.max("active_reviewers").over(Window.partitionBy("cohort_year"))
    return active.withColumn("cohort_size", size).select(
        "cohort_year", "years_since", "cohort_size", "active_reviewers",
        (F.col("active_reviewers") / F.col("cohort_size")).alias("retention"))


def review_star_extract(fact: DataFrame, products: DataFrame, categories: DataFrame, countries: DataFrame,
                        ratings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact row with the attributes of its dimensions; NULL where a dimension has no such key.

    Products with over a thousandth of the reviews, a thousand at most, are
    sent to every task. The other products are joined by shuffle, in which
    reviews that need no such product are spread by their own id.
    """
    counts = fact.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("n"))
    frequent = F.broadcast(counts.where(F.col("n") > fact.agg(F.count("*")).scalar() / 1000).select("product_id"))
    near = products.join(frequent, "product_id", "left_semi").select(
        F.col("product_id").alias("near_id"), F.struct("product_parent", "product_title").alias("near"))
    far = products.join(frequent, "product_id", "left_anti").select(
        F.col("product_id").alias("far_id"), F.struct("product_parent", "product_title").alias("far"))
    rows = fact.join(F.broadcast(near), F.col("product_id") == F.col("near_id"), "left")
    rows = rows.withColumn("is_far", F.col("near_id").isNull() & F.col("product_id").isNotNull())
    rows = rows.join(far, (F.when(F.col("is_far"), F.col("product_id")).otherwise(F.col("review_id")) == F.col("far_id"))
                     & F.col("is_far"), "left").withColumn("product", F.coalesce("near", "far"))

    country = broadcast_if_small(countries.select("country_code", "country_name", "continent_name"))
    category = broadcast_if_small(categories.select("category_code", "category_name"))
    days = F.broadcast(calendar.select("cdate", "day_of_week_name", "month_name", "year"))
    return (rows.join(country, F.col("marketplace") == F.col("country_code"), "left")
            .join(category, F.col("product_category_code") == F.col("category_code"), "left")
            .join(F.broadcast(ratings), "star_rating", "left")
            .join(days, F.col("review_date") == F.col("cdate"), "left")
            .select("review_id", "review_date", "day_of_week_name", "month_name", "year", "marketplace", "country_name",
                    "continent_name", "customer_id", "product_id", "product.product_parent", "product.product_title",
                    "product_category_code", "category_name", "star_rating", "rating_title", "helpful_votes",
                    "total_votes", "vine", "verified_purchase"))


# ----- DuckDB restatements over the landing tables, for checking on small data -------------

PRODUCT_HISTORY_SQL = """
WITH carried AS (
  SELECT product_id, batch_id, product_parent, product_title, product_category AS category_code
  FROM reviews WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, batch_id ORDER BY review_date DESC NULLS LAST,
    product_parent ASC NULLS LAST, product_title ASC NULLS LAST, product_category ASC NULLS LAST) = 1),
begun AS (
  SELECT * FROM carried
  WINDOW w AS (PARTITION BY product_id ORDER BY batch_id)
  QUALIFY lag(batch_id) OVER w IS NULL OR lag(product_parent) OVER w IS DISTINCT FROM product_parent
    OR lag(product_title) OVER w IS DISTINCT FROM product_title OR lag(category_code) OVER w IS DISTINCT FROM category_code)
SELECT product_id, CAST(row_number() OVER w AS INT) AS version, CAST(product_parent AS BIGINT) AS product_parent,
       product_title, category_code, CAST(batch_id AS INT) AS from_batch, CAST(lead(batch_id) OVER w AS INT) AS until_batch
FROM begun WINDOW w AS (PARTITION BY product_id ORDER BY batch_id)
"""

REVIEWER_RETENTION_SQL = f"""
WITH y AS (SELECT DISTINCT customer_id, year(review_date) AS y FROM ({CURRENT_FACT_SQL})
           WHERE customer_id IS NOT NULL AND review_date BETWEEN DATE '1995-01-01' AND DATE '2024-12-31'),
c AS (SELECT customer_id, min(y) AS cohort FROM y GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT CAST(cohort AS SMALLINT) AS cohort_year, CAST(y - cohort AS INT) AS years_since, size AS cohort_size,
       count(*) AS active_reviewers, count(*) / size AS retention
FROM y JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, y, size
"""

REVIEW_STAR_EXTRACT_SQL = f"""
SELECT review_id, review_date,
       CASE WHEN review_date BETWEEN DATE '1995-01-01' AND DATE '2024-12-31' THEN dayname(review_date) END AS day_of_week_name,
       CASE WHEN review_date BETWEEN DATE '1995-01-01' AND DATE '2024-12-31' THEN monthname(review_date) END AS month_name,
       CASE WHEN review_date BETWEEN DATE '1995-01-01' AND DATE '2024-12-31' THEN year(review_date) END AS year,
       marketplace, country_name, continent_name, customer_id, f.product_id, product_parent, product_title,
       product_category_code, category_name, star_rating, {RATING_LABELS}[star_rating] AS rating_title, helpful_votes,
       total_votes, vine, verified_purchase
FROM ({CURRENT_FACT_SQL}) f LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON f.product_id = p.product_id
LEFT JOIN ({CATEGORY_DIMENSION_SQL}) c ON product_category_code = c.category_code
LEFT JOIN ({COUNTRIES_WITH_PLACEHOLDERS_SQL}) d ON marketplace = country_code
"""


def mart_after_sql(batch: int) -> str:
    """The daily mart once all batches up to ``batch`` are applied."""
    return rating_day_sql(CURRENT_FACT_SQL.replace("FROM reviews WHERE", f"FROM reviews WHERE batch_id <= {batch} AND"))
