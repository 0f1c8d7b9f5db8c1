"""Staging entity sets cut from landed reviews and the country list.

Each function is a pure transformation; nothing here reads or writes storage.
"Keep one row per key" always uses a total order so that reruns pick the same
row: Spark evaluates ``row_number`` with a partial per-task limit before the
shuffle (``WindowGroupLimit``), so a hot key ships one row per task, not all
of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.sources.schemas import FACT_COLUMNS


REVIEW_TEXTS = ["review_headline", "review_body"]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def distinct_customers(reviews: DataFrame) -> DataFrame:
    """Distinct non-NULL reviewer ids."""
    return reviews.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def distinct_marketplaces(reviews: DataFrame) -> DataFrame:
    """Distinct upper-cased marketplace codes, untrimmed; NULL kept as one row."""
    return reviews.select(F.upper("marketplace").alias("marketplace_code")).distinct()


def category_name(code: str | Column) -> Column:
    """Readable category name: every underscore becomes a space."""
    c = F.col(code) if isinstance(code, str) else code
    return F.regexp_replace(c, "_", " ")


def product_categories(reviews: DataFrame) -> DataFrame:
    """Distinct product categories with their readable name (NULL kept)."""
    return (reviews.select(F.col("product_category").alias("category_code")).distinct()
            .withColumn("category_name", category_name("category_code")))


def clean_countries(countries: DataFrame) -> DataFrame:
    """One country per upper-cased two-letter code.

    NULL codes are dropped; per code the record with the smallest country
    name, then continent code, then continent name (NULLs last) is kept.
    """
    rows = (countries.where(F.col("Two_Letter_Country_Code").isNotNull())
            .select(F.upper("Two_Letter_Country_Code").alias("country_code"),
                    F.col("Country_Name").alias("country_name"),
                    F.col("Continent_Code").alias("continent_code"),
                    F.col("Continent_Name").alias("continent_name")))
    return keep_first(rows, ["country_code"], [
        F.col("country_name").asc_nulls_last(),
        F.col("continent_code").asc_nulls_last(),
        F.col("continent_name").asc_nulls_last(),
    ])


def product_order() -> list[Column]:
    """Order of a product's versions within a batch: the newest, then the smallest attributes."""
    return [F.col("review_date").desc_nulls_last(), F.col("product_parent").asc_nulls_last(),
            F.col("product_title").asc_nulls_last(), F.col("category_code").asc_nulls_last()]


def latest_products(reviews: DataFrame, dated: bool = False) -> DataFrame:
    """Each product's attributes from its newest review within ``reviews``, with its date if ``dated``.

    Ties on the date fall to the smallest parent, title and category.
    """
    rows = (reviews.where(F.col("product_id").isNotNull())
            .select("product_id", "product_parent", "product_title",
                    F.col("product_category").alias("category_code"), "review_date"))
    picked = keep_first(rows, ["product_id"], product_order())
    return picked if dated else picked.drop("review_date")


def unknown_marketplaces(marketplaces: DataFrame, countries: DataFrame) -> DataFrame:
    """Marketplace codes (non-NULL) with no equal ``country_code``.

    ``marketplaces`` has ``marketplace_code``; ``countries`` has
    ``country_code``. The country side is one row per code of a fixed list,
    so it is broadcast.
    """
    codes = countries.select("country_code").where(F.col("country_code").isNotNull())
    return (marketplaces.where(F.col("marketplace_code").isNotNull())
            .join(F.broadcast(codes), F.col("marketplace_code") == F.col("country_code"), "left_anti"))


def placeholder_countries(codes: DataFrame) -> DataFrame:
    """Placeholder dimension rows ``(code, 'None', NULL, NULL)`` for unknown codes."""
    return codes.select(
        F.col("marketplace_code").alias("country_code"),
        F.lit("None").alias("country_name"),
        F.lit(None).cast("string").alias("continent_code"),
        F.lit(None).cast("string").alias("continent_name"),
    )


def countries_with_placeholders(countries: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Cleaned countries plus a placeholder for every marketplace without a country.

    ``countries`` are cleaned country rows (one per code), ``marketplaces``
    has ``marketplace_code``. Real countries always win, since placeholders are
    only made for codes absent from ``countries``.
    """
    missing = unknown_marketplaces(marketplaces.distinct(), countries)
    return countries.unionByName(placeholder_countries(missing))


def fact_rows(reviews: DataFrame, keep_batch: bool = True) -> DataFrame:
    """Project landed rows to fact columns (plus ``batch_id`` when kept).

    NULL review ids are dropped; the marketplace is upper-cased (not trimmed)
    and the category becomes ``product_category_code``.
    """
    cols = [
        F.upper("marketplace").alias("marketplace"), "customer_id", "review_id", "product_id",
        F.col("product_category").alias("product_category_code"), "star_rating", "helpful_votes",
        "total_votes", "vine", "verified_purchase", "review_headline", "review_body", "review_date",
    ]
    if keep_batch:
        cols.append("batch_id")
    return reviews.where(F.col("review_id").isNotNull()).select(*cols)


def review_order(by_batch: bool, columns: list[str] = FACT_COLUMNS) -> list[Column]:
    """Total order deciding which row of a review id is kept.

    Highest batch first (when batches count), then the newest date, then the
    smallest value of each other fact column among ``columns``, in table order,
    NULLs last.
    """
    order = [F.col("batch_id").desc()] if by_batch else []
    order.append(F.col("review_date").desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in FACT_COLUMNS
              if c in columns and c not in ("review_id", "review_date")]
    return order


def keep_latest_review(rows: DataFrame, by_batch: bool = True) -> DataFrame:
    """One row per ``review_id`` of fact-shaped rows, by :func:`review_order`."""
    return keep_first(rows, ["review_id"], review_order(by_batch, rows.columns))


def review_facts(reviews: DataFrame) -> DataFrame:
    """Fact rows of landed reviews taken as one batch: one row per review id."""
    return keep_latest_review(fact_rows(reviews, keep_batch=False), by_batch=False).select(*FACT_COLUMNS)


def current_ratings(reviews: DataFrame) -> DataFrame:
    """The current fact without headline and body, which are neither read nor shuffled.

    The texts come last in the order that picks a review's row: rows still
    tied before them agree in every other column, so any of them will do.
    """
    rows = fact_rows(reviews).drop(*REVIEW_TEXTS)
    return keep_latest_review(rows).drop("batch_id")


def current_fact(reviews: DataFrame, keep_batch: bool = False) -> DataFrame:
    """The review fact after applying every landed batch in order.

    Applying batches one by one, each replacing whole rows by review id, ends
    with the kept row of the highest batch carrying each id. This computes that
    end state directly with one shuffle on ``review_id``.
    """
    kept = keep_latest_review(fact_rows(reviews, keep_batch=True), by_batch=True)
    return kept if keep_batch else kept.select(*FACT_COLUMNS)


# ----- DuckDB restatements over the landing tables, for checking on small data -------------

_TIE_BREAK_SQL = ("upper(marketplace) ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, "
                  "product_category ASC NULLS LAST, star_rating ASC NULLS LAST, helpful_votes ASC NULLS LAST, "
                  "total_votes ASC NULLS LAST, vine ASC NULLS LAST, verified_purchase ASC NULLS LAST, "
                  "review_headline ASC NULLS LAST, review_body ASC NULLS LAST")

_FACT_SELECT_SQL = ("marketplace, customer_id, review_id, product_id, product_category_code, star_rating, "
                    "helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date")

# The fact after applying every batch in order: per id, the kept row of the highest batch.
CURRENT_FACT_SQL = f"""
SELECT {_FACT_SELECT_SQL} FROM (
  SELECT upper(marketplace) AS marketplace, customer_id, review_id, product_id,
         product_category AS product_category_code, star_rating, helpful_votes, total_votes, vine,
         verified_purchase, review_headline, review_body, review_date,
         row_number() OVER (PARTITION BY review_id ORDER BY batch_id DESC, review_date DESC NULLS LAST,
                            {_TIE_BREAK_SQL}) AS rn
  FROM reviews WHERE review_id IS NOT NULL) WHERE rn = 1
"""

# All landed rows taken as one batch: per id, the newest row, then the fixed column order.
REVIEW_FACTS_SQL = f"""
SELECT {_FACT_SELECT_SQL} FROM (
  SELECT upper(marketplace) AS marketplace, customer_id, review_id, product_id,
         product_category AS product_category_code, star_rating, helpful_votes, total_votes, vine,
         verified_purchase, review_headline, review_body, review_date,
         row_number() OVER (PARTITION BY review_id ORDER BY review_date DESC NULLS LAST, {_TIE_BREAK_SQL}) AS rn
  FROM reviews WHERE review_id IS NOT NULL) WHERE rn = 1
"""

DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT customer_id FROM reviews WHERE customer_id IS NOT NULL"

DISTINCT_MARKETPLACES_SQL = "SELECT DISTINCT upper(marketplace) AS marketplace_code FROM reviews"

PRODUCT_CATEGORIES_SQL = """
SELECT category_code, replace(category_code, '_', ' ') AS category_name
FROM (SELECT DISTINCT product_category AS category_code FROM reviews)
"""

CLEAN_COUNTRIES_SQL = """
SELECT country_code, country_name, continent_code, continent_name FROM (
  SELECT upper(Two_Letter_Country_Code) AS country_code, Country_Name AS country_name,
         Continent_Code AS continent_code, Continent_Name AS continent_name,
         row_number() OVER (PARTITION BY upper(Two_Letter_Country_Code)
                            ORDER BY Country_Name ASC NULLS LAST, Continent_Code ASC NULLS LAST,
                                     Continent_Name ASC NULLS LAST) AS rn
  FROM countries WHERE Two_Letter_Country_Code IS NOT NULL) WHERE rn = 1
"""

LATEST_PRODUCTS_SQL = """
SELECT product_id, product_parent, product_title, category_code FROM (
  SELECT product_id, product_parent, product_title, product_category AS category_code,
         row_number() OVER (PARTITION BY product_id ORDER BY review_date DESC NULLS LAST,
                            product_parent ASC NULLS LAST, product_title ASC NULLS LAST,
                            product_category ASC NULLS LAST) AS rn
  FROM reviews WHERE product_id IS NOT NULL) WHERE rn = 1
"""

# Product dimension after all batches: the newest row within the highest batch of each product.
CURRENT_PRODUCTS_SQL = """
SELECT product_id, product_parent, product_title, category_code FROM (
  SELECT product_id, product_parent, product_title, product_category AS category_code,
         row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC, review_date DESC NULLS LAST,
                            product_parent ASC NULLS LAST, product_title ASC NULLS LAST,
                            product_category ASC NULLS LAST) AS rn
  FROM reviews WHERE product_id IS NOT NULL) WHERE rn = 1
"""

UNKNOWN_MARKETPLACES_SQL = f"""
SELECT DISTINCT upper(marketplace) AS marketplace_code FROM reviews
WHERE marketplace IS NOT NULL
  AND upper(marketplace) NOT IN (SELECT country_code FROM ({CLEAN_COUNTRIES_SQL}))
"""

COUNTRIES_WITH_PLACEHOLDERS_SQL = f"""
SELECT * FROM ({CLEAN_COUNTRIES_SQL})
UNION ALL
SELECT marketplace_code AS country_code, 'None' AS country_name, CAST(NULL AS VARCHAR) AS continent_code,
       CAST(NULL AS VARCHAR) AS continent_name
FROM ({UNKNOWN_MARKETPLACES_SQL})
"""

CATEGORY_DIMENSION_SQL = """
SELECT category_code, replace(category_code, '_', ' ') AS category_name
FROM (SELECT DISTINCT product_category AS category_code FROM reviews WHERE product_category IS NOT NULL)
"""
