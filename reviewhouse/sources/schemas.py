"""Fixed column orders and types of the landed inputs and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed review columns in staging order, with their staging types.
REVIEW_COLUMNS = [
    ("marketplace", T.StringType()),
    ("customer_id", T.LongType()),
    ("review_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_parent", T.LongType()),
    ("product_title", T.StringType()),
    ("star_rating", T.ShortType()),
    ("helpful_votes", T.IntegerType()),
    ("total_votes", T.IntegerType()),
    ("vine", T.StringType()),
    ("verified_purchase", T.StringType()),
    ("review_headline", T.StringType()),
    ("review_body", T.StringType()),
    ("review_date", T.DateType()),
    ("year", T.ShortType()),
    ("product_category", T.StringType()),
]

# Landing metadata carried with every landed row.
LANDING_COLUMNS = [
    ("batch_id", T.IntegerType()),
    ("landed_at", T.TimestampType()),
]

REVIEW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REVIEW_COLUMNS + LANDING_COLUMNS])

COUNTRY_SCHEMA = T.StructType([
    T.StructField("Continent_Name", T.StringType(), True),
    T.StructField("Continent_Code", T.StringType(), True),
    T.StructField("Country_Name", T.StringType(), True),
    T.StructField("Two_Letter_Country_Code", T.StringType(), True),
    T.StructField("Three_Letter_Country_Code", T.StringType(), True),
    T.StructField("Country_Number", T.IntegerType(), True),
])

# The review fact, in table order.
FACT_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_category_code",
    "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
    "review_headline", "review_body", "review_date",
]

# Daily ratings mart: key columns, then the fourteen measures.
MART_KEY = ["cdate", "product_id", "marketplace"]
MART_MEASURES = (
    [f"star_rating_cnt_{k}" for k in range(1, 6)]
    + [f"star_helpful_votes_cnt_{k}" for k in range(1, 6)]
    + ["rating_cnt", "helpful_votes_cnt", "verified_purchase_cnt", "is_vine_member_cnt"]
)
MART_COLUMNS = MART_KEY + MART_MEASURES

# Stored fact: the fact columns, the batch that loaded the row, and the year partition.
FACT_TABLE_SCHEMA = T.StructType([
    T.StructField("marketplace", T.StringType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("review_id", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("product_category_code", T.StringType(), True),
    T.StructField("star_rating", T.ShortType(), True),
    T.StructField("helpful_votes", T.IntegerType(), True),
    T.StructField("total_votes", T.IntegerType(), True),
    T.StructField("vine", T.StringType(), True),
    T.StructField("verified_purchase", T.StringType(), True),
    T.StructField("review_headline", T.StringType(), True),
    T.StructField("review_body", T.StringType(), True),
    T.StructField("review_date", T.DateType(), True),
    T.StructField("batch_id", T.IntegerType(), True),
    T.StructField("review_year", T.IntegerType(), True),
])

# Stored mart: key, measures (all bigint) and the year partition.
MART_TABLE_SCHEMA = T.StructType(
    [T.StructField("cdate", T.DateType(), True), T.StructField("product_id", T.StringType(), True),
     T.StructField("marketplace", T.StringType(), True)]
    + [T.StructField(m, T.LongType(), True) for m in MART_MEASURES]
    + [T.StructField("year", T.IntegerType(), True)]
)

DIM_PRODUCT_COLUMNS = ["product_id", "product_parent", "product_title", "category_code"]
DIM_COUNTRY_COLUMNS = ["country_code", "country_name", "continent_code", "continent_name"]
DIM_CATEGORY_COLUMNS = ["category_code", "category_name"]

QUALITY_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("batch_id", T.IntegerType(), True),
    T.StructField("check_id", T.IntegerType(), True),
    T.StructField("cdate", T.TimestampType(), True),
    T.StructField("check_type", T.ShortType(), True),
    T.StructField("check_name", T.StringType(), True),
    T.StructField("query", T.StringType(), True),
    T.StructField("param", T.StringType(), True),
    T.StructField("row_number", T.LongType(), True),
])
