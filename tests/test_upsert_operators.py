"""Pure upsert operators applied batch by batch equal the direct end state."""

from pyspark.sql import functions as F

from reviewhouse.operators import upsert as U
from reviewhouse.operators.mart import product_rating_day
from reviewhouse.operators.staging import (
    clean_countries,
    countries_with_placeholders,
    current_fact,
    distinct_customers,
    distinct_marketplaces,
    fact_rows,
    keep_latest_review,
    latest_products,
    product_categories,
)
from reviewhouse.plans.batches import batch_touched_dates, current_products
from reviewhouse.sources.landing import LandingArea, read_countries, read_reviews
from tests.helpers import spark_rows


def test_operators_batch_by_batch(spark, small):
    area = LandingArea.at(small)
    reviews = read_reviews(spark, area.reviews).where(F.col("batch_id") <= 4).cache()
    countries = clean_countries(read_countries(spark, area.countries))
    empty = reviews.limit(0)
    fact = fact_rows(empty)
    mart = product_rating_day(fact)
    customers = distinct_customers(empty)
    products = latest_products(empty, dated=True).withColumn("batch_id", F.lit(0))
    categories = product_categories(empty).where("category_code IS NOT NULL")
    dim_countries = countries.limit(0)
    touched = batch_touched_dates(reviews).cache()
    for b in range(1, 5):
        batch = reviews.where(F.col("batch_id") == b)
        fact = U.upsert_reviews(fact, keep_latest_review(fact_rows(batch))).cache()
        mart = U.refresh_rating_mart(mart, fact, touched.where(F.col("batch_id") == b)).cache()
        customers = U.upsert_customers(customers, distinct_customers(batch))
        products = U.upsert_products(products, latest_products(batch, dated=True).withColumn("batch_id", F.lit(b)))
        categories = U.upsert_categories(categories, product_categories(batch))
        dim_countries = U.upsert_countries(dim_countries, countries if b == 1 else None,
                                           distinct_marketplaces(batch))
    final = current_fact(reviews)
    assert spark_rows(fact.drop("batch_id")) == spark_rows(final)
    assert spark_rows(mart) == spark_rows(product_rating_day(final))
    assert spark_rows(customers) == spark_rows(distinct_customers(reviews))
    assert spark_rows(products.drop("batch_id", "review_date")) == spark_rows(current_products(reviews))
    assert spark_rows(categories) == spark_rows(product_categories(reviews))
    assert spark_rows(dim_countries) == spark_rows(countries_with_placeholders(countries, distinct_marketplaces(reviews)))
