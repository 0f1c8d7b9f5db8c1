"""The warehouse registered in the session catalog."""

import tempfile

from pyspark.sql import functions as F

from reviewhouse.plans.catalog import create_warehouse, publish, replace_table
from reviewhouse.plans.warehouse import load_review_batches
from reviewhouse.sources.landing import LandingArea, read_countries, read_reviews, read_table
from tests.helpers import spark_rows


def test_catalog_tables_follow_the_loads(spark, small):
    area = LandingArea.at(small)
    reviews = read_reviews(spark, area.reviews).where(F.col("batch_id") <= 3)
    wh = create_warehouse(spark, tempfile.mkdtemp(prefix="wh-"), reset=True)
    names = {f"{t.namespace[0]}.{t.name}" for ns in ["stg", "dds", "dm", "etl"] for t in spark.catalog.listTables(ns)}
    assert len(names) == 15
    assert spark.sql("SELECT count(*) FROM dds.fct_review").first()[0] == 0
    assert spark.sql("SELECT count(*) FROM dds.dim_calendar").first()[0] == 10958
    wh.compact_every = 3
    load_review_batches(wh, reviews, read_countries(spark, area.countries), read_table(spark, area.quality_checks))
    assert wh._fact_layout() == (1, [2, 3])
    assert spark_rows(spark.table("dds.fct_review")) == spark_rows(wh.fact())
    assert spark_rows(spark.table("dm.product_rating_day")) == spark_rows(wh.mart())
    assert spark_rows(spark.table("dds.dim_product")) == spark_rows(wh.dimension("dim_product"))
    assert spark.table("etl.check_dq").count() == wh.quality_log().count()
    publish(wh)
    categories = spark.createDataFrame([("Gift_Card", "Gift Card")], "category_code string, category_name string")
    replace_table(categories, "stg.product_category")
    assert spark_rows(spark.table("stg.product_category")) == [("Gift_Card", "Gift Card")]
