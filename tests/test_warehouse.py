"""Batch-by-batch warehouse loads: golden batches, replays, restarts and rebuild equality."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewhouse.operators.mart import product_rating_day
from reviewhouse.operators.quality import orphan_count, run_checks
from reviewhouse.operators.staging import current_fact
from reviewhouse.plans.catalog import create_warehouse
from reviewhouse.plans.warehouse import DIMENSIONS, Warehouse, declared_checks, load_monthly_feed, load_review_batches
from reviewhouse.sources import storage
from reviewhouse.sources.landing import LandingArea, read_countries, read_reviews, read_table
from reviewhouse.sources.schemas import COUNTRY_SCHEMA, REVIEW_SCHEMA
from reviewhouse.streaming.warehouse_stream import load_micro_batch
from tests.helpers import shuffled_rows, spark_rows

D = dt.date
TS = dt.datetime(2016, 1, 4, 1, 0, 0)


def review(batch, rid, mp, cust, prod, title, cat, stars, votes, vine, vp, day):
    return (mp, cust, rid, prod, None, title, stars, votes, None, vine, vp, None, None, day,
            day.year if day else None, cat, batch, TS)


# Hand-made review batches; every value is invented for the test.
GOLDEN = [
    review(1, "r1", "US", 1, "p1", "Old", "Gift_Card", 5, 3, "N", "Y", D(2015, 1, 1)),
    review(1, "r1", "US", 1, "p1", "Old", "Gift_Card", 5, 3, "N", "Y", D(2015, 1, 1)),
    review(1, "r2", "US", 2, "p1", "Old", "Gift_Card", 1, 2, "Y", "N", D(2015, 1, 1)),
    review(1, "r3", "US", 1, "p1", "Old", "Gift_Card", 0, 7, "N", "y", D(2015, 1, 1)),
    review(1, "r4", "us", 3, "p1", "New", "Gift_Card", 4, None, "N", "Y", D(2015, 1, 2)),
    review(1, "r5", "UK", None, "p2", "Case", "Luggage", 3, 0, "N", "N", D(2014, 12, 31)),
    review(1, "r6", "DE", 2, None, None, "Luggage", 2, 1, "N", "Y", None),
    review(1, None, "US", 1, "p1", "Old", "Gift_Card", 2, 9, "N", "Y", D(2015, 1, 1)),
    review(2, "r5", "UK", 4, "p2", "Case v2", "Luggage", 5, 1, "N", "Y", D(2015, 1, 4)),
    review(2, "r7", "US", 5, "p1", "Stale", "Gift_Card", 5, 1, "N", "Y", D(2015, 1, 1)),
]

# Invented country list with a lower-case repeat, a two-continent country and a NULL code.
COUNTRIES = [
    ("North America", "NA", "United States", "US", None, None),
    ("North America", "NA", "United States of America", "us", None, None),
    ("Europe", "EU", "Germany", "DE", None, None),
    ("Europe", "EU", "Turkey", "TR", None, None),
    ("Asia", "AS", "Turkey", "TR", None, None),
    ("Asia", "AS", "No code", None, None, None),
]

# Check declarations in the shape of the check table.
CHECKS = [
    (1, 1, "null customer", "stg.review", "customer_id", None, None),
    (2, 1, "null marketplace", "stg.review", "marketplace", None, None),
    (3, 1, "null product", "stg.review", "product_id", None, None),
    (4, 1, "null customer again", "stg.review", "customer_id", None, None),
    (5, 1, "null review id", "stg.review", "review_id", None, None),
    (6, 2, "orphan customer", "dds.fct_review", "customer_id", "dds.dim_customer", "customer_id"),
    (7, 2, "orphan product", "dds.fct_review", "product_id", "dds.dim_product", "product_id"),
    (8, 3, "fact rows", "dds.fct_review", None, None, None),
]


@pytest.fixture()
def golden(spark):
    reviews = spark.createDataFrame(GOLDEN, REVIEW_SCHEMA)
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    checks = spark.createDataFrame(CHECKS, "check_id int, check_type smallint, check_name string, "
                                           "table_name string, column_name string, ref_table string, ref_column string")
    return reviews, countries, checks


def mart_rows(wh):
    return spark_rows(wh.mart().select("cdate", "product_id", "marketplace",
                                       *[f"star_rating_cnt_{k}" for k in range(1, 6)],
                                       *[f"star_helpful_votes_cnt_{k}" for k in range(1, 6)],
                                       "rating_cnt", "helpful_votes_cnt", "verified_purchase_cnt",
                                       "is_vine_member_cnt"))


def test_golden_batches(spark, golden):
    reviews, countries, checks = golden
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    run = dt.datetime(2020, 1, 1)
    wh.load_batch(1, reviews.where("batch_id = 1"), countries, checks, run)
    assert mart_rows(wh) == [
        (D(2014, 12, 31), "p2", "UK", 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0),
        (D(2015, 1, 1), "p1", "US", 1, 0, 0, 0, 1, 2, 0, 0, 0, 3, 2, 12, 1, 1),
        (D(2015, 1, 2), "p1", "US", 0, 0, 0, 1, 0, 0, 0, 0, None, 0, 1, None, 1, 0),
    ]
    assert wh.fact().count() == 6
    assert spark_rows(wh.dimension("dim_customer")) == [(1,), (2,), (3,)]
    assert spark_rows(wh.dimension("dim_product")) == [("p1", None, "New", "Gift_Card"),
                                                       ("p2", None, "Case", "Luggage")]
    assert spark_rows(wh.dimension("dim_product_category")) == [("Gift_Card", "Gift Card"), ("Luggage", "Luggage")]
    assert spark_rows(wh.dimension("dim_country")) == [
        ("DE", "Germany", "EU", "Europe"), ("TR", "Turkey", "AS", "Asia"),
        ("UK", "None", None, None), ("US", "United States", "NA", "North America")]
    log1 = {r["check_id"]: r["row_number"] for r in wh.quality_log().collect()}
    assert log1 == {1: 1, 3: 1, 5: 1, 6: 1, 7: 1, 8: 6}

    wh.load_batch(2, reviews.where("batch_id = 2"), None, checks, run)
    assert mart_rows(wh) == [
        (D(2015, 1, 1), "p1", "US", 1, 0, 0, 0, 2, 2, 0, 0, 0, 4, 3, 13, 2, 1),
        (D(2015, 1, 2), "p1", "US", 0, 0, 0, 1, 0, 0, 0, 0, None, 0, 1, None, 1, 0),
        (D(2015, 1, 4), "p2", "UK", 0, 0, 0, 0, 1, 0, 0, 0, 0, 1, 1, 1, 1, 0),
    ]
    assert wh.fact().count() == 7
    assert spark_rows(wh.dimension("dim_customer")) == [(1,), (2,), (3,), (4,), (5,)]
    assert spark_rows(wh.dimension("dim_product")) == [("p1", None, "Stale", "Gift_Card"),
                                                       ("p2", None, "Case v2", "Luggage")]
    log2 = {r["check_id"]: r["row_number"] for r in wh.quality_log().where("batch_id = 2").collect()}
    assert log2 == {7: 1, 8: 7}
    ids = [r["id"] for r in wh.quality_log().orderBy("id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    # The only review of 2014 has moved to another year.
    assert storage.list_subfolders(spark, wh.mart_path) == ["year=2015"]


def test_a_load_writes_only_new_and_changed_dimension_rows(spark, golden):
    reviews, countries, checks = golden
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load_batch(1, reviews.where("batch_id = 1"), countries, checks)
    wh.load_batch(2, reviews.where("batch_id = 2"), None, checks)
    written = lambda load: {name: spark.read.parquet(wh.path("dds", name, f"load={load}")).count() for name in DIMENSIONS}
    assert written(1) == {"dim_customer": 3, "dim_product": 2, "dim_product_category": 2, "dim_country": 4}
    assert written(2) == {"dim_customer": 2, "dim_product": 2, "dim_product_category": 0, "dim_country": 0}
    wh.load_batch(1, reviews.where("batch_id = 1"), countries, checks)  # the same again
    assert set(written(3).values()) == {0}


def test_a_load_shuffles_only_dimension_rows_of_its_own_keys(spark):
    # Invented reviews of a thousand products, of which the second load brings two.
    first = [review(1, f"r{i}", "US", i, f"p{i}", "Case", "Luggage", 5, 1, "N", "Y", D(2015, 1, 1)) for i in range(1000)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load_batch(1, spark.createDataFrame(first, REVIEW_SCHEMA))
    wh.load_batch(2, spark.createDataFrame([review(2, f"s{i}", "US", i, f"p{i}", "Bag", "Luggage", 5, 1, "N", "Y",
                                                   D(2015, 1, 2)) for i in range(2)], REVIEW_SCHEMA))
    known = wh._snapshot("dim_product", wh.staged("product").select("product_id"))
    assert [(r.product_id, r.product_title) for r in known.orderBy("product_id").collect()] == [("p0", "Bag"), ("p1", "Bag")]
    assert shuffled_rows(known) <= 4


def test_orphans_are_counted_per_key_before_the_shuffle(spark):
    # Invented rows: four customers, one of them without a row in the dimension, and rows without a customer.
    fact = spark.range(10_000, numPartitions=2).selectExpr("nullif(id % 5, 4) AS customer_id")
    checks = [{"check_id": 1, "check_type": 2, "check_name": "orphans", "table_name": "fact", "column_name": "customer_id",
               "ref_table": "dim", "ref_column": "customer_id"}]
    found = run_checks(checks, {"fact": fact, "dim": spark.createDataFrame([(0,), (1,), (2,)], "customer_id long")})
    assert [r.row_number for r in found.collect()] == [4000]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = orphan_count(fact, spark.createDataFrame([(0,), (1,), (2,)], "customer_id long"), "customer_id", "customer_id")
        assert shuffled_rows(counted) < 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_readers_compare_only_reviews_that_were_known_before(spark, golden):
    reviews, countries, checks = golden
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(wh, reviews, countries, checks)
    assert spark_rows(spark.read.parquet(wh.work(2, "known"))) == [("r5",)]
    # The first load is written once, as the base.
    assert storage.list_subfolders(spark, wh.fact_path) == ["base=1", "load=2"]
    assert {r.customer_id for r in wh.fact().where("review_id = 'r5'").collect()} == {4}


def test_small_loads_leave_the_files_of_the_mart_alone(spark):
    # Invented reviews: ten days at first, then single ones that are added, moved and taken off a day.
    first = [review(1, f"r{i}", "US", i, "p1", "Case", "Luggage", 5, 1, "N", "Y", D(2015, 1, i)) for i in range(1, 11)]
    later = [review(2, "r1", "US", 1, None, "Case", "Luggage", 4, 1, "N", "Y", D(2014, 1, 1)),
             review(3, "r1", "US", 1, "p1", "Case", "Luggage", 3, 1, "N", "Y", D(2015, 1, 2)),
             review(4, "r9", "US", 1, "p1", "Case", "Luggage", 3, 1, "N", "Y", None)]
    wh = create_warehouse(spark, tempfile.mkdtemp(prefix="wh-"), reset=True)
    merged = []
    for rows in [first, *([row] for row in later)]:
        wh.load_batch(rows[0][-2], spark.createDataFrame(rows, REVIEW_SCHEMA))
        merged.append(spark.read.parquet(wh.mart_path).count())
        assert spark_rows(wh.mart()) == spark_rows(product_rating_day(wh.fact()))
        assert spark_rows(spark.table("dm.product_rating_day")) == spark_rows(wh.mart())
    assert merged == [10, 10, 9, 9]


def test_replaying_a_batch_changes_nothing(spark, golden):
    reviews, countries, checks = golden
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    run = dt.datetime(2020, 1, 1)
    wh.load_batch(1, reviews.where("batch_id = 1"), countries, checks, run)
    wh.load_batch(2, reviews.where("batch_id = 2"), None, checks, run)
    before = (spark_rows(wh.fact()), mart_rows(wh), spark_rows(wh.dimension("dim_product")),
              spark_rows(wh.quality_log()))
    wh.load_batch(2, reviews.where("batch_id = 2"), None, checks, run)
    after = (spark_rows(wh.fact()), mart_rows(wh), spark_rows(wh.dimension("dim_product")),
             spark_rows(wh.quality_log()))
    assert before == after


def test_restart_after_a_stop_matches_an_uninterrupted_load(spark, golden, monkeypatch):
    reviews, countries, checks = golden
    run = dt.datetime(2020, 1, 1)
    clean = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(clean, reviews, countries, checks, run)

    stopped = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    original = Warehouse._refresh_mart

    def stop(self, *args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Warehouse, "_refresh_mart", stop)
    with pytest.raises(RuntimeError):
        load_review_batches(stopped, reviews, countries, checks, run)
    monkeypatch.setattr(Warehouse, "_refresh_mart", original)
    load_review_batches(stopped, reviews, countries, checks, run)
    assert spark_rows(stopped.fact()) == spark_rows(clean.fact())
    assert mart_rows(stopped) == mart_rows(clean)
    assert spark_rows(stopped.quality_log()) == spark_rows(clean.quality_log())


def test_incremental_load_equals_the_direct_end_state(spark, small):
    area = LandingArea.at(small)
    reviews = read_reviews(spark, area.reviews).where(F.col("batch_id") <= 3)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(wh, reviews, read_countries(spark, area.countries), read_table(spark, area.quality_checks))
    fact = current_fact(reviews)
    assert spark_rows(wh.fact()) == spark_rows(fact)
    assert spark_rows(wh.mart()) == spark_rows(product_rating_day(fact))
    for table, key in [(wh.fact(), ["review_id"]), (wh.dimension("dim_product"), ["product_id"]),
                       (wh.dimension("dim_country"), ["country_code"]),
                       (wh.mart(), ["cdate", "product_id", "marketplace"])]:
        assert table.count() == table.select(*key).distinct().count()


def loaded_tables(wh):
    """Every table that a load changes, without the run times and ids of the log."""
    log = wh.quality_log().select("batch_id", "check_id", "row_number")
    return [spark_rows(t) for t in (wh.fact(), wh.mart(), wh.dimension("dim_product"), wh.dimension("dim_customer"),
                                    wh.dimension("dim_country"), wh.dimension("dim_product_category"), log)]


def test_late_rows_of_a_loaded_batch_are_loaded(spark, golden):
    reviews, countries, checks = golden
    late = reviews.where("review_id IN ('r2', 'r4')")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(wh, reviews.exceptAll(late), countries, checks)
    assert wh.fact().count() == 5
    load_review_batches(wh, reviews, countries, checks)
    whole = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(whole, reviews, countries, checks)
    # Batch 1 is checked again after batch 2, so its counts of whole tables differ.
    assert loaded_tables(wh)[:-1] == loaded_tables(whole)[:-1]
    assert spark_rows(wh.dimension("dim_product")) == [("p1", None, "Stale", "Gift_Card"),
                                                       ("p2", None, "Case v2", "Luggage")]


def test_replaying_an_earlier_batch_changes_nothing(spark, golden):
    reviews, countries, checks = golden
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(wh, reviews, countries, checks)
    before = loaded_tables(wh), spark_rows(wh.quality_log())
    wh.load_batch(1, reviews.where("batch_id = 1"), countries, checks)
    assert (loaded_tables(wh), spark_rows(wh.quality_log())) == before


def test_a_feed_without_batch_numbers_is_loaded(spark, golden):
    reviews, countries, checks = golden
    feed = reviews.withColumn("batch_id", F.lit(None).cast("int"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(wh, feed, countries, checks)
    assert {r[0]: r[1] for r in wh.fact().select("review_id", "customer_id").collect()} == {
        "r1": 1, "r2": 2, "r3": 1, "r4": 3, "r5": 4, "r6": 2, "r7": 5}


def test_a_monthly_feed_continues_its_warehouse(spark, golden):
    reviews, countries, checks = golden
    feed = (reviews.withColumn("landed_at", F.when(F.col("batch_id") == 1, F.lit("2015-12-31 23:59:59").cast("timestamp"))
                               .otherwise(F.lit("2016-01-01 00:00:00").cast("timestamp")))
            .withColumn("number", F.col("batch_id")).withColumn("batch_id", F.lit(None).cast("int")))
    root = tempfile.mkdtemp(prefix="wh-")
    load_monthly_feed(Warehouse(spark, root), feed.where("number = 1").drop("number"), countries, checks)
    again = load_monthly_feed(Warehouse(spark, root), feed.drop("number"), countries, checks)
    numbered = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(numbered, reviews, countries, checks)
    assert loaded_tables(again)[:-1] == loaded_tables(numbered)[:-1]
    assert {r[0] for r in again.quality_log().select("batch_id").collect()} == {201512, 201601}


def test_a_batch_split_over_micro_batches_equals_the_whole(spark, golden):
    reviews, countries, checks = golden
    second = reviews.where("review_id IN ('r1', 'r4', 'r5') AND batch_id = 1")
    declared = declared_checks(checks)
    split = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_micro_batch(split, reviews.where("batch_id = 1").exceptAll(second), 0, countries, declared)
    for _ in range(2):  # the second time stands for a repeat after a failure
        load_micro_batch(split, second, 1, countries, declared)
    load_micro_batch(split, reviews.where("batch_id = 2"), 2_147_483_648, countries, declared)
    whole = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_review_batches(whole, reviews, countries, checks)
    assert loaded_tables(split) == loaded_tables(whole)
