"""The warehouse as catalog tables: set up, filled at once, and with a batch taken out again."""

import tempfile

import pytest
from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.operators import staging as S
from reviewhouse.operators.mart import product_rating_day
from reviewhouse.plans.warehouse_tables import TABLES, WarehouseTables
from reviewhouse.sources import storage
from reviewhouse.sources.landing import LandingArea, read_countries, read_reviews, read_table
from reviewhouse.sources.schemas import COUNTRY_SCHEMA, REVIEW_SCHEMA
from tests.helpers import spark_rows
from tests.test_warehouse import CHECKS, COUNTRIES, GOLDEN

CORRECTED = ["dds.fct_review", "dds.dim_customer", "dds.dim_product", "dds.dim_product_category", "dds.dim_country",
             "dm.product_rating_day"]


@pytest.fixture(scope="module")
def invented(spark):
    """Three small batches, a country list and checks, all made up for the test."""
    third = [(*row[:6], *row[6:16], 3, row[17]) for row in GOLDEN[:2]]
    return (spark.createDataFrame(GOLDEN + third, REVIEW_SCHEMA), spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA),
            spark.createDataFrame(CHECKS, "check_id int, check_type int, check_name string, table_name string, "
                                          "column_name string, ref_table string, ref_column string"))


def filled(spark, name, reviews, countries, checks):
    tables = WarehouseTables.create(spark, tempfile.mkdtemp(prefix="tables-"), name)
    tables.fill(reviews, countries, checks)
    return tables


def folder_of(tables):
    """Where the mart's files lie."""
    described = tables.spark.sql(f"DESCRIBE FORMATTED {tables.name('dm.product_rating_day')}")
    return described.where("col_name = 'Location'").first()["data_type"]


def contents(tables):
    return {table: spark_rows(tables.table(table)) for table in CORRECTED}


def test_all_tables_are_created_and_filled(spark, invented):
    reviews, countries, checks = invented
    spark.sql("CREATE DATABASE IF NOT EXISTS first_dds")
    spark.sql("CREATE OR REPLACE TEMP VIEW nothing AS SELECT 1 AS x")
    spark.sql(f"CREATE TABLE IF NOT EXISTS first_dds.notes (x int) USING parquet LOCATION '{tempfile.mkdtemp()}'")
    tables = filled(spark, "first_", reviews.where("batch_id = 1"), countries, checks)
    sizes = {table: tables.table(table).count() for table in TABLES}
    assert sizes == {
        "stg.review": 8, "stg.customer": 3, "stg.product": 2, "stg.product_category": 2, "stg.marketplace": 3,
        "stg.country": 3, "dds.fct_review": 6, "dds.dim_customer": 3, "dds.dim_product": 2,
        "dds.dim_product_category": 2, "dds.dim_country": 4, "dds.dim_rating": 5, "dds.dim_calendar": 10958,
        "dm.product_rating_day": 3, "etl.check_dq": sizes["etl.check_dq"]}
    log = {r.check_id: (r.id, r.row_number) for r in tables.table("etl.check_dq").collect()}
    assert {c: n for c, (_, n) in log.items()} == {1: 1, 3: 1, 5: 1, 6: 1, 7: 1, 8: 6}
    assert sorted(i for i, _ in log.values()) == list(range(1, 7))
    assert all(spark.catalog.getTable(tables.name(table)).tableType == "EXTERNAL" for table in TABLES)
    # Another warehouse in its place shows nothing of the first, and leaves other tables alone.
    again = WarehouseTables.create(spark, tempfile.mkdtemp(prefix="tables-"), "first_")
    assert again.table("dds.fct_review").count() == again.table("etl.check_dq").count() == 0
    assert again.table("dds.dim_rating").count() == 5 and spark.catalog.tableExists("first_dds.notes")


def test_refilling_leaves_no_earlier_rows(spark, invented):
    reviews, countries, checks = invented
    tables = filled(spark, "refilled_", reviews, countries, checks)
    tables.fill(reviews.where("review_id = 'r4'"), countries, checks)
    assert [(str(r.cdate), r.marketplace, r.rating_cnt) for r in tables.table("dm.product_rating_day").collect()] == [
        ("2015-01-02", "US", 1)]
    assert [r.review_id for r in tables.table("dds.fct_review").collect()] == ["r4"]


def test_tables_of_others_are_not_dropped(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS taken_stg")
    spark.sql(f"ALTER DATABASE taken_stg SET LOCATION '{tempfile.mkdtemp()}'")
    spark.sql("DROP TABLE IF EXISTS taken_stg.review")
    spark.sql("CREATE TABLE taken_stg.review (x int) USING parquet")
    with pytest.raises(ValueError, match="taken_stg.review"):
        WarehouseTables.create(spark, tempfile.mkdtemp(), "taken_")
    assert spark.table("taken_stg.review").columns == ["x"]


@pytest.mark.parametrize("batch", [1, 2])
def test_a_withdrawn_batch_leaves_no_trace(spark, invented, batch):
    reviews, countries, checks = invented
    tables = filled(spark, "withdrawn_", reviews, countries, checks)
    tables.withdraw_batch(reviews, batch)
    found = contents(tables)
    assert found == contents(filled(spark, "without_", reviews.where(F.col("batch_id") != batch), countries, checks))
    years = {r.year for r in tables.table("dm.product_rating_day").collect()}
    assert {int(f.split("=")[1]) for f in storage.list_subfolders(spark, folder_of(tables))} == years
    if batch == 2:
        # The corrected review is back at its first version, and the days that only the batch had are gone.
        assert [(r.customer_id, str(r.review_date)) for r in
                tables.table("dds.fct_review").where("review_id = 'r5'").collect()] == [(None, "2014-12-31")]
        tables.withdraw_batch(reviews, batch)
        assert contents(tables) == found


def test_a_stopped_withdrawal_is_completed_by_the_next(spark, invented, monkeypatch):
    reviews, countries, checks = invented
    tables = filled(spark, "stopped_", reviews, countries, checks)
    with monkeypatch.context() as patch:
        patch.setattr(WarehouseTables, "_refresh_mart", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.withdraw_batch(reviews, 2)
    tables.withdraw_batch(reviews, 2)
    assert contents(tables) == contents(filled(spark, "without_", reviews.where("batch_id <> 2"), countries, checks))


def test_withdrawal_from_landed_data(spark, data_root):
    area = LandingArea.at(f"{data_root}/odd")
    reviews, countries = read_reviews(spark, area.reviews), read_countries(spark, area.countries)
    checks = read_table(spark, area.quality_checks)
    tables = filled(spark, "withdrawn_", reviews, countries, checks)
    batch = reviews.agg(F.min("batch_id")).first()[0]
    tables.withdraw_batch(reviews, batch)
    assert contents(tables) == contents(filled(spark, "without_", reviews.where(F.col("batch_id") != batch), countries, checks))


def test_bootstrap_loads_the_categories_of_a_preset(spark, small, tmp_path):
    sizes = {r.table_name: r.row_count for r in jobs.bootstrap_warehouse(spark, small, str(tmp_path)).collect()}
    area = LandingArea.at(small)
    chosen = read_table(spark, area.category_presets).where("preset = 'moderate'").select("product_category").distinct()
    landed = read_reviews(spark, area.reviews).join(chosen, "product_category", "left_semi")
    facts = S.review_facts(landed)
    assert set(sizes) == set(TABLES)
    assert sizes["stg.review"] == landed.count()
    assert sizes["dds.fct_review"] == facts.count()
    assert sizes["dm.product_rating_day"] == product_rating_day(facts).count()
    assert sizes["stg.country"] == S.clean_countries(read_countries(spark, area.countries)).count()
    assert sizes["dds.dim_product"] == sizes["stg.product"] == S.latest_products(landed).count()
