"""Landed files as they come: differing columns, numeric folder names, JSON layouts."""

import json

import pytest

from reviewhouse.operators.quality import run_checks
from reviewhouse.plans.country_list import refresh_countries
from reviewhouse.sources.landing import read_countries, read_country_list, read_reviews
from reviewhouse.sources.schemas import REVIEW_SCHEMA
from reviewhouse.streaming.landing_stream import unify_landed_files


def test_files_with_differing_columns_keep_all_values(spark, tmp_path):
    folder = f"{tmp_path}/reviews.parquet"
    spark.createDataFrame([("R1",)], "review_id string").write.parquet(f"{folder}/product_category=007")
    spark.createDataFrame([("R2", "Y")], "review_id string, vine string").write.parquet(f"{folder}/product_category=12")
    rows = {(r.review_id, r.vine, r.product_category) for r in read_reviews(spark, folder).collect()}
    assert rows == {("R1", None, "007"), ("R2", "Y", "12")}


@pytest.mark.parametrize("layout", ["lines", "array", "spread"])
def test_every_json_layout_gives_all_records(spark, tmp_path, layout):
    records = [{"Country_Name": f"Land {k}", "Two_Letter_Country_Code": c} for k, c in enumerate(("AA", "BB", None))]
    text = {"lines": "\n".join(map(json.dumps, records)), "array": json.dumps(records, indent=1),
            "spread": "\n".join(json.dumps(r, indent=2) for r in records)}[layout]
    (tmp_path / "countries.json").write_text(text)
    rows = read_countries(spark, f"{tmp_path}/countries.parquet").collect()
    assert sorted(r.Country_Name for r in rows) == ["Land 0", "Land 1", "Land 2"]


@pytest.mark.parametrize("around", ["[{}]", "{}"])
def test_broken_country_records_cost_only_themselves(spark, tmp_path, around):
    # Made up for the test: the second and fourth record are corrupted on purpose.
    records = ['{"Country_Name": "A } { x, \\"B\\"", "Country_Number": 1}', '{"Country_Name": "Cut off, "Country_Number": 2}',
               '{"Country_Name": "Land 3",\n "Country_Number": 3}', '{"Country_Name": "Land 4", "Country_Number": 4',
               '{"Country_Name": "Land 5"}']
    (tmp_path / "countries.json").write_text(around.replace("{}", ",\n".join(records)))
    rows = read_country_list(spark, f"{tmp_path}/countries.json").collect()
    assert sorted((r.Country_Name, r.Country_Number) for r in rows if r.unreadable is None) == [
        ('A } { x, "B"', 1), ("Land 3", 3), ("Land 5", None)]
    assert sorted(r.unreadable for r in rows if r.unreadable) == [records[1], records[3]]
    assert read_countries(spark, f"{tmp_path}/countries.json").count() == 3


def test_a_list_with_broken_records_keeps_all_countries(spark, tmp_path):
    dimension = spark.createDataFrame([("AA", "Old", "X", "Y"), ("BB", "Stays", None, None), ("QQ", "None", None, None)],
                                      "country_code string, country_name string, continent_code string, continent_name string")
    # Made up for the test; the record of BB is corrupted on purpose.
    (tmp_path / "list.json").write_text('{"Two_Letter_Country_Code": "BB", "Country_Name": "New"\n'
                                        '{"Two_Letter_Country_Code": "aa", "Country_Name": "New"}\n')
    after, broken = refresh_countries(dimension, f"{tmp_path}/list.json", f"{tmp_path}/aside")
    assert broken == 1 and spark.read.text(f"{tmp_path}/aside").count() == 1
    names = {r.country_code: r.country_name for r in after.collect()}
    assert names == {"AA": "New", "BB": "Stays", "QQ": "None"}
    (tmp_path / "none.json").write_text("{broken")
    assert refresh_countries(after, f"{tmp_path}/none.json", f"{tmp_path}/aside")[0].exceptAll(after).count() == 0


def land(spark, folder, columns, values):
    spark.createDataFrame([values], columns).write.mode("append").parquet(folder)


def test_integers_of_any_width_are_read_together(spark, tmp_path):
    folder = f"{tmp_path}/reviews.parquet"
    land(spark, folder, "review_id string, star_rating smallint, helpful_votes int", ("R1", 5, 7))
    land(spark, folder, "helpful_votes bigint, star_rating bigint, review_id string", (8, 4, "R2"))
    rows = read_reviews(spark, folder)
    assert rows.schema == REVIEW_SCHEMA
    assert {(r.review_id, r.star_rating, r.helpful_votes, r.vine) for r in rows.collect()} == {
        ("R1", 5, 7, None), ("R2", 4, 8, None)}


def test_files_are_unified_as_they_land(spark, tmp_path):
    landing, uniform, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "uniform", "checkpoint"))
    unify = lambda: sorted((r.review_id, r.helpful_votes, r.vine, r.product_category)
                           for r in unify_landed_files(spark, landing, uniform, checkpoint).collect())
    assert unify() == []
    land(spark, landing, "review_id string, helpful_votes int, product_category string", (" R1", 7, "007"))
    assert unify() == [(" R1", 7, None, "007")]
    land(spark, landing, "product_category string, vine string, helpful_votes bigint, review_id string", ("b", "y", 8, "R2"))
    assert unify() == unify() == [(" R1", 7, None, "007"), ("R2", 8, "y", "b")]
    land(spark, landing, "review_id string, helpful_votes bigint, product_category string", ("R3", 1 << 40, "b"))
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        unify()


def test_a_check_on_an_unknown_column_is_left_out(spark):
    table = spark.createDataFrame([(None,), (1,)], "id int")
    checks = [{"check_id": k, "check_type": 1, "check_name": "n", "table_name": "t", "column_name": c, "ref_table": None,
               "ref_column": None} for k, c in ((1, "id"), (2, "nowhere"))]
    assert [(r.check_id, r.row_number) for r in run_checks(checks, {"t": table}).collect()] == [(1, 1)]
