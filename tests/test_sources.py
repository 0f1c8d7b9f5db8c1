"""Readers and writers: delimited round trip, country JSON, category ingest."""

import datetime as dt
import json
import os
import tempfile

from reviewhouse.sources.ingest import ingest_categories
from reviewhouse.sources.landing import LandingArea, read_countries, read_reviews
from reviewhouse.sources.schemas import REVIEW_SCHEMA
from reviewhouse.sources.working_zone import read_delimited, write_delimited
from tests.helpers import spark_rows

TS = dt.datetime(2016, 1, 4, 1, 2, 3, 456789)

# Invented rows whose text exercises every delimiter and quoting hazard.
AWKWARD_TEXT = [
    "", " ", "  leading and trailing  ", 'a "quoted" word', "semi;colon;s", "line\nbreak",
    "crlf\r\nline", "tab\tseparated", "trailing backslash \\", "Ωμέγα и кириллица 漢字 😀", '";"', "\\N?",
    "\\N", "\\\\N", "\\N\n",
]


def awkward_rows():
    rows = []
    for i, text in enumerate(AWKWARD_TEXT):
        rows.append(("US", i, f"R{i}", "B0", None, text, 5, 1, 2, "Y", " Y", text, text,
                     dt.date(2015, 1, 1), 2015, "Cat_A", 1, TS))
    rows.append((None,) * 16 + (1, TS))
    rows.append(rows[0])
    return rows


def test_delimited_round_trip_is_lossless(spark):
    df = spark.createDataFrame(awkward_rows(), REVIEW_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="wz-"), "reviews")
    write_delimited(df, path, files=2)
    back = read_delimited(spark, path, REVIEW_SCHEMA)
    assert back.schema == REVIEW_SCHEMA
    assert spark_rows(back) == spark_rows(df)


def test_delimited_round_trip_of_landed_reviews(spark, data_root):
    df = read_reviews(spark, LandingArea.at(f"{data_root}/odd").reviews)
    path = os.path.join(tempfile.mkdtemp(prefix="wz-"), "reviews")
    write_delimited(df, path)
    back = read_delimited(spark, path, REVIEW_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_country_json_records_spanning_lines(spark):
    folder = tempfile.mkdtemp(prefix="countries-")
    # Invented country records, written as one pretty-printed array.
    records = [
        {"Continent_Name": "Ostwold", "Continent_Code": "OW", "Country_Name": "Myre",
         "Two_Letter_Country_Code": "ZE", "Three_Letter_Country_Code": "ZEX", "Country_Number": 394},
        {"Continent_Name": None, "Continent_Code": "SD", "Country_Name": "Jile ",
         "Two_Letter_Country_Code": "my", "Three_Letter_Country_Code": None, "Country_Number": None},
    ]
    with open(os.path.join(folder, "countries.json"), "w") as f:
        json.dump(records, f, indent=2)
    df = read_countries(spark, folder)
    assert df.count() == 2
    assert sorted(r.Two_Letter_Country_Code for r in df.collect()) == ["ZE", "my"]
    assert df.where("Country_Name = 'Jile '").count() == 1


def test_missing_landing_area_reads_as_empty(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="empty-"), "reviews")
    assert read_reviews(spark, missing).count() == 0
    assert read_reviews(spark, missing).schema == REVIEW_SCHEMA


def test_ingest_reads_only_selected_category_folders(spark, small):
    area = LandingArea.at(small)
    reviews = read_reviews(spark, area.reviews)
    presets = spark.read.parquet(area.category_presets)
    dst = os.path.join(tempfile.mkdtemp(prefix="landing-"), "reviews")
    landed = ingest_categories(spark, reviews, presets, "small", dst)
    wanted = [r[0] for r in presets.where("preset = 'small'").select("product_category").distinct().collect()]
    expected = reviews.where(reviews.product_category.isin(wanted))
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "product_category" in plan
    folders = sorted(d for d in os.listdir(dst) if d.startswith("product_category="))
    assert folders == sorted(f"product_category={c}" for c in wanted
                             if reviews.where(reviews.product_category == c).count() > 0)
    assert ingest_categories(spark, reviews, presets, "no-such-preset", dst + "-x").count() == 0
