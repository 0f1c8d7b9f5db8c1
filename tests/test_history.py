"""Versions of products and mart rows over batches, the wide extract, retention and streamed votes."""

import datetime as dt

import duckdb
import pytest

from reviewhouse import jobs
from reviewhouse.duckdb_statements import statements
from reviewhouse.plans.history import MART_KEYS, mart_after_sql, mart_change_feed, product_history
from reviewhouse.sources.schemas import MART_COLUMNS, REVIEW_SCHEMA
from reviewhouse.streaming.reader_votes import reader_votes
from tests.helpers import duckdb_rows, normalise, spark_rows

DAY = dt.date(2015, 3, 1)


def review(batch, review_id, product="p1", stars=5, votes=0, title="Title", day=DAY):
    """One landed row, made up for the test."""
    return ("us", 1, review_id, product, 7, title, stars, votes, votes, "N", "Y", "Head", "Body", day, None, "Toys",
            batch, None)


@pytest.mark.parametrize("name", ["product_history", "review_star_extract", "reviewer_retention", "stream_reader_votes"])
def test_odd_rows_match_statement(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/odd")
    assert spark_rows(df) == duckdb_rows(f"{data_root}/odd", statements()[name], df.columns)


def test_product_versions(spark):
    rows = [review(1, "a", title="Old"), review(2, "b", title="Old"), review(3, "c", title="New"),
            review(3, "d", title="Older row", day=dt.date(2014, 1, 1)), review(5, "e", title="Old"),
            review(6, "f", title=None), review(7, "g", title=None), review(1, "h", product=None)]
    found = product_history(spark.createDataFrame(rows, REVIEW_SCHEMA)).orderBy("version").collect()
    assert [(r["version"], r["product_title"], r["from_batch"], r["until_batch"]) for r in found] == [
        (1, "Old", 1, 3), (2, "New", 3, 5), (3, "Old", 5, 6), (4, None, 6, None)]


def test_mart_changes(spark):
    rows = [review(1, "a", stars=5, votes=None), review(2, "a", stars=5, votes=0), review(3, "a", stars=5, votes=0),
            review(4, "a", product="p2"), review(5, "b", day=None)]
    found = mart_change_feed(spark.createDataFrame(rows, REVIEW_SCHEMA)).orderBy("batch_id", "product_id").collect()
    assert [(r["batch_id"], r["product_id"], r["change"], r["helpful_votes_cnt"], r["rating_cnt"]) for r in found] == [
        (1, "p1", "insert", None, 1), (2, "p1", "update", 0, 1), (4, "p1", "delete", None, None), (4, "p2", "insert", 0, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_changes_lead_from_each_mart_to_the_next(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    feed = jobs.mart_change_feed(spark, path).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reviews AS SELECT * FROM read_parquet('{path}/reviews.parquet')")
    mart = {}
    for batch, in con.execute("SELECT DISTINCT batch_id FROM reviews ORDER BY 1").fetchall():
        for r in (r for r in feed if r["batch_id"] == batch):
            key, row = tuple(r[k] for k in MART_KEYS), tuple(r[c] for c in MART_COLUMNS)
            assert (key in mart) == (r["change"] != "insert") and mart.get(key) != row
            mart[key] = row
            if r["change"] == "delete":
                del mart[key]
        after = con.execute(f"SELECT {', '.join(MART_COLUMNS)} FROM ({mart_after_sql(batch)})").fetchall()
        assert {tuple(map(normalise, r)) for r in after} == set(mart.values())


def test_votes_before_and_after_their_review(spark, tmp_path):
    at = dt.datetime(2016, 5, 1, 12)

    def land(batch, reviews, votes):
        spark.createDataFrame(reviews, REVIEW_SCHEMA).write.mode("append").parquet(f"{tmp_path}/reviews")
        (spark.createDataFrame(votes, "review_id string, voted_at timestamp, helpful boolean")
         .write.mode("append").parquet(f"{tmp_path}/votes"))
        found = reader_votes(spark, *[f"{tmp_path}/{x}" for x in ("reviews", "votes", "checkpoint", "out")]).collect()
        return {r["review_id"]: (r["star_rating"], r["votes"], r["helpful"]) for r in found}

    # Made-up votes: one repeated, one for a review that lands later, one without an answer.
    assert land(1, [review(1, "a", stars=4)], [("a", at, True), ("a", at, True), ("b", at, False), ("a", at, None)]) == {
        "a": (4, 1, 1)}
    assert land(2, [review(2, "b"), review(2, "a", stars=1)], [("a", at, True), ("a", at, False)]) == {
        "a": (1, 2, 1), "b": (5, 1, 0)}
