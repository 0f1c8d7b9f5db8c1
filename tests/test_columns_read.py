"""Rating analyses leave the review texts in the files."""

import pytest

from reviewhouse import jobs
from reviewhouse.operators.staging import REVIEW_TEXTS, current_fact, current_ratings
from reviewhouse.sources.schemas import REVIEW_SCHEMA
from tests.helpers import spark_rows


@pytest.mark.parametrize("job", [jobs.rating_breakdown, jobs.product_rating_day, jobs.reviewer_behaviour,
                                 jobs.country_ratings, jobs.rating_trend])
def test_no_text_is_read(small, spark, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    relations = [line for line in plan.splitlines() if "Project" in line or "Aggregate" in line or "Window" in line]
    assert relations and not any(text in line for line in relations for text in REVIEW_TEXTS)


def test_rows_without_text_are_those_of_the_fact(spark):
    # Invented rows: repeats that differ in stars, in the text alone, and in the batch.
    def row(batch, review, stars, body):
        return ("US", 1, review, "p1", None, "Title", stars, 0, 0, "N", "Y", "Head", body, None, None, "Toys", batch, None)

    reviews = spark.createDataFrame([row(1, "r1", 5, "a"), row(1, "r1", 4, "b"), row(1, "r2", 3, "b"), row(1, "r2", 3, "a"),
                                     row(1, "r3", 1, "a"), row(2, "r3", 2, None), row(1, None, 2, "a")], REVIEW_SCHEMA)
    found = current_ratings(reviews)
    assert {r["review_id"]: r["star_rating"] for r in found.collect()} == {"r1": 4, "r2": 3, "r3": 2}
    assert spark_rows(found) == spark_rows(current_fact(reviews).drop(*REVIEW_TEXTS))
