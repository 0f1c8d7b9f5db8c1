"""Each job against its DuckDB restatement on the landing tables."""

import pytest

from reviewhouse import jobs
from reviewhouse.duckdb_statements import statements
from tests.helpers import duckdb_rows, spark_rows

# Jobs that run the full batch-by-batch load are covered in test_warehouse.py.
LOADING_JOBS = {"load_review_batches", "upsert_reviews", "upsert_customers", "upsert_products",
                "upsert_categories", "upsert_countries", "refresh_rating_mart",
                "orphan_counts", "row_counts"}
CHECKED = sorted(n for n in statements() if n not in LOADING_JOBS)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_statement(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    assert spark_rows(df) == duckdb_rows(small, statements()[name], df.columns)


@pytest.mark.parametrize("name", ["review_facts", "product_rating_day", "batch_change_summary",
                                  "invalid_review_rows", "review_sentiment"])
def test_job_matches_statement_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, folder)
    assert spark_rows(df) == duckdb_rows(folder, statements()[name], df.columns)
