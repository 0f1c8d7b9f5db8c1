"""File-stream loading: resuming after a stop and after a failure gives the uninterrupted result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewhouse.operators.mart import product_rating_day
from reviewhouse.operators.staging import current_fact
from reviewhouse.plans.warehouse import Warehouse
from reviewhouse.sources.landing import LandingArea, read_reviews
from reviewhouse.streaming.warehouse_stream import load_new_files
from tests.helpers import spark_rows


def land(reviews, folder, batch):
    reviews.where(F.col("batch_id") == batch).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"batch-{batch:03d}"))


def test_stream_resumes_after_new_files_and_failures(spark, small, monkeypatch):
    reviews = read_reviews(spark, LandingArea.at(small).reviews).where(F.col("batch_id") <= 4)
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    for b in (1, 2):
        land(reviews, landing, b)
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    checkpoint = os.path.join(root, "checkpoint")
    load_new_files(spark, landing + "/*", wh, checkpoint, max_files_per_trigger=1)
    assert spark_rows(wh.fact()) == spark_rows(current_fact(reviews.where("batch_id <= 2")))

    for b in (3, 4):
        land(reviews, landing, b)
    original = Warehouse._refresh_mart

    def stop(self, unit, touched):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Warehouse, "_refresh_mart", stop)
    with pytest.raises(Exception):
        load_new_files(spark, landing + "/*", wh, checkpoint, max_files_per_trigger=1)
    monkeypatch.setattr(Warehouse, "_refresh_mart", original)
    load_new_files(spark, landing + "/*", wh, checkpoint, max_files_per_trigger=1)

    fact = current_fact(reviews)
    assert spark_rows(wh.fact()) == spark_rows(fact)
    assert spark_rows(wh.mart()) == spark_rows(product_rating_day(fact))
    assert sorted(os.listdir(landing)) == ["batch-001", "batch-002", "batch-003", "batch-004"]
