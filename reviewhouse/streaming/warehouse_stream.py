"""Continuous warehouse loading: each micro-batch of landed files is loaded batch by batch.

Inside a micro-batch the landing batches it holds are applied in batch order,
each through :meth:`Warehouse.load_batch`, with no lateness bound: an old
review still updates its day and a correction still moves it. A landing batch
may arrive over several micro-batches; the tables end as if it had come in one.
When Spark replays a micro-batch after a failure, the parts of it that were
loaded are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.plans.warehouse import (
    Warehouse,
    batch_number,
    declared_checks,
    landed_contents,
    rows_of_batch,
)
from reviewhouse.streaming.landing_stream import review_stream
from reviewhouse.streaming.monitoring import latest_epoch_folder

def load_micro_batch(warehouse: Warehouse, rows: DataFrame, epoch_id: int, countries: DataFrame | None,
                     checks: list[dict] | None, run_ts: dt.datetime | None = None) -> None:
    """Load the landing batches of one micro-batch in batch order."""
    for b, content in sorted(landed_contents(rows, batch_number()).items()):
        warehouse.load_batch(b, rows.where(rows_of_batch(b)), None if warehouse.has_countries() else countries,
                             checks, run_ts, content, part=str(epoch_id))


def load_new_files(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                         countries: DataFrame | None = None, checks: DataFrame | None = None,
                         max_files_per_trigger: int | None = None, after_batch=None) -> Warehouse:
    """Load every file that landed since the last run, then stop.

    ``after_batch(warehouse, epoch_id)`` is called after each micro-batch, for
    tables kept current beside the warehouse.
    """
    warehouse.create()
    declared = declared_checks(checks) if checks is not None else None

    def handle(rows: DataFrame, epoch_id: int) -> None:
        load_micro_batch(warehouse, rows, epoch_id, countries, declared)
        if after_batch is not None:
            after_batch(warehouse, epoch_id)

    query = (review_stream(spark, landing, max_files_per_trigger)
             .writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return warehouse


def category_totals(fact: DataFrame) -> DataFrame:
    """Per category: reviews, rated reviews, mean stars and helpful votes of the current fact."""
    star = F.col("star_rating")
    rated = star.between(1, 5)
    return fact.groupBy("product_category_code").agg(
        F.count("*").alias("reviews"),
        F.count_if(rated).cast("bigint").alias("rated_cnt"),
        F.avg(F.when(rated, star)).alias("avg_stars"),
        F.sum("helpful_votes").cast("bigint").alias("helpful_votes"))


def run_category_totals_stream(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                               totals_path: str) -> DataFrame:
    """Keep per-category totals current as reviews land and are corrected.

    Corrections replace whole fact rows, so the totals are recomputed from the
    fact after each micro-batch (one aggregation with a partial step) and
    written to that micro-batch's own folder; the newest folder is current,
    and a replayed micro-batch rewrites only its own.
    """
    def refresh(wh: Warehouse, epoch_id: int) -> None:
        (category_totals(wh.fact()).coalesce(1).write.mode("overwrite")
         .parquet(f"{totals_path}/epoch={epoch_id}"))

    load_new_files(spark, landing, warehouse, checkpoint, after_batch=refresh)
    return spark.read.parquet(latest_epoch_folder(spark, totals_path))
