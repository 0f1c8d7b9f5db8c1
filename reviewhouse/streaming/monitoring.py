"""Monitoring streams over landed rows: arrivals per hour and late-review alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.plans.batches import lateness_days, row_digest
from reviewhouse.sources import storage
from reviewhouse.streaming.landing_stream import review_stream


def latest_epoch_folder(spark: SparkSession, folder: str) -> str:
    """The ``epoch=<n>`` sub-folder of ``folder`` with the highest complete micro-batch."""
    epochs = [int(sub.split("=", 1)[1]) for sub in storage.list_subfolders(spark, folder)
              if sub.startswith("epoch=") and storage.is_complete(spark, f"{folder}/{sub}")]
    if not epochs:
        raise FileNotFoundError(f"no complete micro-batch output under {folder}")
    return f"{folder}/epoch={max(epochs)}"


def arrivals_by_hour(spark: SparkSession, landing: str, checkpoint: str, out: str) -> DataFrame:
    """Rows, NULL-id rows and distinct ids per UTC hour of arrival and category.

    Two checkpointed streaming queries share the source: a stateful
    aggregation of row counts per hour window (complete output, replacing the
    sink table, so nothing late is dropped), and a stateful de-duplication of
    (hour, category, review id) whose new keys are appended per micro-batch.
    The distinct ids are counted from that table.
    """
    rows = review_stream(spark, landing).withColumn("w", F.window("landed_at", "1 hour"))

    counts = (rows.groupBy(F.col("w.start").alias("window_start"), "product_category")
              .agg(F.count("*").alias("rows"),
                   F.count_if(F.col("review_id").isNull()).cast("bigint").alias("null_id_rows")))

    def replace_counts(df: DataFrame, epoch_id: int) -> None:
        # Complete output: each micro-batch writes the whole table to its own folder.
        df.write.mode("overwrite").parquet(f"{out}/counts/epoch={epoch_id}")

    q1 = (counts.writeStream.outputMode("complete").foreachBatch(replace_counts)
          .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True).start())

    ids = (rows.where(F.col("review_id").isNotNull())
           .select(F.col("w.start").alias("window_start"), "product_category", "review_id")
           .dropDuplicates(["window_start", "product_category", "review_id"]))

    def append_ids(df: DataFrame, epoch_id: int) -> None:
        # One folder per micro-batch: a replayed micro-batch rewrites its own folder.
        df.write.mode("overwrite").parquet(f"{out}/ids/epoch={epoch_id}")

    q2 = (ids.writeStream.outputMode("append").foreachBatch(append_ids)
          .option("checkpointLocation", f"{checkpoint}/ids").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()

    totals = spark.read.parquet(latest_epoch_folder(spark, f"{out}/counts"))
    distinct = (spark.read.parquet(f"{out}/ids").groupBy("window_start", "product_category")
                .agg(F.count("*").alias("distinct_ids")))
    return (totals.join(distinct, ["window_start", "product_category"], "left")
            .select("window_start", "product_category", "rows", "null_id_rows",
                    F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint").alias("distinct_ids")))


def late_review_alerts(spark: SparkSession, landing: str, checkpoint: str, out: str,
                       min_days: int = 365) -> DataFrame:
    """One alert per distinct landed row written more than ``min_days`` before it arrived.

    A file may land long after newer ones, so no alert is ever too late to be
    raised: the stream remembers the digest of every late row for good.
    """
    rows = review_stream(spark, landing)
    late = lateness_days()
    alerts = (rows.where(F.col("review_date").isNotNull() & (late > min_days))
              .withColumn("digest", row_digest())
              .dropDuplicates(["digest", "landed_at"])
              .select("review_id", "batch_id", "product_id", "review_date", "landed_at",
                      late.cast("int").alias("lateness_days")))

    def append(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    q = (alerts.writeStream.outputMode("append").foreachBatch(append)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if not storage.has_data_files(spark, out):
        return spark.createDataFrame([], "review_id string, batch_id int, product_id string, review_date date, "
                                         "landed_at timestamp, lateness_days int")
    return spark.read.parquet(out).drop("epoch")
