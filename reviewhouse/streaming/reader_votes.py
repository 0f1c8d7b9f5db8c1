"""Readers' votes per review, kept current while reviews and votes both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.staging import fact_rows, keep_first
from reviewhouse.sources import storage
from reviewhouse.streaming.landing_stream import file_stream, review_stream

VOTE_SCHEMA = "review_id string, voted_at timestamp, helpful boolean"
RESULT_SCHEMA = ("review_id string, product_id string, star_rating smallint, votes bigint, helpful bigint, "
                 "helpful_share double, last_voted_at timestamp")


def version_rank() -> F.Column:
    """A struct that is smallest for the row a review keeps: highest batch, newest date, then smallest values.

    Columns after the stars can't tell two products or star ratings apart, so they are left out.
    """
    ties = [F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c)
            for c in ("marketplace", "customer_id", "product_id", "product_category_code", "star_rating")]
    return F.struct((-F.col("batch_id")).alias("batch"), F.col("review_date").isNull().alias("undated"),
                    (-F.unix_date("review_date")).alias("day"), *ties)


def reader_votes(spark: SparkSession, landing: str, votes: str, checkpoint: str, out: str) -> DataFrame:
    """Votes, helpful votes and the last vote of every review that has landed and been voted on.

    One stream removes repeated votes; a second gathers reviews and votes by
    review id. Either side may come first, at any distance, so both keep their
    state for good; a corrected review keeps its votes. Each micro-batch writes
    the reviews it changed to a folder of its own under ``out``, and a review's
    row is the one from the last of them.
    """
    distinct = (file_stream(spark, votes, VOTE_SCHEMA).where("review_id IS NOT NULL AND helpful IS NOT NULL")
                .select("review_id", "voted_at", "helpful").dropDuplicates())
    (distinct.writeStream.format("parquet").option("path", f"{out}/votes")
     .option("checkpointLocation", f"{checkpoint}/votes").trigger(availableNow=True).start().awaitTermination())

    landed = fact_rows(review_stream(spark, landing)).select("review_id", version_rank().alias("version"))
    cast = spark.readStream.schema(VOTE_SCHEMA).parquet(f"{out}/votes")
    current = cast.unionByName(landed, allowMissingColumns=True).groupBy("review_id").agg(
        F.min("version").alias("version"), F.count("helpful").alias("votes"),
        F.count_if("helpful").cast("bigint").alias("helpful"), F.max("voted_at").alias("last_voted_at"))
    (current.writeStream.outputMode("update")
     .foreachBatch(lambda df, epoch: df.write.mode("overwrite").parquet(f"{out}/reviews/epoch={epoch}"))
     .option("checkpointLocation", f"{checkpoint}/reviews").trigger(availableNow=True).start().awaitTermination())

    if not storage.has_data_files(spark, f"{out}/reviews"):
        return spark.createDataFrame([], RESULT_SCHEMA)
    latest = keep_first(spark.read.parquet(f"{out}/reviews"), ["review_id"], [F.col("epoch").desc()])
    return latest.where("version IS NOT NULL AND votes > 0").select(
        "review_id", F.col("version.product_id.value").alias("product_id"),
        F.col("version.star_rating.value").alias("star_rating"), "votes", "helpful",
        (F.col("helpful") / F.col("votes")).alias("helpful_share"), "last_voted_at")


# The same over the landing tables, for checking on small data with DuckDB.
READER_VOTES_SQL = """
WITH f AS (SELECT review_id, product_id, star_rating FROM reviews WHERE review_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY batch_id DESC, review_date DESC NULLS LAST,
             upper(marketplace) NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
             product_category NULLS LAST, star_rating NULLS LAST) = 1),
v AS (SELECT DISTINCT review_id, voted_at, helpful FROM review_votes WHERE helpful IS NOT NULL)
SELECT f.review_id, any_value(product_id) AS product_id, any_value(star_rating) AS star_rating, count(*) AS votes,
       count(*) FILTER (WHERE helpful) AS helpful, count(*) FILTER (WHERE helpful) / count(*) AS helpful_share,
       max(voted_at) AS last_voted_at
FROM f JOIN v USING (review_id) GROUP BY f.review_id
"""
