"""Text models judged on held-out later reviews; topics checked for coverage."""

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewhouse.operators.staging import current_fact
from reviewhouse.plans.learning import helpfulness_from_text, review_topic_clusters, star_rating_from_text
from reviewhouse.sources.landing import LandingArea, read_reviews


def test_star_model_beats_the_majority_star(spark, medium):
    fact = current_fact(read_reviews(spark, LandingArea.at(medium).reviews))
    model_path = os.path.join(tempfile.mkdtemp(prefix="model-"), "stars")
    pred = star_rating_from_text(fact, model_path)
    train = fact.where("star_rating BETWEEN 1 AND 5 AND review_date < DATE'2016-01-01'")
    majority = train.groupBy("star_rating").count().orderBy(F.desc("count"), "star_rating").first()[0]
    test = fact.where("star_rating BETWEEN 1 AND 5 AND review_date BETWEEN DATE'2016-01-01' AND DATE'2024-12-31'")
    joined = test.select("review_id", "star_rating").join(pred, "review_id", "left")
    r = joined.agg(
        F.count("*").alias("n"), F.count("predicted_star").alias("predicted"),
        F.avg((F.col("predicted_star") == F.col("star_rating")).cast("double")).alias("acc"),
        F.avg(F.abs(F.col("predicted_star") - F.col("star_rating"))).alias("mae"),
        F.avg((F.col("star_rating") == majority).cast("double")).alias("base_acc"),
        F.avg(F.abs(F.col("star_rating") - majority)).alias("base_mae")).first()
    assert r.n == r.predicted
    assert r.acc > r.base_acc and r.mae < r.base_mae
    assert PipelineModel.load(model_path) is not None
    assert pred.where(~F.col("predicted_star").between(1, 5)).count() == 0


def test_helpfulness_model_outputs_probabilities(spark, small):
    fact = current_fact(read_reviews(spark, LandingArea.at(small).reviews))
    out = helpfulness_from_text(fact)
    assert out.count() > 0
    assert out.where(~F.col("helpful_probability").between(0.0, 1.0)).count() == 0
    later = fact.where("star_rating BETWEEN 1 AND 5 AND review_date BETWEEN DATE'2016-01-01' AND DATE'2024-12-31'")
    unvoted = later.where("total_votes = 0")
    assert out.count() == later.count() and unvoted.count() > 0
    assert out.join(unvoted, "review_id").where("actually_helpful IS NOT NULL").count() == 0


def test_topics_cover_every_review_once(spark, small):
    fact = current_fact(read_reviews(spark, LandingArea.at(small).reviews))
    topics = review_topic_clusters(fact, topics=4)
    assert topics.agg(F.sum("reviews")).first()[0] == fact.count()
    shares = topics.groupBy("product_category_code").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


@pytest.mark.parametrize("learn", [helpfulness_from_text, star_rating_from_text, review_topic_clusters])
def test_texts_are_read_once_however_often_a_model_passes_over_them(spark, learn):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def body(n):
        read.add(1)
        return f"invented {'abcdefg'[n % 7] * 4} {'hijkl'[n % 5] * 4}"

    n = F.col("id")
    fact = spark.range(0, 60, numPartitions=3).select(
        n.cast("string").alias("review_id"), F.lit("Toys").alias("product_category_code"),
        F.lit("made up").alias("review_headline"), body(n).alias("review_body"),
        F.make_date(2014 + n % 4, F.lit(5), F.lit(1)).alias("review_date"), (n % 5 + 1).cast("smallint").alias("star_rating"),
        (n % 3).cast("int").alias("helpful_votes"), F.lit(2).alias("total_votes"))
    assert learn(fact).count() > 0
    assert read.value == 60
