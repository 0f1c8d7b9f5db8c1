"""Models over review text with Spark ML: star ratings, helpfulness and topics.

Text features are built on the executors (tokenising into lower-cased letter
runs, hashing term frequencies, IDF weighting), and models are fitted with
Spark ML's distributed optimisers, so nothing is gathered on the driver.
Fitting reads its input many times, so words are counted once and their counts
stored; texts are read, shuffled and cut into words only for that.
Models are judged on reviews written after the training period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions.columns import rated
from reviewhouse.session import checkpoint_root, scratch_folder

# Reviews written before this day train the models; later ones test them.
TRAIN_BEFORE = dt.date(2016, 1, 1)
TEST_UNTIL = dt.date(2024, 12, 31)


def review_text(fact: DataFrame) -> DataFrame:
    """Fact rows with ``text``: headline and body joined, NULL text as empty."""
    return fact.withColumn("text", F.concat_ws(" ", F.coalesce("review_headline", F.lit("")),
                                               F.coalesce("review_body", F.lit(""))))


def _word_counts(num_features: int = 1 << 18) -> PipelineModel:
    """Cut ``text`` into words and count them, hashed to ``num_features`` places: ``tf``."""
    return PipelineModel([
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)])


def _stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to the shared work folder and read them from there."""
    folder = scratch_folder(rows.sparkSession, "word-counts")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _learn_and_predict(rows: DataFrame, words: PipelineModel, stages: list, model_path: str | None) -> DataFrame:
    """Fit ``stages`` to the word counts of the earlier ``rows`` with a ``label``; apply them to the later rows.

    The fitted pipeline, which starts from ``text``, is saved to ``model_path`` when given.
    """
    later = F.col("review_date") >= F.lit(TRAIN_BEFORE)
    used = review_text(rows.where((later | F.col("label").isNotNull()) & (F.col("review_date") <= F.lit(TEST_UNTIL))))
    counted = _stored(words.transform(used).drop("text", "tokens", "review_headline", "review_body"))
    train, test = split_by_date(counted)
    model = Pipeline(stages=stages).fit(train)
    if model_path:
        PipelineModel([*words.stages, *model.stages]).write().overwrite().save(model_path)
    return model.transform(test)


def split_by_date(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (written before 2016) and test rows (2016 to 2024)."""
    train = rows.where(F.col("review_date") < F.lit(TRAIN_BEFORE))
    test = rows.where(F.col("review_date").between(F.lit(TRAIN_BEFORE), F.lit(TEST_UNTIL)))
    return train, test


def star_rating_from_text(fact: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted stars (1-5) of reviews written 2016-2024, from a model trained on earlier reviews.

    The model is a multinomial logistic regression on TF-IDF of headline and
    body, its label stars minus one. The fitted pipeline is saved to
    ``model_path`` when given.
    """
    rows = (fact.where(rated()).select("review_id", "review_headline", "review_body", "review_date", "star_rating")
            .withColumn("label", (F.col("star_rating") - 1).cast("double")))
    stages = [IDF(inputCol="tf", outputCol="text_features", minDocFreq=2),
              LogisticRegression(featuresCol="text_features", labelCol="label", family="multinomial",
                                 regParam=0.1, elasticNetParam=0.0, maxIter=60)]
    scored = _learn_and_predict(rows, _word_counts(), stages, model_path)
    return scored.select("review_id", (F.col("prediction") + 1).cast("smallint").alias("predicted_star"))


def helpful_label() -> F.Column:
    """1 when at least half of a review's votes call it helpful; NULL without votes or with impossible ones."""
    voted = (F.col("total_votes") >= 1) & (F.col("helpful_votes") <= F.col("total_votes"))
    return F.when(voted, (F.col("helpful_votes") * 2 >= F.col("total_votes")).cast("double"))


def helpfulness_from_text(fact: DataFrame, model_path: str | None = None) -> DataFrame:
    """Probability that readers find a review helpful, from its text and star rating.

    A logistic regression on TF-IDF text features plus the one-hot star rating
    is trained on the reviews with votes written before 2016 and applied to all
    rated reviews of 2016-2024, most of which nobody has voted on yet.
    Returns ``review_id, star_rating, helpful_probability, predicted_helpful,
    actually_helpful`` (NULL where no votes tell, see :func:`helpful_label`).
    """
    rows = (fact.where(rated())
            .select("review_id", "review_headline", "review_body", "review_date", "star_rating",
                    "helpful_votes", "total_votes")
            .withColumn("label", helpful_label())
            .withColumn("stars", F.col("star_rating").cast("double")))
    stages = [IDF(inputCol="tf", outputCol="text_features", minDocFreq=2),
              OneHotEncoder(inputCols=["stars"], outputCols=["stars_vec"], handleInvalid="keep"),
              VectorAssembler(inputCols=["text_features", "stars_vec"], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=50)]
    scored = _learn_and_predict(rows, _word_counts(1 << 16), stages, model_path)
    return scored.select(
        "review_id", "star_rating",
        vector_to_array("probability")[1].alias("helpful_probability"),
        F.col("prediction").cast("boolean").alias("predicted_helpful"),
        F.col("label").cast("boolean").alias("actually_helpful"))


def review_topic_clusters(fact: DataFrame, topics: int = 8, top_words: int = 8, seed: int = 11) -> DataFrame:
    """Topics of review text, summarised per category.

    Reviews are embedded as L2-normalised TF-IDF vectors over all their
    non-stop words, hashed to a fixed number of features, and clustered with k-means (so distance
    follows cosine similarity). For every category and topic the job reports
    how many of the category's reviews fall in it, that share, and the topic's
    most frequent words within the category.
    Returns ``product_category_code, topic, reviews, share, top_words``.
    """
    checkpoint_root(fact.sparkSession)
    rows = review_text(fact.select("review_id", "product_category_code", "review_headline", "review_body"))
    words = PipelineModel([
        RegexTokenizer(inputCol="text", outputCol="raw_tokens", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        StopWordsRemover(inputCol="raw_tokens", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 17)])
    # K-means starts from sampled rows: a checkpoint keeps their order, so that topics don't depend on how they are stored.
    counted = words.transform(rows).select("product_category_code", F.array_join("tokens", " ").alias("words"), "tf").checkpoint()
    model = Pipeline(stages=[
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="topic", k=topics, seed=seed, maxIter=30),
    ]).fit(counted)
    assigned = model.transform(counted).select("product_category_code", "topic", "words")
    sizes = assigned.groupBy("product_category_code", "topic").agg(F.count("*").alias("reviews"))
    per_category = Window.partitionBy("product_category_code")
    sizes = sizes.withColumn("share", F.col("reviews") / F.sum("reviews").over(per_category))
    words = (assigned.select("product_category_code", "topic", F.explode(F.split("words", " ")).alias("word")).where("word <> ''")
             .groupBy("product_category_code", "topic", "word").agg(F.count("*").alias("n")))
    rank = Window.partitionBy("product_category_code", "topic").orderBy(F.col("n").desc(), F.col("word").asc())
    top = (words.withColumn("r", F.row_number().over(rank)).where(F.col("r") <= top_words)
           .groupBy("product_category_code", "topic")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("r", "word"))), lambda s: s["word"])
                .alias("top_words")))
    return (sizes.join(top, ["product_category_code", "topic"], "left")
            .select("product_category_code", F.col("topic").cast("int"), "reviews", "share", "top_words"))
