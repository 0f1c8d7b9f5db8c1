"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of side tables, and its result is written as Parquet before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import jobs
from reviewhouse.llm.decontamination import without_benchmark
from reviewhouse.llm.quality_classifier import fit_quality, score_quality
from reviewhouse.llm.secret_scan import SecretScanner, find_candidates, label_findings, redact
from reviewhouse.llm.shingle_join import similar_groups
from reviewhouse.llm.source_mixing import mix_sources, mixed_texts
from reviewhouse.llm.tables import written
from reviewhouse.session import checkpoint_root, scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    weights = fit_quality(jobs.quality_labels(spark, folder, docs.select("doc_id", "text")))
    return score_quality(docs, weights).where("quality >= 0.3").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles.

    That is the row with the smallest ``doc_id``, also where ids repeat. Rows
    without an id come last: one stays only if its group has no row with an id.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, similarity=0.8)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = (rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id").agg(first).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace leaked credentials in the texts, also in rows without a ``doc_id``."""
    checkpoint_root(spark)
    # What to replace depends on the text alone, so its hash serves as the key.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("_others")
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text", others)
    found = written(find_candidates(texts), "candidates")
    secrets = SecretScanner.fit(label_findings(found)).judge(found).where("probability >= 0.5")
    return redact(texts, secrets).select("text", "_others.*").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents' words to shards by their sources' weights: the training texts, in slots."""
    _, dealt = mix_sources(docs, jobs.source_weights(docs))
    return mixed_texts(docs, dealt)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark),
    ("secrets", redact_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
