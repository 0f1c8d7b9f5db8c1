"""The corpus operators over a folder of tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.llm.class_language_model import score_texts
from reviewhouse.llm.decontamination import benchmark_report
from reviewhouse.llm.lexical_search import search
from reviewhouse.llm.page_text import extract_text
from reviewhouse.llm.quality_classifier import TRAINING_TEXTS, fit_quality, score_quality
from reviewhouse.llm.repeated_passages import remove_repeated_passages
from reviewhouse.llm.secret_scan import SecretScanner, find_candidates, label_findings
from reviewhouse.llm.shingle_join import similar_groups
from reviewhouse.llm.source_mixing import mix_sources
from reviewhouse.llm.tables import written
from reviewhouse.llm.toxicity import fit_toxicity, score_toxicity
from reviewhouse.session import checkpoint_root


def fold(folds: int = 5) -> Column:
    """A document's fold, 0 to ``folds - 1``, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 400 bytes that stand more than once in the documents; sizes and a digest of what stays."""
    cleaned = remove_repeated_passages(documents(spark, folder), length=400)
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class language model learnt from four fifths of them."""
    return score_texts(documents(spark, folder), held_out=fold() == 1)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and again, by source name in code-point order, documents without a source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (place % 3 + 1).cast("int")).alias("weight"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources to set weights; how many words of each document the mix takes."""
    docs = documents(spark, folder)
    described, mix = mix_sources(docs, source_weights(docs))
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return described.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by at least 85 per cent."""
    return similar_groups(documents(spark, folder), words=4, similarity=0.85)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find ten-word benchmark windows in the documents."""
    found = benchmark_report(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_labels(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """The labelled texts that the quality classifier learns from, out of four fifths of the labels.

    They are chosen by a hash of their ids, before any text is read.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold() != 0).where("quality IS NOT NULL")
    chosen = (labels.select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_TEXTS))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier learnt from the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = score_quality(docs, fit_quality(quality_labels(spark, folder, docs)))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def visible_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials leaked in the documents, judged by a forest that learnt from labelled findings."""
    checkpoint_root(spark)
    docs = documents(spark, folder)
    found = written(find_candidates(docs), "candidates")
    scanner = SecretScanner.fit(label_findings(found))
    return scanner.judge(found).where("probability >= 0.5").select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    checkpoint_root(spark)
    return search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=50)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a classifier learnt from four fifths of the labelled ones."""
    checkpoint_root(spark)
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold() != 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label"))))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
