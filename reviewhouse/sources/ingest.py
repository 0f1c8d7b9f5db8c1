"""Selective ingest: land only the reviews of chosen categories.

Landed reviews are stored in ``product_category=<x>`` folders; selecting
categories by that column lets Spark read only the matching folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.sources.landing import read_reviews
from reviewhouse.sources.schemas import REVIEW_SCHEMA


def preset_category_list(presets: DataFrame, preset: str) -> list[str] | None:
    """Categories named by ``preset``; ``None`` when it stands for every category.

    A preset is a short control list. An unknown name gives an empty list; a
    preset listing only NULL means every category.
    """
    rows = presets.where(F.col("preset") == preset).select("product_category").distinct().collect()
    if not rows:
        return []
    named = sorted(r[0] for r in rows if r[0] is not None)
    return named or None


def land_categories(reviews: DataFrame, dst: str, categories: list[str] | None) -> None:
    """Land the rows of ``categories`` (all when ``None``) under ``dst`` in category folders.

    New files are added beside whatever already landed; nothing under ``dst``
    is replaced or removed.
    """
    rows = reviews if categories is None else reviews.where(F.col("product_category").isin(categories))
    # Range partitioning keeps a large category spread over many tasks.
    (rows.repartitionByRange("product_category", "review_id")
     .write.mode("append").partitionBy("product_category").parquet(dst))


def read_landed_categories(spark: SparkSession, dst: str, categories: list[str] | None) -> DataFrame:
    """Read landed rows of ``categories`` back, touching only their folders."""
    rows = read_reviews(spark, dst)
    if categories is None:
        return rows
    return rows.where(F.col("product_category").isin(categories))


def ingest_categories(spark: SparkSession, reviews: DataFrame, presets: DataFrame, preset: str, dst: str) -> DataFrame:
    """Land the reviews of a preset's categories under ``dst`` and return the landed rows."""
    categories = preset_category_list(presets, preset)
    if categories == []:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    land_categories(reviews, dst, categories)
    return read_landed_categories(spark, dst, categories)
