"""Fixed dimensions: the calendar and the rating labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default calendar bounds (inclusive).
CALENDAR_START = dt.date(1995, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)

# Star rating labels, 1 to 5 stars.
RATING_LABELS = ["Very bad", "Bad", "Not good", "Good", "VeryExcellent"]


def calendar_attributes(day: str = "cdate") -> list:
    """Calendar attribute columns of a date column, unpadded English names."""
    d = F.col(day)
    return [
        d.alias("cdate"),
        F.date_format(d, "dd").alias("day"),
        (F.weekday(d) + 1).cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.year(d).cast("smallint").alias("year"),
    ]


def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with its attributes.

    The days are generated by ``sequence`` on the executors; ISO weekday
    numbers run Monday 1 to Sunday 7.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("cdate"))
    return days.select(*calendar_attributes("cdate"))


def rating_dimension(spark: SparkSession, labels: list[str] | None = None) -> DataFrame:
    """Five rows: star rating 1 to 5 and its label."""
    labels = labels or RATING_LABELS
    rows = [(k + 1, label) for k, label in enumerate(labels)]
    return spark.createDataFrame(rows, "star_rating int, rating_title string").select(
        F.col("star_rating").cast("smallint"), "rating_title")
