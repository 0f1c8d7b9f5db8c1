"""Bring a newly delivered country list into the country dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewhouse.operators.staging import clean_countries
from reviewhouse.operators.upsert import upsert
from reviewhouse.sources.landing import read_country_list


def refresh_countries(dimension: DataFrame, delivered: str, set_aside: str) -> tuple[DataFrame, int]:
    """The dimension after loading the list at ``delivered``, and how many of its records can't be read.

    Each readable country replaces the row of its code; all other rows stay,
    placeholders included. The text of unreadable records is appended to the
    folder ``set_aside``, for whoever mends them.
    """
    records = read_country_list(dimension.sparkSession, delivered)
    broken = records.where("unreadable IS NOT NULL").select("unreadable")
    count = broken.count()
    if count:
        broken.write.mode("append").text(set_aside)
    return upsert(dimension, clean_countries(records.where("unreadable IS NULL")), "country_code"), count
