"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewhouse.session import scratch_folder


def written(rows: DataFrame, purpose: str, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` once as Parquet under the session's checkpoint folder and read them from there.

    ``reader`` may name another session of the application, with settings of its own, to read them.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, purpose)
    rows.write.option("compression", "zstd").parquet(folder)
    return (reader or spark).read.schema(rows.schema).parquet(folder)


def partitions(docs: DataFrame) -> int:
    """The session's number of shuffle partitions, for operators that must name one."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
