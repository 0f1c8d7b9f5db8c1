"""The landing area as a file stream of review rows.

New files are picked up in arrival order; the stream's checkpoint records
which files were processed, so a restarted query resumes without reading a
file twice and landing files are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewhouse.sources import storage
from reviewhouse.sources.landing import conform_reviews, landed_schema
from reviewhouse.sources.schemas import REVIEW_SCHEMA


def file_stream(spark: SparkSession, landing: str, schema: T.StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of Parquet files as they land.

    ``landing`` is a folder of files or a single file (then its folder is
    watched for files of that name).
    """
    fs, path = storage._fs_and_path(spark, landing)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(landing)


def review_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed review rows, cast to the staging types.

    The stream can start before the first file lands, in a folder that is
    created if need be. Files may differ as in :func:`read_reviews`.
    """
    fs, path = storage._fs_and_path(spark, landing)
    if not fs.globStatus(path) and not set(landing) & set("*?[{"):
        fs.mkdirs(path)
    return conform_reviews(file_stream(spark, landing, landed_schema(spark, landing, for_later_files=True), max_files_per_trigger))


def unify_landed_files(spark: SparkSession, landing: str, uniform: str, checkpoint: str) -> DataFrame:
    """Copy the rows of newly landed review files into a uniform landing area, and return all its rows.

    The area has one layout: the staging columns with their types, in
    ``product_category`` folders. Each run takes the files that landed since
    the last one, many small files together, and leaves them as they are. A
    stopped run is completed by the next without losing or repeating rows. A
    number that doesn't fit its type stops the run.
    """
    with_errors = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        (review_stream(spark, landing).writeStream.format("parquet").partitionBy("product_category")
         .option("path", uniform).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", with_errors)
    if not storage.has_data_files(spark, uniform):
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return spark.read.schema(REVIEW_SCHEMA).parquet(uniform).select(*REVIEW_SCHEMA.names)
