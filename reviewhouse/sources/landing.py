"""Readers for the landing area: review files, the country list and fixed lists.

A landing area is a folder holding ``reviews.parquet`` (a file or a folder of
files, possibly split into ``product_category=<x>`` sub-folders),
``countries.parquet`` or ``countries.json``, and the small control tables
``category_presets``, ``sentiment_lexicon`` and ``quality_checks``. Readers' votes
on reviews land in ``review_votes.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.sources import storage
from reviewhouse.sources.schemas import COUNTRY_SCHEMA, REVIEW_SCHEMA


@dataclass(frozen=True)
class LandingArea:
    """Paths of the inputs of one landing area."""

    reviews: str
    countries: str
    category_presets: str
    sentiment_lexicon: str
    quality_checks: str
    review_votes: str

    @classmethod
    def at(cls, folder: str) -> "LandingArea":
        folder = folder.rstrip("/")
        return cls(
            reviews=f"{folder}/reviews.parquet",
            countries=f"{folder}/countries.parquet",
            category_presets=f"{folder}/category_presets.parquet",
            sentiment_lexicon=f"{folder}/sentiment_lexicon.parquet",
            quality_checks=f"{folder}/quality_checks.parquet",
            review_votes=f"{folder}/review_votes.parquet",
        )


def conform_reviews(raw: DataFrame) -> DataFrame:
    """Cast landed columns by name to the staging types, in staging order.

    Columns missing from the files (for example landing metadata of an older
    feed) come back as typed NULLs; extra columns are dropped.
    """
    present = set(raw.columns)
    cols = []
    for field in REVIEW_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def landed_schema(spark: SparkSession, path: str, for_later_files: bool = False) -> T.StructType:
    """All columns to read from landed review files: those that they have, and the staging columns.

    Where files hold integers of different widths, or nothing has landed yet,
    integers are read in their widest type, and so they are where the schema
    must do ``for_later_files`` too. Otherwise columns keep the files' types,
    which lets filters reach the files.
    """
    fields, widen = {}, True
    if storage.has_data_files(spark, path):
        try:
            fields = {f.name: f for f in spark.read.option("mergeSchema", "true").parquet(path).schema.fields}
            widen = for_later_files
        except Exception as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
    # A folder name such as 007 is text; only a given schema keeps Spark from reading a number.
    fields["product_category"] = REVIEW_SCHEMA["product_category"]
    fields = {f.name: f for f in REVIEW_SCHEMA.fields} | fields
    return T.StructType([T.StructField(f.name, T.LongType() if widen and isinstance(f.dataType, T.IntegralType) else f.dataType)
                         for f in fields.values()])


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read every landed review row, casting each column to its staging type.

    The category comes from ``product_category=<x>`` folder names when the
    files are laid out that way. Columns are matched by name: files may hold
    them in any order, lack some, and hold integers of different widths. An
    empty or missing landing area gives an empty, correctly typed DataFrame
    instead of an error.
    """
    if not storage.has_data_files(spark, path):
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return conform_reviews(spark.read.schema(landed_schema(spark, path)).parquet(path))


#: One JSON record without records inside it; braces in quoted text don't count. Quoted text holds no line ends.
_RECORD = r'\{(?:[^{}"]++|"(?:[^"\\\x00-\x1F]++|\\.)*+")*+\}'


def read_country_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a country list with its six nullable fields and ``unreadable``: the text of a record that can't be read.

    JSON files hold an array or records one after another, on one line each or
    on several. A broken record becomes a row of its own, with nothing but its
    text, wherever it stands; the records around it are read. Parquet files
    are cast to the same fields; where the named Parquet file is missing, a
    ``.json`` file of that name is read. No file gives no rows.
    """
    if path.rstrip("/").endswith(".parquet") and not storage.has_data_files(spark, path):
        path = path.rstrip("/").removesuffix(".parquet") + ".json"
    schema = T.StructType([*COUNTRY_SCHEMA.fields, T.StructField("unreadable", T.StringType())])
    if not storage.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    if path.rstrip("/").endswith(".parquet"):
        raw = spark.read.parquet(path).withColumn("unreadable", F.lit(None))
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    between = F.flatten(F.transform(F.split("value", _RECORD, -1), lambda rest: F.split(rest, r"\n\s*(?=\{)")))
    texts = F.concat(F.regexp_extract_all("value", F.lit(_RECORD), 0),
                     F.transform(between, lambda rest: F.regexp_replace(rest, r"^[\s,\[\]\uFEFF]+|[\s,\[\]]+$", "")))
    record = spark.read.text(path, wholetext=True).select(F.explode(texts).alias("text")).where("text <> ''")
    readable = F.col("text").startswith("{") & F.get_json_object("text", "$").isNotNull()
    fields = F.from_json(F.when(readable, F.col("text")), COUNTRY_SCHEMA)
    return record.select(fields.alias("fields"), F.when(~readable, F.col("text")).alias("unreadable")).select(
        "fields.*", "unreadable")


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """The readable records of a country list (see :func:`read_country_list`) with their six nullable fields."""
    return read_country_list(spark, path).where("unreadable IS NULL").drop("unreadable")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a small control table (presets, lexicon, check list)."""
    return spark.read.parquet(path)
