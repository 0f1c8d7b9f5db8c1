"""The working zone: semicolon-delimited text folders handed between load steps.

Writer and reader share one set of options so that a round trip loses
nothing: ``;`` between fields, a header line, ``"`` as quote and escape, the
NULL marker ``\\N`` (text that reads like it gets one more backslash), no
trimming, records spanning lines, microsecond timestamps, and a reader that
fails on a malformed row instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_SHARED = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _marked_text(df: DataFrame, like_marker: str, change) -> DataFrame:
    """Apply ``change`` to the texts that match ``like_marker``."""
    texts = {f.name for f in df.schema.fields if f.dataType == StringType()}
    return df.select(*[F.when(F.col(c).rlike(like_marker), change(F.col(c))).otherwise(F.col(c)).alias(c)
                       if c in texts else F.col(c) for c in df.columns])


def write_delimited(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` to the folder ``path`` as delimited text (``files`` output files when given).

    By default the folder must not exist yet, so nothing already there is
    replaced; pass ``mode="overwrite"`` to replace a working-zone folder the
    caller owns.
    """
    out = _marked_text(df, r"^\\+N\z", lambda text: F.concat(F.lit("\\"), text))
    out = out.coalesce(files) if files else out
    writer = out.write.mode(mode)
    for k, v in _SHARED.items():
        writer = writer.option(k, v)
    writer.option("quoteAll", "false").option("escapeQuotes", "true").option("lineSep", "\n").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a delimited folder by column position into ``schema``.

    The header line is skipped, not matched by name; a row that does not fit
    the schema raises an error.
    """
    reader = spark.read.schema(schema)
    for k, v in _SHARED.items():
        if k == "emptyValue":
            v = ""
        reader = reader.option(k, v)
    rows = reader.option("multiLine", "true").option("mode", "FAILFAST").option("enforceSchema", "true").csv(path)
    return _marked_text(rows, r"^\\{2,}N\z", lambda text: F.substring(text, 2, F.length(text)))
