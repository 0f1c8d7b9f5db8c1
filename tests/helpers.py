import datetime as dt
import decimal
import math

import duckdb

LANDING_TABLES = ["reviews", "countries", "category_presets", "sentiment_lexicon", "quality_checks", "review_votes"]


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sorted_rows(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=str)


def duckdb_rows(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted_rows(con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall())


def shuffled_rows(df):
    """How many rows the exchanges of a query write, with adaptive execution off."""
    def written(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        own = metric.get().value() if node.nodeName() == "Exchange" and metric.isDefined() else 0
        return own + sum(written(node.children().apply(i)) for i in range(node.children().size()))

    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled")
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        run = df.select("*")
        run._jdf.collectToPython()
        return written(run._jdf.queryExecution().executedPlan())
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", adaptive)


def spark_rows(df):
    return sorted_rows(df.collect())
