"""The warehouse in the session catalog: four namespaces and fifteen tables.

``stg`` holds the six staging tables, ``dds`` the fact and six dimensions,
``dm`` the daily ratings mart and ``etl`` the quality log. Staging tables and
the two fixed dimensions are Parquet tables at fixed locations, replaced by
truncate-and-load; the fact, the snapshot dimensions, the mart and the log
are views over the current files, re-pointed after every load, so
``spark.sql("SELECT ... FROM dds.fct_review")`` always sees the latest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewhouse.operators.generated import calendar_dimension, rating_dimension
from reviewhouse.operators.staging import review_order
from reviewhouse.plans.warehouse import DIMENSIONS, Warehouse
from reviewhouse.sources import storage
from reviewhouse.sources.schemas import (
    FACT_COLUMNS,
    FACT_TABLE_SCHEMA,
    MART_COLUMNS,
    MART_KEY,
    MART_TABLE_SCHEMA,
    QUALITY_LOG_SCHEMA,
    REVIEW_SCHEMA,
)

NAMESPACES = ["stg", "dds", "dm", "etl"]

STAGING_SCHEMAS = {
    "review": REVIEW_SCHEMA,
    "marketplace": T.StructType([T.StructField("marketplace_code", T.StringType())]),
    "customer": T.StructType([T.StructField("customer_id", T.LongType())]),
    "product": T.StructType([T.StructField("product_id", T.StringType()), T.StructField("product_parent", T.LongType()),
                             T.StructField("product_title", T.StringType()),
                             T.StructField("category_code", T.StringType())]),
    "product_category": T.StructType([T.StructField("category_code", T.StringType()),
                                      T.StructField("category_name", T.StringType())]),
    "country": T.StructType([T.StructField(c, T.StringType()) for c in
                             ["country_code", "country_name", "continent_code", "continent_name"]]),
}

DIMENSION_SCHEMAS = {
    "dim_customer": STAGING_SCHEMAS["customer"],
    "dim_product": STAGING_SCHEMAS["product"],
    "dim_product_category": STAGING_SCHEMAS["product_category"],
    "dim_country": STAGING_SCHEMAS["country"],
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _empty_select(schema: T.StructType) -> str:
    cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    return f"SELECT {cols} WHERE false"


def replace_table(df: DataFrame, table: str) -> None:
    """Truncate ``table`` and load ``df`` into it, matching columns by position."""
    df.write.insertInto(table, overwrite=True)


def create_warehouse(spark: SparkSession, root: str, reset: bool = False) -> Warehouse:
    """Create the warehouse at ``root`` and register its namespaces and tables.

    Existing tables are kept unless ``reset`` is set, which drops the
    warehouse's own tables and views (catalog entries only; files under ``root``
    are left in place) before creating them again. Other tables in these
    namespaces stay. The calendar and rating dimensions are (re)filled.
    """
    if reset:
        for table in [f"stg.{entity}" for entity in STAGING_SCHEMAS] + ["dds.dim_rating", "dds.dim_calendar"]:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        for view in ["dds.fct_review", *(f"dds.{name}" for name in DIMENSION_SCHEMAS), "dm.product_rating_day",
                     "etl.check_dq"]:
            spark.sql(f"DROP VIEW IF EXISTS {view}")
    wh = Warehouse(spark, root, publish_catalog=True)
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    for entity, schema in STAGING_SCHEMAS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS stg.{entity} ({_ddl(schema)}) USING parquet "
                  f"LOCATION '{wh.path('stg', entity)}'")
    rating = rating_dimension(spark)
    calendar = calendar_dimension(spark)
    for name, df in [("dim_rating", rating), ("dim_calendar", calendar)]:
        spark.sql(f"CREATE TABLE IF NOT EXISTS dds.{name} ({_ddl(df.schema)}) USING parquet "
                  f"LOCATION '{wh.path('dds', name)}'")
        replace_table(df.coalesce(1), f"dds.{name}")
    publish(wh)
    return wh


def _fact_view_sql(wh: Warehouse) -> str:
    cols = ", ".join(f"`{c}`" for c in FACT_COLUMNS + ["batch_id"])
    base_unit, delta_units = wh._fact_layout()
    if base_unit is None and not delta_units:
        return _empty_select(T.StructType([f for f in FACT_TABLE_SCHEMA.fields if f.name in FACT_COLUMNS]))
    order = ", ".join(c._jc.toString() for c in review_order(by_batch=True))
    base = f"SELECT {cols} FROM parquet.`{wh.fact_path}/base={base_unit}`" if base_unit is not None else None
    deltas = " UNION ALL ".join(f"SELECT {cols} FROM parquet.`{wh.fact_path}/load={u}`" for u in delta_units)
    out = ", ".join(f"`{c}`" for c in FACT_COLUMNS)
    if not deltas:
        return f"SELECT {out} FROM ({base})"
    ranked = (f"SELECT {out} FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {order}) AS _pick "
              f"FROM contested) WHERE _pick = 1")
    if base is None:
        return f"WITH contested AS ({deltas}) {ranked}"
    return (f"WITH d AS ({deltas}), b AS ({base}), ids AS (SELECT DISTINCT review_id FROM d), "
            f"contested AS (SELECT {cols} FROM b LEFT SEMI JOIN ids USING (review_id) UNION ALL SELECT {cols} FROM d) "
            f"SELECT {out} FROM b LEFT ANTI JOIN ids USING (review_id) UNION ALL {ranked}")


def _mart_view_sql(wh: Warehouse) -> str:
    """The mart's files with the touched rows of each later load replaced, in order."""
    if not storage.has_data_files(wh.spark, wh.mart_path):
        return _empty_select(T.StructType([f for f in MART_TABLE_SCHEMA.fields if f.name != "year"]))
    cols = ", ".join(f"`{c}`" for c in MART_COLUMNS)
    mart = f"SELECT {cols} FROM parquet.`{wh.mart_path}`"
    for unit in wh._unmerged():
        same = " AND ".join(f"m.{c} <=> t.{c}" for c in MART_KEY)
        mart = (f"SELECT {cols} FROM ({mart}) m LEFT ANTI JOIN parquet.`{wh.work(unit, 'touched')}` t ON {same} "
                f"UNION ALL SELECT {cols} FROM parquet.`{wh.work(unit, 'fresh')}`")
    return mart


def publish(wh: Warehouse) -> None:
    """Point the catalog views at the warehouse's current files."""
    spark = wh.spark
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    spark.sql(f"CREATE OR REPLACE VIEW dds.fct_review AS {_fact_view_sql(wh)}")
    for name, schema in DIMENSION_SCHEMAS.items():
        units = wh._units("dds", name)
        cols = ", ".join(f"`{c}`" for c in schema.names)
        loads = " UNION ALL ".join(f"SELECT {cols}, {u} AS load FROM parquet.`{wh.path('dds', name, f'load={u}')}`"
                                   for u in units)
        body = (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {DIMENSIONS[name]} ORDER BY load DESC) "
                f"AS _pick FROM ({loads})) WHERE _pick = 1" if units else _empty_select(schema))
        spark.sql(f"CREATE OR REPLACE VIEW dds.{name} AS {body}")
    spark.sql(f"CREATE OR REPLACE VIEW dm.product_rating_day AS {_mart_view_sql(wh)}")
    log_cols = ", ".join(f"`{c}`" for c in QUALITY_LOG_SCHEMA.names)
    log = (f"SELECT {log_cols} FROM parquet.`{wh.log_path}`" if storage.has_data_files(spark, wh.log_path)
           else _empty_select(QUALITY_LOG_SCHEMA))
    spark.sql(f"CREATE OR REPLACE VIEW etl.check_dq AS {log}")
