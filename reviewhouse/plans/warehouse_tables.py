"""The review warehouse as fifteen Parquet tables of the session catalog.

``stg`` holds the six staged sets of the last batch, ``dds`` the fact and six
dimensions, ``dm`` the daily ratings mart and ``etl`` the quality log. All are
typed tables that ``insertInto`` fills and any SQL user can read::

    tables = WarehouseTables.create(spark, "/data/warehouse")
    tables.fill(reviews, countries, checks)
    tables.withdraw_batch(reviews, 7)
    spark.sql("SELECT * FROM dm.product_rating_day")

:meth:`WarehouseTables.fill` brings the tables from any content to the state
after all batches of a landing area at once, with one shuffle per table instead
of one load per batch. Batch-by-batch loads of a running feed are the work of
:mod:`reviewhouse.plans.warehouse`.

The fact is partitioned by review year and the mart by year, so a correction
rewrites only years that it touches. Every step of it can be repeated: a
correction that was stopped is completed by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.operators import quality as Q
from reviewhouse.operators import staging as S
from reviewhouse.operators.generated import calendar_dimension, rating_dimension
from reviewhouse.operators.mart import product_rating_day
from reviewhouse.operators.sizing import broadcast_if_small
from reviewhouse.plans.batches import current_products
from reviewhouse.plans.warehouse import batch_number, declared_checks, run_together, stage_batch
from reviewhouse.session import scratch_folder
from reviewhouse.sources.schemas import (
    DIM_CATEGORY_COLUMNS,
    DIM_COUNTRY_COLUMNS,
    FACT_TABLE_SCHEMA,
    MART_KEY,
    MART_TABLE_SCHEMA,
    QUALITY_LOG_SCHEMA,
    REVIEW_SCHEMA,
)


def _texts(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


_CUSTOMER = T.StructType([T.StructField("customer_id", T.LongType())])
_PRODUCT = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("product_parent", T.LongType()),
                         T.StructField("product_title", T.StringType()), T.StructField("category_code", T.StringType())])

#: Table -> schema and the column that partitions it, which comes last.
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "stg.review": (REVIEW_SCHEMA, None),
    "stg.customer": (_CUSTOMER, None),
    "stg.product": (_PRODUCT, None),
    "stg.product_category": (_texts(DIM_CATEGORY_COLUMNS), None),
    "stg.marketplace": (_texts(["marketplace_code"]), None),
    "stg.country": (_texts(DIM_COUNTRY_COLUMNS), None),
    "dds.fct_review": (T.StructType([f for f in FACT_TABLE_SCHEMA.fields if f.name != "batch_id"]), "review_year"),
    "dds.dim_customer": (_CUSTOMER, None),
    "dds.dim_product": (_PRODUCT, None),
    "dds.dim_product_category": (_texts(DIM_CATEGORY_COLUMNS), None),
    "dds.dim_country": (_texts(DIM_COUNTRY_COLUMNS), None),
    "dds.dim_rating": (T.StructType([T.StructField("star_rating", T.ShortType()),
                                     T.StructField("rating_title", T.StringType())]), None),
    "dds.dim_calendar": (None, None),
    "dm.product_rating_day": (MART_TABLE_SCHEMA, "year"),
    "etl.check_dq": (QUALITY_LOG_SCHEMA, None),
}

#: The partition of rows without a date.
UNDATED = 0


@dataclass
class WarehouseTables:
    """The warehouse's tables in the databases ``<prefix>stg``, ``<prefix>dds``, ``<prefix>dm`` and ``<prefix>etl``."""

    spark: SparkSession
    prefix: str = ""

    @classmethod
    def create(cls, spark: SparkSession, folder: str, prefix: str = "") -> "WarehouseTables":
        """Register the fifteen tables with their files under ``folder``, and fill calendar and ratings.

        Catalog entries of an earlier warehouse give way; its files stay where
        they are, except that tables under the same ``folder`` keep their rows
        until they are filled again. Other tables in these databases stay. A
        managed table of the same name isn't the warehouse's own, so it
        raises an error rather than being dropped with its data.
        """
        tables = cls(spark, prefix)
        fixed = {"dds.dim_rating": rating_dimension(spark), "dds.dim_calendar": calendar_dimension(spark)}
        for table, (schema, partition) in TABLES.items():
            name = tables.name(table)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
            if spark.catalog.tableExists(name):
                kind = spark.catalog.getTable(name).tableType
                if kind == "MANAGED":
                    raise ValueError(f"{name} exists and was not made by this warehouse")
                spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
            columns = (schema or fixed[table].schema).fields
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
            spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet "
                      f"{f'PARTITIONED BY ({partition})' if partition else ''} "
                      f"LOCATION '{folder.rstrip('/')}/{table.replace('.', '/')}'")
            if partition and spark.conf.get("spark.sql.catalogImplementation") == "hive":
                spark.sql(f"MSCK REPAIR TABLE {name}")
        for table, rows in fixed.items():
            tables.replace(table, rows.coalesce(1))
        return tables

    def name(self, table: str) -> str:
        return self.prefix + table

    def table(self, table: str) -> DataFrame:
        """The rows of a table, such as ``dds.fct_review``."""
        return self.spark.table(self.name(table))

    def tables(self) -> dict[str, DataFrame]:
        return {table: self.table(table) for table in TABLES}

    def replace(self, table: str, rows: DataFrame) -> None:
        """Truncate a table and load ``rows`` into it, matching columns by name."""
        rows.select(*self.table(table).columns).write.insertInto(self.name(table), overwrite=True)

    # ----- filling -----------------------------------------------------------------------------
    def fill(self, reviews: DataFrame, countries: DataFrame, checks: DataFrame, run_ts: dt.datetime | None = None) -> None:
        """Bring all tables to the state after every batch of ``reviews``, whatever they held before.

        The staging tables end with the sets of the last batch, and the
        quality log with the findings of one run over the filled tables.
        """
        last = reviews.agg(F.coalesce(F.max(batch_number()), F.lit(0))).first()[0]
        staged = stage_batch(reviews.where(batch_number() == last), countries)
        marketplaces = S.distinct_marketplaces(reviews)
        filled = {f"stg.{entity}": rows for entity, rows in staged.items()} | {
            "dds.fct_review": _by_year(S.current_fact(reviews.withColumn("batch_id", batch_number())),
                                       "review_date", "review_year"),
            "dds.dim_customer": S.distinct_customers(reviews),
            "dds.dim_product": current_products(reviews.withColumn("batch_id", batch_number())),
            "dds.dim_product_category": S.product_categories(reviews).where("category_code IS NOT NULL"),
            "dds.dim_country": S.countries_with_placeholders(S.clean_countries(countries), marketplaces),
        }
        with overwriting(self.spark, "static"):
            run_together([lambda table=table, rows=rows: self.replace(table, rows) for table, rows in filled.items()])
            mart = product_rating_day(self.table("dds.fct_review"))
            self.replace("dm.product_rating_day", _by_year(mart, "cdate", "year"))
        self.log_checks(checks, last, run_ts or dt.datetime.now(dt.timezone.utc))

    def log_checks(self, checks: DataFrame, batch_id: int, run_ts: dt.datetime) -> None:
        """Replace the quality log by the non-zero counts of one run of the declared checks."""
        found = Q.run_checks(declared_checks(checks), self.tables()).where("row_number > 0")
        param = F.to_json(F.struct("check_type", "table_name", "column_name", "ref_table", "ref_column"))
        # At most one row per declared check: a short list.
        number = F.expr("row_number() OVER (ORDER BY check_id)").cast("bigint")
        self.replace("etl.check_dq", found.withColumns({
            "id": number, "batch_id": F.lit(batch_id), "cdate": F.lit(run_ts), "param": param}).coalesce(1))

    # ----- corrections -------------------------------------------------------------------------
    def withdraw_batch(self, reviews: DataFrame, batch_id: int) -> None:
        """Bring fact, dimensions and mart to the state they would have if a batch had never landed.

        ``reviews`` are all landed rows, those of the batch too. Only what the
        batch carried is worked out anew from the other rows: its reviews get
        their version from the highest other batch, or go; customers, products,
        categories and placeholder countries that only it carried go. The
        country list, staging tables and quality log stay.
        """
        same = batch_number() == batch_id
        self.leave_out(reviews.where(same), reviews.where(~same))

    def leave_out(self, gone: DataFrame, rest: DataFrame) -> None:
        """Take the landed rows ``gone`` back out of tables that were filled from them and ``rest``."""
        # The keys of one batch are sent to the fact and the landed rows, which then need no shuffle.
        ids = broadcast_if_small(self._written(gone.select("review_id").where("review_id IS NOT NULL").distinct()))
        others = rest.join(ids, "review_id", "left_semi").withColumn("batch_id", batch_number())
        # All versions of these reviews, so that the days to refresh don't depend on what the fact holds by now.
        versions = S.fact_rows(gone, keep_batch=False).unionByName(S.fact_rows(others, keep_batch=False))
        self._replace_rows("dds.fct_review", ids, _by_year(S.current_fact(others), "review_date", "review_year"),
                           versions.select(_year("review_date").alias("review_year")))
        groups = versions.where("review_date IS NOT NULL").select(
            F.col("review_date").alias("cdate"), "product_id", "marketplace").distinct()
        self._refresh_mart(broadcast_if_small(self._written(groups)))

        customers = S.distinct_customers(gone).join(S.distinct_customers(rest), "customer_id", "left_anti")
        products = gone.select("product_id").where("product_id IS NOT NULL").distinct()
        described = current_products(rest.join(products, "product_id", "left_semi").withColumn("batch_id", batch_number()))
        categories = (S.product_categories(gone).select("category_code")
                      .join(S.product_categories(rest), "category_code", "left_anti"))
        unknown = (S.distinct_marketplaces(gone).join(S.distinct_marketplaces(rest), "marketplace_code", "left_anti")
                   .select(F.col("marketplace_code").alias("country_code"), F.lit("None").alias("country_name")))
        for table, keys, rows in [("dds.dim_customer", customers, None), ("dds.dim_product", products, described),
                                  ("dds.dim_product_category", categories, None), ("dds.dim_country", unknown, None)]:
            self._replace_rows(table, keys, rows)

    def _refresh_mart(self, groups: DataFrame) -> None:
        """Recompute the mart rows of ``groups`` (day, product, marketplace) from the fact."""
        fact = self.table("dds.fct_review")
        same = [fact.review_date == groups.cdate, fact.product_id.eqNullSafe(groups.product_id),
                fact.marketplace.eqNullSafe(groups.marketplace), fact.review_year == F.year(groups.cdate)]
        fresh = product_rating_day(fact.join(groups, same, "left_semi"))
        self._replace_rows("dm.product_rating_day", groups, _by_year(fresh, "cdate", "year"),
                           groups.select(_year("cdate").alias("year")))

    def _replace_rows(self, table: str, keys: DataFrame, rows: DataFrame | None, years: DataFrame | None = None) -> None:
        """Take out the rows that match ``keys`` in all its columns (NULLs match), and put ``rows`` in.

        Of a table that is partitioned by year, only ``years`` are read and written.
        """
        old, partition = self.table(table), TABLES[table][1]
        if partition:
            # At most one row per calendar year.
            touched = sorted(row[0] for row in years.distinct().collect())
            old = old.where(F.col(partition).isin(touched))
        kept = old.join(keys, [old[c].eqNullSafe(keys[c]) for c in keys.columns], "left_anti")
        after = kept if rows is None else kept.unionByName(rows.select(*kept.columns))
        after = self._written(after)
        if not partition:
            self.replace(table, after)
            return
        left = {row[0] for row in after.select(partition).distinct().collect()}
        with overwriting(self.spark, "dynamic"):
            self.replace(table, after)
        emptied = set(touched) - left
        for year in emptied:
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in old.schema if f.name != partition)
            self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION ({partition} = {year}) SELECT {nulls} WHERE false")
        if emptied and table == "dm.product_rating_day":
            # An emptied partition keeps an empty file. The mart is small enough to be written without it.
            with overwriting(self.spark, "static"):
                self.replace(table, _by_year(self._written(self.table(table)), "cdate", "year"))

    def _written(self, rows: DataFrame) -> DataFrame:
        """A copy of ``rows`` outside the tables, which can't be read while they are overwritten."""
        folder = scratch_folder(self.spark, "corrected")
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def overwriting(spark: SparkSession, partitions: str) -> Iterator[None]:
    """Let overwrites replace all partitions (``static``) or only those with new rows (``dynamic``)."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, partitions)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _year(day: str) -> F.Column:
    return F.coalesce(F.year(day), F.lit(UNDATED))


def _by_year(rows: DataFrame, day: str, partition: str) -> DataFrame:
    """Add the partition column, and deal rows so that each task writes a range of days into few files."""
    dated = rows.withColumn(partition, _year(day))
    return dated.repartitionByRange(partition, day).sortWithinPartitions(partition, day)
