"""The review warehouse: staging, upserts, the daily mart and the quality log.

Layout under a warehouse root folder::

    stg/<entity>/                  staged sets of the batch being loaded
    dds/fct_review/load=L/review_year=Y/   rows written by load unit L (a delta)
    dds/fct_review/base=L/review_year=Y/   compacted fact as of load unit L
    dds/dim_<name>/load=L/         dimension rows that load unit L added or changed
    dds/dim_rating/, dds/dim_calendar/   fixed dimensions
    dm/product_rating_day/year=Y/  the daily ratings mart, up to the last load that was merged into it
    etl/check_dq/batch_id=B/       quality-log rows of batch B
    _work/load=L/                  per load: repeated and known review ids, touched and fresh mart rows, merged mart rows
    _loads/                        one marker per load started, one per load finished

Every attempt to load rows gets the next load number, whatever its batch. A
batch is loaded again, whole, when more of its rows have landed; content that
has been loaded before changes nothing.

Plain Parquet has no transactions, so loads are made repeatable instead, and
no table depends on the order of loads. The fact is kept merge-on-read: a load
writes only its own rows as a new delta, and readers resolve each review id to
its row from the highest batch (ties by the batch's own order) by combining
the latest compacted base with the deltas after it. Each load also notes which
of its ids the fact held before. These few alone have several rows, so readers
compare only them and pass all other rows on without a shuffle. The first load
is written as a base; every ``compact_every``
loads the resolved fact is written as a new base. Products keep the batch and
date they were taken from, and a dimension's current row is the one of the
newest load. Which mart rows a load touches is saved before its delta is
written, and these rows are always recomputed from the current fact. A load
writes only these; readers put them in place of the mart's older ones. Once
they amount to a share of the mart, they are merged into it: the years they lie
in are swapped in with dynamic partition overwrite. After a stop, the next load
finishes an interrupted swap and takes over the mart rows the stopped one touched.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.operators import quality as Q
from reviewhouse.operators import upsert as U
from reviewhouse.operators.generated import calendar_dimension, rating_dimension
from reviewhouse.operators.sizing import broadcast_if_small
from reviewhouse.operators.staging import (
    clean_countries,
    distinct_customers,
    distinct_marketplaces,
    fact_rows,
    keep_first,
    keep_latest_review,
    latest_products,
    product_categories,
)
from reviewhouse.sources import storage
from reviewhouse.sources.schemas import (
    DIM_COUNTRY_COLUMNS,
    FACT_COLUMNS,
    FACT_TABLE_SCHEMA,
    MART_TABLE_SCHEMA,
    MART_COLUMNS,
    QUALITY_LOG_SCHEMA,
    REVIEW_SCHEMA,
)

FACT_STORED = FACT_COLUMNS + ["batch_id"]


#: Fewer rows than this per task are not worth files of their own.
ROWS_PER_WRITER = 250_000

#: Loads leave the mart's files alone until they have touched one row in so many.
MART_ROWS_PER_CHANGE = 3

STAGED_ENTITIES = ["review", "customer", "product", "product_category", "marketplace", "country"]
#: Dimensions that loads change, and their keys.
DIMENSIONS = {"dim_customer": "customer_id", "dim_product": "product_id", "dim_product_category": "category_code",
              "dim_country": "country_code"}


def stage_batch(reviews: DataFrame, countries: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six staging sets of one batch.

    ``review`` holds the batch's landed rows as they are; ``customer``,
    ``product``, ``product_category`` and ``marketplace`` are the cleaned
    entity sets; ``country`` is the cleaned country list, or an empty set
    when the batch carries none.
    """
    spark = reviews.sparkSession
    if countries is None:
        country = spark.createDataFrame([], ", ".join(f"{c} string" for c in DIM_COUNTRY_COLUMNS))
    else:
        country = clean_countries(countries)
    return {
        "review": reviews,
        "customer": distinct_customers(reviews),
        "product": latest_products(reviews, dated=True),
        "product_category": product_categories(reviews),
        "marketplace": distinct_marketplaces(reviews),
        "country": country,
    }


def run_together(writes: list) -> None:
    """Submit independent Spark writes at once so their jobs share the cluster.

    Each write is a function without arguments; the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def _one_per_review(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with the latest row of each review id, where only the ids in ``repeated`` have several."""
    repeated = broadcast_if_small(repeated)
    compared = keep_latest_review(rows.join(repeated, "review_id", "left_semi"))
    return rows.join(repeated, "review_id", "left_anti").unionByName(compared)


def _changed(rows: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """The ``rows`` that ``before`` doesn't hold alike; both have each ``key`` once and are compared where the key lies."""
    whole = F.struct(*rows.columns)
    return (rows.join(before.select(key, whole.alias("_before")), key, "left")
            .where(~whole.eqNullSafe(F.col("_before"))).select(*rows.columns))


def _write_by_year(rows: DataFrame, n: int, year: str, order: list[str], path: str, overwrite: str = "static") -> None:
    """Write about ``n`` rows partitioned by ``year``, from where they are, each file sorted by ``order``.

    Small tables are written by few tasks, so that they get few files.
    """
    (rows.coalesce(1 + n // ROWS_PER_WRITER).sortWithinPartitions(year, *order).write.mode("overwrite")
     .option("partitionOverwriteMode", overwrite).option("compression", "zstd").partitionBy(year).parquet(path))


@dataclass
class Warehouse:
    """A review warehouse stored as Parquet folders under ``root``."""

    spark: SparkSession
    root: str
    compact_every: int = 6
    publish_catalog: bool = False

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    # ----- paths -----------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def fact_path(self) -> str:
        return self.path("dds", "fct_review")

    @property
    def mart_path(self) -> str:
        return self.path("dm", "product_rating_day")

    @property
    def log_path(self) -> str:
        return self.path("etl", "check_dq")

    def work(self, unit: int, *parts: str) -> str:
        return self.path("_work", f"load={unit}", *parts)

    # ----- creation --------------------------------------------------------------
    def create(self, calendar_start: dt.date | None = None, calendar_end: dt.date | None = None) -> None:
        """Write the fixed dimensions (calendar and rating labels) if absent."""
        if not storage.is_complete(self.spark, self.path("dds", "dim_rating")):
            rating_dimension(self.spark).coalesce(1).write.mode("overwrite").parquet(self.path("dds", "dim_rating"))
        if not storage.is_complete(self.spark, self.path("dds", "dim_calendar")):
            kwargs = {}
            if calendar_start:
                kwargs["start"] = calendar_start
            if calendar_end:
                kwargs["end"] = calendar_end
            (calendar_dimension(self.spark, **kwargs).coalesce(1)
             .write.mode("overwrite").parquet(self.path("dds", "dim_calendar")))

    # ----- reading ---------------------------------------------------------------
    def fact(self, with_batch: bool = False) -> DataFrame:
        """The current review fact (13 columns, plus the loading ``batch_id`` when asked)."""
        return self._fact_with_year().select(*(FACT_STORED if with_batch else FACT_COLUMNS))

    def _fact_layout(self) -> tuple[int | None, list[int]]:
        """The newest complete base and the complete deltas after it."""
        bases, deltas = [], []
        for sub in storage.list_subfolders(self.spark, self.fact_path):
            kind, _, value = sub.partition("=")
            if kind in ("base", "load") and storage.is_complete(self.spark, f"{self.fact_path}/{sub}"):
                (bases if kind == "base" else deltas).append(int(value))
        base = max(bases) if bases else None
        return base, sorted(u for u in deltas if base is None or u > base)

    def _stored_reviews(self) -> DataFrame:
        """All rows of the latest base and the later deltas, before they are resolved."""
        base_unit, delta_units = self._fact_layout()
        rows = self.spark.createDataFrame([], FACT_TABLE_SCHEMA)
        if base_unit is not None:
            rows = self.spark.read.schema(FACT_TABLE_SCHEMA).parquet(f"{self.fact_path}/base={base_unit}")
        if not delta_units:
            return rows
        with_load = T.StructType([*FACT_TABLE_SCHEMA.fields, T.StructField("load", T.LongType())])
        deltas = (self.spark.read.schema(with_load).option("basePath", self.fact_path)
                  .parquet(*[f"{self.fact_path}/load={u}" for u in delta_units])
                  .select(*FACT_TABLE_SCHEMA.names))
        return deltas if base_unit is None else rows.unionByName(deltas)

    def _fact_with_year(self) -> DataFrame:
        """The fact resolved from the latest base and later deltas."""
        rows = self._stored_reviews()
        _, delta_units = self._fact_layout()
        if not delta_units:
            return rows
        # Deltas of loads that noted no known ids may repeat any of theirs.
        noted = [u for u in delta_units if storage.is_complete(self.spark, self.work(u, "known"))]
        ids = [self.work(u, "known") for u in noted]
        ids += [f"{self.fact_path}/load={u}" for u in delta_units if u not in noted]
        return _one_per_review(rows, self.spark.read.schema("review_id string").parquet(*ids))

    def compact(self, unit: int) -> None:
        """Write the fact as of ``unit`` as a new base; later reads start from it.

        Loads compact after ``compact_every`` deltas, so the full rewrite is
        paid once per that many batches.
        """
        out = f"{self.fact_path}/base={unit}"
        if storage.is_complete(self.spark, out):
            return
        _write_by_year(self._fact_with_year(), self._stored_reviews().count(), "review_year", ["review_date"], out)

    def mart(self) -> DataFrame:
        """The daily ratings mart."""
        return self._mart_with_year().select(*MART_COLUMNS)

    def _merged_mart(self) -> DataFrame:
        """The mart's own files, without the changes of later loads."""
        if not storage.has_data_files(self.spark, self.mart_path):
            return self.spark.createDataFrame([], MART_TABLE_SCHEMA)
        return self.spark.read.schema(MART_TABLE_SCHEMA).parquet(self.mart_path)

    def _mart_with_year(self) -> DataFrame:
        """The mart's files with the touched rows of each later load replaced, in order."""
        rows = self._merged_mart()
        for unit in self._unmerged():
            rows = U.replace_mart_rows(rows, self._touched(unit), self._fresh(unit))
        return rows

    def _unmerged(self) -> list[int]:
        """Loads whose mart rows are not merged into the mart's files yet."""
        units = sorted(int(sub.removeprefix("load=")) for sub in storage.list_subfolders(self.spark, self.path("_work")))
        merged = max((u for u in units if storage.exists(self.spark, self.work(u, "merged"))), default=0)
        return [u for u in units if u > merged and storage.is_complete(self.spark, self.work(u, "fresh"))]

    def _touched(self, unit: int) -> DataFrame:
        return self.spark.read.parquet(self.work(unit, "touched"))

    def _fresh(self, unit: int) -> DataFrame:
        return self.spark.read.schema(MART_TABLE_SCHEMA).parquet(self.work(unit, "fresh"))

    def _units(self, *parts: str) -> list[int]:
        """Load units with a complete ``load=<unit>`` folder under ``parts``."""
        found = []
        for sub in storage.list_subfolders(self.spark, self.path(*parts)):
            if sub.startswith("load=") and storage.is_complete(self.spark, self.path(*parts, sub)):
                found.append(int(sub.split("=", 1)[1]))
        return sorted(found)

    def dimension(self, name: str) -> DataFrame:
        """The current rows of a dimension."""
        return self._snapshot(name).drop("batch_id", "review_date")

    def _snapshot(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """A dimension's rows, each as its newest load left it; products with the batch and date they come from.

        With ``keys`` only their rows are read, and no others are shuffled while the keys are few.
        """
        units = self._units("dds", name)
        if units:
            rows = (self.spark.read.option("basePath", self.path("dds", name))
                    .parquet(*[self.path("dds", name, f"load={u}") for u in units]))
            if keys is not None:
                # A load writes a key once, so its newest load names one row.
                newest = (rows.select(DIMENSIONS[name], "load").join(broadcast_if_small(keys), DIMENSIONS[name], "left_semi")
                          .groupBy(DIMENSIONS[name]).agg(F.max("load").alias("load")))
                return rows.join(broadcast_if_small(newest), [DIMENSIONS[name], "load"], "left_semi").drop("load")
            return keep_first(rows, [DIMENSIONS[name]], [F.col("load").desc()]).drop("load")
        schemas = {
            "dim_customer": "customer_id bigint",
            "dim_product": "product_id string, product_parent bigint, product_title string, category_code string, "
                           "batch_id int, review_date date",
            "dim_product_category": "category_code string, category_name string",
            "dim_country": "country_code string, country_name string, continent_code string, continent_name string",
        }
        return self.spark.createDataFrame([], schemas[name])

    def rating(self) -> DataFrame:
        return self.spark.read.parquet(self.path("dds", "dim_rating"))

    def calendar(self) -> DataFrame:
        return self.spark.read.parquet(self.path("dds", "dim_calendar"))

    def quality_log(self) -> DataFrame:
        if not storage.has_data_files(self.spark, self.log_path):
            return self.spark.createDataFrame([], QUALITY_LOG_SCHEMA)
        return self.spark.read.parquet(self.log_path).select(*QUALITY_LOG_SCHEMA.names)

    def staged(self, entity: str) -> DataFrame:
        return self.spark.read.parquet(self.path("stg", entity))

    def tables(self) -> dict[str, DataFrame]:
        """The warehouse tables by their qualified names."""
        t = {
            "dds.fct_review": self.fact(),
            "dds.dim_customer": self.dimension("dim_customer"),
            "dds.dim_product": self.dimension("dim_product"),
            "dds.dim_product_category": self.dimension("dim_product_category"),
            "dds.dim_country": self.dimension("dim_country"),
            "dds.dim_rating": self.rating(),
            "dds.dim_calendar": self.calendar(),
            "dm.product_rating_day": self.mart(),
        }
        if storage.has_data_files(self.spark, self.path("stg", "review")):
            t["stg.review"] = self.staged("review")
        return t

    def has_countries(self) -> bool:
        """True when a load brought the country list."""
        return bool(self._units("_countries"))

    def _ledger(self) -> tuple[set[str], list[int], int]:
        """Contents loaded so far, loads stopped since the last finished one, and the next load number."""
        started, finished = [0], {0: ""}
        for name in storage.list_files(self.spark, self.path("_loads")):
            unit, _, content = name.partition(".")
            if content == "started":
                started.append(int(unit))
            else:
                finished[int(unit)] = content
        return set(finished.values()), sorted(u for u in started if u > max(finished)), max(started) + 1

    def holds(self, batch_id: int, content: str) -> bool:
        """True when the batch has been loaded with exactly this content."""
        return f"{batch_id}.{content}" in self._ledger()[0]

    # ----- loading ---------------------------------------------------------------
    def load_batch(self, batch_id: int, reviews: DataFrame | None = None, countries: DataFrame | None = None,
                   checks: DataFrame | list[dict] | None = None, run_ts: dt.datetime | None = None,
                   content: str | None = None, part: str | None = None) -> None:
        """Load one batch: stage, upsert fact and dimensions, refresh the mart, log checks.

        Either input may be absent; with neither, nothing happens. ``content``
        is the batch's entry of :func:`landed_contents`, if already known.
        ``reviews`` are all landed rows of the batch, or, where ``part`` names
        the delivery, rows that add to the parts loaded before. Reviews that
        were loaded before, without a country list, are skipped.
        """
        if reviews is None and countries is None:
            return
        if reviews is None:
            reviews = self.spark.createDataFrame([], REVIEW_SCHEMA)
        if content is None:
            content = landed_contents(reviews, F.lit(batch_id)).get(batch_id, "empty")
        entry = f"{batch_id}.{content}" + (f".{part}" if part else "")
        loaded, stopped, unit = self._ledger()
        if entry in loaded and countries is None:
            return
        self.create()
        run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
        storage.write_marker(self.spark, self.path("_loads", f"{unit}.started"))
        self._stage(reviews, countries)
        batch = self.staged("review")
        rows = fact_rows(batch.withColumn("batch_id", F.lit(batch_id).cast("int")))
        (rows.groupBy("review_id").count().where("count > 1").select("review_id")
         .write.mode("overwrite").parquet(self.work(unit, "repeated")))
        batch_fact = _one_per_review(rows, self.spark.read.parquet(self.work(unit, "repeated")))
        for u in stopped:
            self._swap_mart(u)
        touched = self._record_touched(unit, batch_fact, stopped)
        self._upsert_fact(unit, batch_fact)
        # Dimensions and the mart depend only on the staged sets and the fact: load them side by side.
        run_together([lambda: self._upsert_dimensions(unit, batch_id, countries is not None),
                      lambda: self._refresh_mart(unit, touched)])
        if countries is not None:
            storage.write_marker(self.spark, self.path("_countries", f"load={unit}", "_SUCCESS"))
        if checks is not None and entry not in loaded:
            self._log_checks(batch_id, unit, checks, run_ts, stopped, adds=part is not None)
        storage.write_marker(self.spark, self.path("_loads", f"{unit}.{entry}"))
        if self.publish_catalog:
            from reviewhouse.plans.catalog import publish

            publish(self)

    def _stage(self, reviews: DataFrame, countries: DataFrame | None) -> None:
        """Replace all six staging tables with this batch's sets (truncate and load).

        The landing area is read once; the entity sets are taken from the staged reviews.
        """
        reviews.write.mode("overwrite").option("compression", "zstd").parquet(self.path("stg", "review"))
        run_together([
            (lambda df=df, entity=entity: df.write.mode("overwrite").option("compression", "zstd")
             .parquet(self.path("stg", entity)))
            for entity, df in stage_batch(self.staged("review"), countries).items() if entity != "review"])

    def _record_touched(self, unit: int, batch_fact: DataFrame, stopped: list[int]) -> DataFrame:
        """Save which mart rows this load must refresh, before its reviews are written.

        These are the (day, product, marketplace) groups of the batch's kept
        rows, those of the rows they replace, and those that stopped loads
        left to refresh. The ids that the fact holds already are saved as well.
        """
        out, known = self.work(unit, "touched"), self.work(unit, "known")
        columns = ["review_date", "product_id", "marketplace"]
        ids = broadcast_if_small(self.staged("review").select("review_id"))
        (self._stored_reviews().select("review_id").join(ids, "review_id", "left_semi").distinct()
         .write.mode("overwrite").parquet(known))
        old = (self._fact_with_year().select("review_id", *columns)
               .join(broadcast_if_small(self.spark.read.parquet(known)), "review_id", "left_semi"))
        groups = old.select(*columns).unionByName(batch_fact.select(*columns)).withColumnRenamed("review_date", "cdate")
        touched = groups.withColumn("review_year", F.year("cdate"))
        for u in stopped:
            if storage.is_complete(self.spark, self.work(u, "touched")):
                touched = touched.unionByName(self.spark.read.parquet(self.work(u, "touched")))
        touched.where("cdate IS NOT NULL").distinct().write.mode("overwrite").parquet(out)
        return self.spark.read.parquet(out)

    @staticmethod
    def _years(touched: DataFrame) -> list[int]:
        # At most one row per calendar year: a bounded list for partition filters.
        return sorted(r[0] for r in touched.select("review_year").distinct().collect())

    def _upsert_fact(self, unit: int, batch_fact: DataFrame) -> None:
        """Write the batch's kept rows as this load's delta, or as the base if it is the first; compact every few loads."""
        base_unit, delta_units = self._fact_layout()
        first = base_unit is None and not delta_units
        rows = batch_fact.select(*FACT_STORED).withColumn("review_year", F.year("review_date"))
        _write_by_year(rows, self.staged("review").count(), "review_year", ["review_date"],
                       f"{self.fact_path}/{'base' if first else 'load'}={unit}")
        if not first and (base_unit is None or len(delta_units) + 1 >= self.compact_every):
            self.compact(unit)

    def _upsert_dimensions(self, unit: int, batch_id: int, with_countries: bool) -> None:
        """Write the rows of the four dimensions that this batch adds or changes."""
        staged = {e: self.staged(e) for e in STAGED_ENTITIES}
        upserts = {
            "dim_customer": lambda known: U.upsert_customers(known, staged["customer"]),
            "dim_product": lambda known: U.upsert_products(known, staged["product"].withColumn("batch_id", F.lit(batch_id))),
            "dim_product_category": lambda known: U.upsert_categories(known, staged["product_category"]),
            "dim_country": lambda known: U.upsert_countries(known, staged["country"] if with_countries else None,
                                                            staged["marketplace"]),
        }

        def load(name: str) -> None:
            # Only what the dimension knows of the batch's keys is read; countries are few.
            key, entity = DIMENSIONS[name], name.removeprefix("dim_")
            known = self._snapshot(name, None if entity == "country" else staged[entity].select(key))
            (_changed(upserts[name](known), known, key)
             .write.mode("overwrite").parquet(self.path("dds", name, f"load={unit}")))

        run_together([lambda name=name: load(name) for name in upserts])

    def _refresh_mart(self, unit: int, touched: DataFrame) -> None:
        """Recompute the touched mart rows from the whole fact; merge them into the mart once they are many."""
        n = touched.count()
        if not storage.has_data_files(self.spark, self.mart_path):
            self._write_mart(U.refresh_rating_mart(self._merged_mart(), self._fact_with_year(), None), n, self.mart_path)
            storage.write_marker(self.spark, self.work(unit, "merged"))
            return
        fact = self._fact_with_year().where(F.col("review_year").isin(self._years(touched)))
        fresh = U.touched_mart_rows(fact, touched).withColumn("year", F.year("cdate"))
        fresh.coalesce(1 + n // ROWS_PER_WRITER).write.mode("overwrite").parquet(self.work(unit, "fresh"))
        changes = [self._touched(u) for u in self._unmerged()]
        changed, merged = sum(c.count() for c in changes), self._merged_mart().count()
        if changed * MART_ROWS_PER_CHANGE >= merged:
            self._merge_mart(unit, sorted({year for c in changes for year in self._years(c)}), merged + changed)

    def _merge_mart(self, unit: int, years: list[int], n: int) -> None:
        """Rewrite ``years`` of the mart, of about ``n`` rows, with the changes of all loads since the last merge."""
        mart = self._mart_with_year()
        self._write_mart(mart.where(F.col("year").isin(years)), n, self.work(unit, "mart"))
        had = {int(f.removeprefix("year=")) for f in storage.list_subfolders(self.spark, self.mart_path) if f[:5] == "year="}
        has = {int(f.removeprefix("year=")) for f in storage.list_subfolders(self.spark, self.work(unit, "mart"))}
        if had & set(years) - has:
            # Only writing the whole mart leaves no partition of a year without rows.
            rest = mart.where(~F.col("year").isin(years)).select(*MART_COLUMNS)
            refreshed = self.spark.read.schema(MART_TABLE_SCHEMA).parquet(self.work(unit, "mart")).select(*MART_COLUMNS)
            self._write_mart(rest.unionByName(refreshed), n, self.work(unit, "whole_mart"))
        self._swap_mart(unit)
        storage.write_marker(self.spark, self.work(unit, "merged"))

    @staticmethod
    def _write_mart(rows: DataFrame, n: int, path: str, overwrite: str = "static") -> None:
        _write_by_year(rows.withColumn("year", F.year("cdate")), n, "year", ["cdate", "product_id"], path, overwrite)

    def _swap_mart(self, unit: int) -> None:
        """Put a load's merged mart rows in place, if it got so far: the years it rewrote, or the whole mart.

        This repeats the last step of a stopped load, which may have been cut off halfway.
        """
        for part, overwrite in [("whole_mart", "static"), ("mart", "dynamic")]:
            if storage.is_complete(self.spark, self.work(unit, part)):
                rows = self.spark.read.schema(MART_TABLE_SCHEMA).parquet(self.work(unit, part))
                self._write_mart(rows, rows.count(), self.mart_path, overwrite)
                return

    def _log_checks(self, batch_id: int, unit: int, checks: DataFrame | list[dict], run_ts: dt.datetime,
                    stopped: list[int], adds: bool) -> None:
        """Write the batch's non-zero findings to the quality log, in place of its earlier ones.

        A finding keeps its id. Where the staged rows add to earlier parts of
        the batch (``adds``), so do the counts taken on them; the log as it was
        before is saved first, so that a repeat after a stop adds them once.
        The findings are one row per declared check.
        """
        log = self.quality_log()
        earlier = log.where(F.col("batch_id") == batch_id)
        if adds:
            saved = [p for p in (self.work(u, f"log_of_{batch_id}") for u in stopped)
                     if storage.is_complete(self.spark, p)]
            if saved:
                earlier = self.spark.read.parquet(saved[0])
            earlier.coalesce(1).write.mode("overwrite").parquet(self.work(unit, f"log_of_{batch_id}"))
        known = {r["check_id"]: r for r in earlier.collect()}
        last_id = log.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        rows = []
        for f in sorted(Q.run_checks(declared_checks(checks), self.tables()).collect(), key=lambda f: f["check_id"]):
            before = known.get(f["check_id"])
            count = f["row_number"]
            if adds and before and f["table_name"].startswith("stg."):
                count += before["row_number"]
            if not count:
                continue
            if not before:
                last_id += 1
            param = {k: f[k] for k in ("check_type", "table_name", "column_name", "ref_table", "ref_column")
                     if f[k] is not None}
            rows.append((before["id"] if before else last_id, batch_id, f["check_id"], run_ts, f["check_type"],
                         f["check_name"], f["query"], json.dumps(param, ensure_ascii=False), count))
        found = self.spark.createDataFrame(rows, QUALITY_LOG_SCHEMA).coalesce(1)
        (found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.log_path))


def declared_checks(checks: DataFrame | list[dict]) -> list[dict]:
    """The check declarations as a list, repeats removed (a short control list)."""
    if isinstance(checks, list):
        return checks
    return [r.asDict() for r in Q.unique_checks(checks).collect()]


def batch_number() -> Column:
    """The batch of a landed row; rows of a feed without numbers form batch 0."""
    return F.coalesce("batch_id", F.lit(0))


def rows_of_batch(batch_id: int) -> Column:
    """Condition for the landed rows of a batch, in a form that reaches the Parquet reader."""
    same = F.col("batch_id") == batch_id
    return same if batch_id else same | F.col("batch_id").isNull()


def landed_contents(reviews: DataFrame, number: Column) -> dict[int, str]:
    """Per batch ``number``, the count and a digest of its landed rows (one entry per batch).

    The digest reads no long text: rows that land later always change the count.
    """
    narrow = [c for c in reviews.columns if c not in ("product_title", "review_headline", "review_body")]
    found = reviews.groupBy(number.alias("number")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*narrow).cast("decimal(28,0)")).alias("digest"))
    return {r["number"]: f"{r['n']}.{r['digest']}" for r in found.collect()}


def load_review_batches(warehouse: Warehouse, reviews: DataFrame, countries: DataFrame | None,
                        checks: DataFrame | None, run_ts: dt.datetime | None = None) -> Warehouse:
    """Load every landing batch in order; the country list goes with the first load.

    Batches that the warehouse holds are skipped, so a stopped run resumes
    where it stopped; a batch of which more rows have landed since is loaded
    again. Rows without a batch number form batch 0.
    """
    return _load_changed(warehouse, reviews, batch_number(), rows_of_batch, countries, checks, run_ts)


def load_monthly_feed(warehouse: Warehouse, reviews: DataFrame, countries: DataFrame | None,
                      checks: DataFrame | None, run_ts: dt.datetime | None = None) -> Warehouse:
    """Load a feed without batch numbers: the rows that landed in one UTC month are one batch.

    Batches are numbered ``yyyymm``; rows without an arrival time form batch 0.
    """
    def rows_of_month(month: int) -> Column:
        if not month:
            return F.col("landed_at").isNull()
        year, number = divmod(month, 100)
        start, end = dt.date(year, number, 1), dt.date(year + number // 12, number % 12 + 1, 1)
        return ((F.col("landed_at") >= F.lit(f"{start} 00:00:00 UTC").cast("timestamp"))
                & (F.col("landed_at") < F.lit(f"{end} 00:00:00 UTC").cast("timestamp")))

    arrived = F.to_utc_timestamp("landed_at", F.current_timezone())
    month = F.coalesce(F.year(arrived) * 100 + F.month(arrived), F.lit(0))
    return _load_changed(warehouse, reviews, month, rows_of_month, countries, checks, run_ts)


def _load_changed(warehouse: Warehouse, reviews: DataFrame, number: Column, rows_of: Callable[[int], Column],
                  countries: DataFrame | None, checks: DataFrame | None, run_ts: dt.datetime | None) -> Warehouse:
    """Load, in order of ``number``, the batches whose landed rows the warehouse doesn't hold yet."""
    warehouse.create()
    if checks is not None:
        checks = declared_checks(checks)
    for b, content in sorted(landed_contents(reviews, number).items()):
        if not warehouse.holds(b, content):
            warehouse.load_batch(b, reviews.where(rows_of(b)), None if warehouse.has_countries() else countries,
                                 checks, run_ts, content)
    return warehouse
