"""Runnable jobs: each takes a session and a landing-area folder and returns a DataFrame.

A landing area holds ``reviews.parquet``, ``countries.parquet`` (or
``.json``), ``category_presets.parquet``, ``sentiment_lexicon.parquet`` and
``quality_checks.parquet`` (see :class:`reviewhouse.sources.landing.LandingArea`).

Analyses over "the current fact" use :func:`current_fact`, the end state of
applying every landed batch in order, computed with one shuffle on the review
id. Jobs about the load itself run the batch-by-batch warehouse load into a
fresh folder under the session's checkpoint directory.

Run one from the command line with ``python -m reviewhouse.jobs NAME FOLDER``; the jobs
``load_review_batches`` and ``load_unnumbered_feed`` take a warehouse folder as well.
"""

from __future__ import annotations

import hashlib
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators import quality as Q
from reviewhouse.operators import staging as S
from reviewhouse.operators.generated import calendar_dimension, rating_dimension
from reviewhouse.operators.mart import facts_on_dates as select_facts_on_dates
from reviewhouse.operators.mart import product_rating_day as rating_day
from reviewhouse.plans import analyses as A
from reviewhouse.plans import batches as B
from reviewhouse.plans import history as H
from reviewhouse.plans import text as X
from reviewhouse.plans.warehouse import Warehouse, batch_number, load_monthly_feed
from reviewhouse.plans.warehouse import load_review_batches as load_batches
from reviewhouse.plans.warehouse_tables import WarehouseTables
from reviewhouse.session import apply_defaults, checkpoint_root, scratch_folder
from reviewhouse.sources import ingest as I
from reviewhouse.sources import working_zone as WZ
from reviewhouse.sources.landing import LandingArea, read_countries as read_country_list
from reviewhouse.sources.landing import read_reviews as read_landed_reviews
from reviewhouse.sources.landing import read_table
from reviewhouse.sources.schemas import REVIEW_SCHEMA


# ----- inputs -------------------------------------------------------------------------------

def _area(spark: SparkSession, folder: str) -> LandingArea:
    apply_defaults(spark)
    checkpoint_root(spark)
    return LandingArea.at(folder)


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed_reviews(spark, _area(spark, folder).reviews)


def _countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_country_list(spark, _area(spark, folder).countries)


def _checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, _area(spark, folder).quality_checks)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return S.current_fact(_reviews(spark, folder))


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The current fact without its texts, for jobs that don't read them."""
    return S.current_ratings(_reviews(spark, folder))


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return rating_day(_ratings(spark, folder))


def _country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return S.countries_with_placeholders(S.clean_countries(_countries(spark, folder)),
                                         S.distinct_marketplaces(_reviews(spark, folder)))


def _loaded(spark: SparkSession, folder: str, warehouse: str | None = None) -> Warehouse:
    """The warehouse of a landing area with every landing batch loaded in order.

    Unless another folder is given, the warehouse lives under the application's
    checkpoint folder, named after the landing area. Loading skips batches that
    the warehouse holds, so jobs of
    one application that need the loaded warehouse build it once and later
    ones only resume.
    """
    wh = Warehouse(spark, warehouse or warehouse_folder(spark, folder))
    return load_batches(wh, _reviews(spark, folder), _countries(spark, folder), _checks(spark, folder))


def warehouse_folder(spark: SparkSession, folder: str) -> str:
    """Warehouse folder of a landing area inside this application's checkpoint folder."""
    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/warehouse-{digest}"


# ----- sources and staging sets -------------------------------------------------------------

def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed review row, typed, in staging column order."""
    return _reviews(spark, folder)


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The country list records with their six nullable fields."""
    return _countries(spark, folder)


def review_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed reviews taken as one batch, one fact row per review id."""
    return S.review_facts(_reviews(spark, folder))


def distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL reviewer ids."""
    return S.distinct_customers(_reviews(spark, folder))


def distinct_marketplaces(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct upper-cased marketplace codes."""
    return S.distinct_marketplaces(_reviews(spark, folder))


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct categories with readable names."""
    return S.product_categories(_reviews(spark, folder))


def clean_countries(spark: SparkSession, folder: str) -> DataFrame:
    """One country per upper-cased code."""
    return S.clean_countries(_countries(spark, folder))


def latest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's attributes from its newest review (all rows as one batch)."""
    return S.latest_products(_reviews(spark, folder))


def unknown_marketplaces(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace codes without a country."""
    return S.unknown_marketplaces(S.distinct_marketplaces(_reviews(spark, folder)),
                                  S.clean_countries(_countries(spark, folder)))


def countries_with_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension with placeholders for unknown marketplaces."""
    return _country_dimension(spark, folder)


def product_rating_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rating measures per product and marketplace over the current fact."""
    return _mart(spark, folder)


def facts_on_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Current fact rows on the days carried by the last landing batch."""
    reviews = _reviews(spark, folder)
    last = reviews.agg(F.max("batch_id")).scalar()
    days = reviews.where(F.col("batch_id") == last).select(F.col("review_date").alias("cdate"))
    return select_facts_on_dates(S.current_fact(reviews), days)


# ----- the batch-by-batch warehouse load ----------------------------------------------------

def load_review_batches(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load every batch in order into the warehouse at a folder and return its fact.

    Without a folder, the warehouse lasts as long as the session's checkpoint folder.
    """
    return _loaded(spark, folder, warehouse).fact()


def load_unnumbered_feed(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load a feed without batch numbers, each month of arrivals as one batch; return the fact.

    The warehouse at the folder ``warehouse`` is continued by later runs.
    """
    wh = Warehouse(spark, warehouse or warehouse_folder(spark, folder) + "-monthly")
    reviews = _reviews(spark, folder).withColumn("batch_id", F.lit(None).cast("int"))
    return load_monthly_feed(wh, reviews, _countries(spark, folder), _checks(spark, folder)).fact()


def upsert_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after applying all batches."""
    return _loaded(spark, folder).fact()


def upsert_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension after all batches."""
    return _loaded(spark, folder).dimension("dim_country")


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after all batches."""
    return _loaded(spark, folder).dimension("dim_customer")


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after all batches."""
    return _loaded(spark, folder).dimension("dim_product")


def upsert_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category dimension after all batches."""
    return _loaded(spark, folder).dimension("dim_product_category")


def refresh_rating_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The incrementally refreshed daily ratings mart after all batches."""
    return _loaded(spark, folder).mart()


def quality_log(spark: SparkSession, folder: str) -> DataFrame:
    """The quality log written by the batch loads."""
    return _loaded(spark, folder).quality_log()


def rebuild_warehouse(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the tables of a warehouse with the whole landing area taken as one batch; return the mart.

    The tables are those of the databases ``rebuilt_dds`` and so on, in the
    folder ``warehouse``.
    """
    tables = WarehouseTables.create(spark, warehouse or warehouse_folder(spark, folder) + "-rebuilt", "rebuilt_")
    tables.fill(_reviews(spark, folder).withColumn("batch_id", F.lit(0)), _countries(spark, folder), _checks(spark, folder))
    return tables.table("dm.product_rating_day").drop("year")


def bootstrap_warehouse(spark: SparkSession, folder: str, warehouse: str | None = None, preset: str = "moderate") -> DataFrame:
    """Set up the warehouse from nothing with the reviews of a preset's categories; return the size of each table.

    The reviews and the country list, as JSON records, land in a folder of
    their own and are loaded from there as the first batch into the databases
    ``stg``, ``dds``, ``dm`` and ``etl``.
    """
    area = _area(spark, folder)
    landing = scratch_folder(spark, "landing")
    landed = I.ingest_categories(spark, _reviews(spark, folder), read_table(spark, area.category_presets), preset,
                                 f"{landing}/reviews.parquet")
    _countries(spark, folder).write.json(f"{landing}/countries.json")
    tables = WarehouseTables.create(spark, warehouse or warehouse_folder(spark, folder) + "-tables")
    tables.fill(landed.withColumn("batch_id", F.lit(1)), read_country_list(spark, f"{landing}/countries.json"),
                _checks(spark, folder))
    return Q.row_counts(tables.tables())


def withdraw_batch(spark: SparkSession, folder: str, batch_id: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Load all batches, then back one out again (the last but one by default); return the mart.

    The tables are those of the databases ``corrected_dds`` and so on, in the
    folder ``warehouse``.
    """
    reviews = _reviews(spark, folder)
    tables = WarehouseTables.create(spark, warehouse or warehouse_folder(spark, folder) + "-corrected", "corrected_")
    tables.fill(reviews, _countries(spark, folder), _checks(spark, folder))
    if batch_id is None:
        last_two = [r[0] for r in reviews.select(batch_number().alias("b")).distinct().orderBy(F.desc("b")).limit(2).collect()]
        batch_id = last_two[1] if len(last_two) == 2 else None
    if batch_id is not None:
        tables.withdraw_batch(reviews, batch_id)
    return tables.table("dm.product_rating_day").drop("year")


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a customer or product, per declared orphan check."""
    wh = _loaded(spark, folder)
    tables = wh.tables()
    checks = Q.unique_checks(_checks(spark, folder)).where(F.col("check_type") == Q.ORPHAN_COUNT)
    parts = []
    for c in checks.collect():
        n = Q.orphan_count(tables[c["table_name"]], tables[c["ref_table"]], c["column_name"], c["ref_column"])
        parts.append(n.select(F.lit(c["column_name"]).alias("fact_column"),
                              F.lit(c["ref_table"]).alias("dimension_table"), "orphan_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the tables named by the declared row-count checks, after all batches."""
    wh = _loaded(spark, folder)
    tables = wh.tables()
    names = [r[0] for r in Q.unique_checks(_checks(spark, folder))
             .where(F.col("check_type") == Q.ROW_COUNT).select("table_name").distinct().collect()]
    return Q.row_counts({n: tables[n] for n in sorted(names) if n in tables})


def key_uniqueness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, distinct keys and duplicated keys of each loaded table."""
    wh = _loaded(spark, folder)
    specs = [
        ("fct_review", wh.fact(), ["review_id"]),
        ("dim_customer", wh.dimension("dim_customer"), ["customer_id"]),
        ("dim_product", wh.dimension("dim_product"), ["product_id"]),
        ("dim_product_category", wh.dimension("dim_product_category"), ["category_code"]),
        ("dim_country", wh.dimension("dim_country"), ["country_code"]),
        ("product_rating_day", wh.mart(), ["cdate", "product_id", "marketplace"]),
    ]
    parts = []
    for name, df, keys in specs:
        per_key = df.groupBy(*keys).agg(F.count("*").alias("_n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"))
            .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys", "duplicate_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_mart_with_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: rated rows and votes in the fact against the refreshed mart."""
    wh = _loaded(spark, folder)
    fact = (wh.fact().where(F.col("review_date").isNotNull())
            .groupBy(F.col("review_date").alias("cdate"))
            .agg(F.count_if(F.col("star_rating").between(1, 5)).cast("bigint").alias("fact_rated"),
                 F.sum("helpful_votes").cast("bigint").alias("fact_votes")))
    mart = (wh.mart().groupBy("cdate")
            .agg(F.sum("rating_cnt").cast("bigint").alias("mart_rated"),
                 F.sum("helpful_votes_cnt").cast("bigint").alias("mart_votes")))
    joined = fact.join(mart, "cdate", "full")
    fr = F.coalesce(F.col("fact_rated"), F.lit(0)).cast("bigint")
    mr = F.coalesce(F.col("mart_rated"), F.lit(0)).cast("bigint")
    return joined.select("cdate", fr.alias("fact_rated"), mr.alias("mart_rated"), "fact_votes", "mart_votes",
                         ((fr == mr) & F.col("fact_votes").eqNullSafe(F.col("mart_votes"))).alias("matches"))


# ----- batch reports ------------------------------------------------------------------------

def null_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL key counts per batch for the columns of the declared NULL checks."""
    cols = sorted(r[0] for r in _checks(spark, folder).where(F.col("check_type") == Q.NULL_COUNT)
                  .select("column_name").distinct().collect() if r[0] is not None)
    return Q.null_key_counts(_reviews(spark, folder), cols, by=["batch_id"])


def batch_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What each batch brings: rows, repeats, new ids and corrections."""
    return B.batch_change_summary(_reviews(spark, folder))


def batch_touched_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the days whose mart rows must be recomputed."""
    return B.batch_touched_dates(_reviews(spark, folder))


def replaced_review_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new values of each corrected review."""
    return B.replaced_review_changes(_reviews(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How late each batch's reviews arrive."""
    return B.late_arrivals(_reviews(spark, folder))


def invalid_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid landed rows beside the load and return them."""
    codes = S.clean_countries(_countries(spark, folder))
    bad = B.invalid_review_rows(_reviews(spark, folder), codes)
    out = scratch_folder(spark, "quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def customer_first_batch(spark: SparkSession, folder: str) -> DataFrame:
    """New and total reviewers per batch."""
    return B.customer_first_batch(_reviews(spark, folder))


def stage_review_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every batch's six entity sets and report their sizes.

    Each set is written partitioned by batch, replacing that batch's
    partition (truncate and load), and the sizes are read from what was staged.
    """
    reviews = _reviews(spark, folder)
    first = reviews.agg(F.min("batch_id")).scalar()
    staged = B.staged_sets_by_batch(reviews, S.clean_countries(_countries(spark, folder)), first)
    root = scratch_folder(spark, "staging")
    written = {}
    for entity, df in staged.items():
        path = f"{root}/{entity}"
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
        written[entity] = spark.read.parquet(path)
    return B.staged_sizes(written)


def working_zone_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write landed reviews as delimited text and read them back by position."""
    path = scratch_folder(spark, "working-zone")
    WZ.write_delimited(_reviews(spark, folder), path)
    return WZ.read_delimited(spark, path, REVIEW_SCHEMA)


def ingest_categories(spark: SparkSession, folder: str, preset: str = "moderate") -> DataFrame:
    """Land the reviews of a preset's categories in category folders and read them back."""
    area = _area(spark, folder)
    return I.ingest_categories(spark, _reviews(spark, folder), read_table(spark, area.category_presets), preset,
                               scratch_folder(spark, "landing"))


def category_preset_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Categories and rows each ingest preset would land."""
    area = _area(spark, folder)
    return B.category_preset_sizes(read_table(spark, area.category_presets), _reviews(spark, folder))


def marketplace_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw marketplace spellings and whether their code is a known country."""
    return B.marketplace_spellings(_reviews(spark, folder), S.clean_countries(_countries(spark, folder)))


def product_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose title differs between their landed reviews."""
    return B.product_title_variants(_reviews(spark, folder))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each product's attributes across landing batches."""
    return H.product_history(_reviews(spark, folder))


def mart_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart rows that each landing batch inserts, updates or deletes."""
    return H.mart_change_feed(_reviews(spark, folder))


def review_star_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write every review with its dimensions' attributes as one wide table, and return that table."""
    reviews = _reviews(spark, folder)
    categories = S.product_categories(reviews).where("category_code IS NOT NULL")
    out = scratch_folder(spark, "review-extract")
    H.review_star_extract(S.current_ratings(reviews), B.current_products(reviews), categories,
                          _country_dimension(spark, folder), rating_dimension(spark),
                          calendar_dimension(spark)).write.parquet(out)
    return spark.read.parquet(out)


# ----- analyses of the current fact and mart ------------------------------------------------

def rating_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rated count, mean stars and star histogram by verified flag, marketplace and category."""
    return A.rating_breakdown(_ratings(spark, folder))


def rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ratings and mean stars with the change from the previous month."""
    return A.rating_trend(_mart(spark, folder), calendar_dimension(spark))


def yearly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly ratings and mean stars with the change from the previous year."""
    return A.yearly_rating_trend(_mart(spark, folder), calendar_dimension(spark))


def rating_helpfulness(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful and total votes per star rating."""
    return A.rating_helpfulness(_ratings(spark, folder), rating_dimension(spark))


def reviewer_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: volume, breadth, mean stars, verified share and active period."""
    return A.reviewer_behaviour(_ratings(spark, folder))


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many reviewers keep writing in the years after their first review."""
    return H.reviewer_retention(_ratings(spark, folder))


def country_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per country and continent of the marketplace."""
    return A.country_ratings(_ratings(spark, folder), _country_dimension(spark, folder))


def category_monthly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reviews, ratings and verified share per category."""
    return A.category_monthly_ratings(_ratings(spark, folder))


def day_of_week_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and ratings by ISO weekday of the review date."""
    return A.day_of_week_ratings(_ratings(spark, folder), calendar_dimension(spark))


def verified_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: verified against unverified mean stars."""
    return A.verified_rating_gap(_ratings(spark, folder))


def vine_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: paid-programme against ordinary mean stars."""
    return A.vine_rating_gap(_ratings(spark, folder))


def product_cumulative_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Running rated count and mean stars per product, day by day."""
    return A.product_cumulative_ratings(_mart(spark, folder))


def product_rolling_30_day_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-day moving rated count and mean stars per product."""
    return A.product_rolling_30_day_ratings(_mart(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated products of each category."""
    return A.top_products_per_category(_ratings(spark, folder))


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most prolific reviewers."""
    return A.top_reviewers(_ratings(spark, folder))


def product_rating_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of stars for products with at least twenty ratings."""
    return A.product_rating_volatility(_ratings(spark, folder))


def review_burst_days(spark: SparkSession, folder: str) -> DataFrame:
    """Product days with an abnormal burst of reviews."""
    return A.review_burst_days(_ratings(spark, folder))


def marketplace_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily products, rated volume, mean stars and verified count per marketplace."""
    return A.marketplace_daily_volume(_mart(spark, folder))


def monthly_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The daily ratings mart rolled up to months per product and marketplace."""
    return A.monthly_product_ratings(_mart(spark, folder))


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime ratings per product from the daily mart."""
    return A.product_rating_summary(_mart(spark, folder))


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per category."""
    return A.approx_distinct_reviewers(_ratings(spark, folder))


def approx_helpful_votes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate helpful-vote percentiles per star rating."""
    return A.approx_helpful_votes_quantiles(_ratings(spark, folder))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products drawing at least one per cent of all reviews."""
    return A.frequent_products(_ratings(spark, folder))


def sample_reviews_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one per cent sample of current reviews."""
    return A.sample_reviews_by_category(_fact(spark, folder))


def helpful_vote_ratio_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the helpful share of votes per star rating."""
    return A.helpful_vote_ratio_histogram(_ratings(spark, folder))


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon sentiment scores summarised per star rating."""
    return X.review_sentiment(_fact(spark, folder), read_table(spark, _area(spark, folder).sentiment_lexicon))


def sentiment_star_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose lexicon sentiment contradicts their stars."""
    return X.sentiment_star_disagreement(_fact(spark, folder),
                                         read_table(spark, _area(spark, folder).sentiment_lexicon))


def review_length_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Body length in characters and words per star rating."""
    return X.review_length_by_rating(_fact(spark, folder))


def headline_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent headline words per star rating."""
    return X.headline_top_words(_fact(spark, folder))


def duplicate_review_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Review bodies posted verbatim under several reviews."""
    return X.duplicate_review_bodies(_fact(spark, folder))


def main(argv: list[str]) -> None:
    """Run one job by name on a landing folder and print its rows; loads also take a warehouse folder."""
    from reviewhouse.session import build_session

    spark = build_session()
    df = globals()[argv[1]](spark, *argv[2:])
    df.show(50, truncate=60)


# ----- streams over the landing folder ------------------------------------------------------

def stream_new_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load newly landed review files into a warehouse as a file stream; return the fact."""
    from reviewhouse.streaming.warehouse_stream import load_new_files

    area = _area(spark, folder)
    wh = Warehouse(spark, scratch_folder(spark, "stream-warehouse"))
    load_new_files(spark, area.reviews, wh, scratch_folder(spark, "stream-checkpoint"),
                         _countries(spark, folder), _checks(spark, folder))
    return wh.fact()


def stream_rating_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the daily ratings mart current from the review file stream; return the mart."""
    from reviewhouse.streaming.warehouse_stream import load_new_files

    area = _area(spark, folder)
    wh = Warehouse(spark, scratch_folder(spark, "stream-mart"))
    load_new_files(spark, area.reviews, wh, scratch_folder(spark, "stream-checkpoint"))
    return wh.mart()


def stream_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category totals kept current from the review file stream."""
    from reviewhouse.streaming.warehouse_stream import run_category_totals_stream

    area = _area(spark, folder)
    wh = Warehouse(spark, scratch_folder(spark, "stream-totals"))
    return run_category_totals_stream(spark, area.reviews, wh, scratch_folder(spark, "stream-checkpoint"),
                                      scratch_folder(spark, "category-totals"))


def stream_arrivals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per arrival hour and category, from the review file stream."""
    from reviewhouse.streaming.monitoring import arrivals_by_hour

    return arrivals_by_hour(spark, _area(spark, folder).reviews, scratch_folder(spark, "stream-checkpoint"),
                            scratch_folder(spark, "arrivals"))


def stream_late_review_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for landed reviews written over a year before they arrived."""
    from reviewhouse.streaming.monitoring import late_review_alerts

    return late_review_alerts(spark, _area(spark, folder).reviews, scratch_folder(spark, "stream-checkpoint"),
                              scratch_folder(spark, "late-alerts"))


def stream_reader_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Readers' votes per review, kept current from the streams of reviews and votes."""
    from reviewhouse.streaming.reader_votes import reader_votes

    area = _area(spark, folder)
    return reader_votes(spark, area.reviews, area.review_votes, scratch_folder(spark, "stream-checkpoint"),
                        scratch_folder(spark, "reader-votes"))


# ----- graph and similarity -----------------------------------------------------------------

def reviewer_product_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected communities of reviewers and products."""
    from reviewhouse.plans.graph import reviewer_product_components as components

    checkpoint_root(spark)
    return components(_ratings(spark, folder))


def co_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs reviewed by the same customers."""
    from reviewhouse.plans.graph import co_reviewed_products as pairs

    return pairs(_ratings(spark, folder))


def reviewer_trust_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer trust from iterated agreement with product consensus."""
    from reviewhouse.plans.graph import reviewer_trust_scores as trust

    checkpoint_root(spark)
    return trust(_ratings(spark, folder))


def near_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reviews with nearly identical bodies."""
    from reviewhouse.plans.similarity import near_duplicate_reviews as near

    checkpoint_root(spark)
    return near(_fact(spark, folder))


# ----- models over review text --------------------------------------------------------------

def star_rating_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stars predicted from text for 2016-2024 reviews; the model is saved beside the run."""
    from reviewhouse.plans.learning import star_rating_from_text as predict

    return predict(_fact(spark, folder), scratch_folder(spark, "star-model"))


def helpfulness_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Helpfulness predicted from text and stars for 2016-2024 reviews."""
    from reviewhouse.plans.learning import helpfulness_from_text as predict

    return predict(_fact(spark, folder), scratch_folder(spark, "helpfulness-model"))


def review_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Review-text topics summarised per category."""
    from reviewhouse.plans.learning import review_topic_clusters as topics

    checkpoint_root(spark)
    return topics(_fact(spark, folder))


if __name__ == "__main__":
    main(sys.argv)
