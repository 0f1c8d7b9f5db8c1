"""Reports over landing batches: what each batch brings, changes and breaks.

These read the landed rows directly (all batches at once) and reconstruct
per-batch state with windows over ``review_id``; review ids are close to
unique, so those windows have no hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions.columns import count_where
from reviewhouse.operators.generated import CALENDAR_END, CALENDAR_START
from reviewhouse.operators.sizing import broadcast_if_small
from reviewhouse.operators.staging import fact_rows, keep_first, review_order
from reviewhouse.sources.schemas import REVIEW_SCHEMA


def row_digest() -> F.Column:
    """SHA-256 of a whole landed row, so full-row comparisons shuffle 32 bytes, not the text."""
    fields = F.struct(*[F.col(f.name) for f in REVIEW_SCHEMA.fields])
    return F.sha2(F.to_json(fields, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                     "ignoreNullFields": "false"}), 256)


def kept_per_batch(reviews: DataFrame) -> DataFrame:
    """The row each batch keeps per review id (newest date, then fixed column order)."""
    return keep_first(fact_rows(reviews, keep_batch=True), ["review_id", "batch_id"], review_order(by_batch=False))


def _with_previous(kept: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``prev_<c>`` from the same id's kept row in the nearest lower batch."""
    w = Window.partitionBy("review_id").orderBy("batch_id")
    out = kept.withColumn("_had", F.lag(F.lit(True)).over(w))
    for c in columns:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def batch_touched_dates(reviews: DataFrame) -> DataFrame:
    """Per batch, the days whose mart rows must be recomputed.

    The days of the rows the batch keeps and the days those ids had in the
    fact just before the batch.
    """
    kept = _with_previous(kept_per_batch(reviews).select("review_id", "batch_id", "review_date"), ["review_date"])
    days = kept.select("batch_id", F.explode(F.array("review_date", "prev_review_date")).alias("cdate"))
    return days.where(F.col("cdate").isNotNull()).distinct()


def replaced_review_changes(reviews: DataFrame) -> DataFrame:
    """How each corrected review changed when a later batch replaced it."""
    cols = ["star_rating", "review_date", "helpful_votes", "review_body"]
    kept = _with_previous(kept_per_batch(reviews).select("review_id", "batch_id", *cols), cols)
    return kept.where(F.col("_had")).select(
        "batch_id", "review_id",
        F.col("prev_star_rating").alias("old_star_rating"), F.col("star_rating").alias("new_star_rating"),
        F.col("prev_review_date").alias("old_review_date"), F.col("review_date").alias("new_review_date"),
        F.col("prev_helpful_votes").alias("old_helpful_votes"), F.col("helpful_votes").alias("new_helpful_votes"),
        (~F.col("review_body").eqNullSafe(F.col("prev_review_body"))).alias("body_changed"))


def batch_change_summary(reviews: DataFrame) -> DataFrame:
    """Per batch: rows, repeats, NULL ids, new ids and corrections of earlier ones."""
    rows = reviews.select("batch_id", "review_id", "landed_at", row_digest().alias("digest"))
    # One pass: per (batch, id) the row count, distinct versions and arrival span.
    per_id = (rows.groupBy("batch_id", "review_id").agg(
        F.count("*").alias("_rows"), F.count_distinct("digest").alias("_versions"),
        F.min("landed_at").alias("_first_landed"), F.max("landed_at").alias("_last_landed"))
        .withColumn("_first", F.min("batch_id").over(Window.partitionBy("review_id"))))
    has_id = F.col("review_id").isNotNull()
    out = per_id.groupBy("batch_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.sum("_versions").cast("bigint").alias("_distinct_rows"),
        count_where(has_id).alias("distinct_ids"),
        count_where(has_id & (F.col("_versions") > 1)).alias("ids_repeated_in_batch"),
        count_where(has_id & (F.col("batch_id") == F.col("_first"))).alias("new_ids"),
        count_where(has_id & (F.col("batch_id") > F.col("_first"))).alias("replaced_ids"),
        F.min("_first_landed").alias("first_landed"),
        F.max("_last_landed").alias("last_landed"))
    return out.select("batch_id", "rows", "null_ids", (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                      "distinct_ids", "ids_repeated_in_batch", "new_ids", "replaced_ids", "first_landed",
                      "last_landed")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def lateness_days() -> F.Column:
    """Days from the review date to the UTC date the row landed."""
    return F.datediff(utc_date("landed_at"), F.col("review_date"))


def late_arrivals(reviews: DataFrame) -> DataFrame:
    """Per batch: how many dated rows arrived more than 30 or 365 days late, or early."""
    late = lateness_days()
    return (reviews.where(F.col("review_date").isNotNull())
            .groupBy("batch_id").agg(
                F.count("*").alias("dated_rows"),
                count_where(late > 30).alias("late_30"),
                count_where(late > 365).alias("late_365"),
                count_where(late < 0).alias("future_rows"),
                F.max(late).cast("int").alias("max_lateness_days")))


def customer_first_batch(reviews: DataFrame) -> DataFrame:
    """New and cumulative reviewers per landing batch."""
    firsts = (reviews.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min("batch_id").alias("batch_id"))
              .groupBy("batch_id").agg(F.count("*").alias("new_customers")))
    batches = reviews.select("batch_id").distinct()
    # One row per landing batch: an ordered window over a short list.
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    joined = batches.join(firsts, "batch_id", "left").withColumn(
        "new_customers", F.coalesce("new_customers", F.lit(0)).cast("bigint"))
    return joined.select("batch_id", "new_customers", F.sum("new_customers").over(w).cast("bigint").alias("total_customers"))


def invalid_review_rows(reviews: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Landed rows breaking at least one validity rule, with the sorted rule names.

    ``country_codes`` has the known ``country_code`` values (a fixed list).
    """
    codes = broadcast_if_small(country_codes.select(F.col("country_code").alias("_code"), F.lit(True).alias("_known"))
                               .where(F.col("_code").isNotNull()).distinct())
    rows = reviews.join(codes, F.upper(reviews.marketplace) == codes._code, "left")
    date = F.col("review_date")
    star = F.col("star_rating")
    h, t = F.col("helpful_votes"), F.col("total_votes")
    rules = [
        ("null_review_id", F.col("review_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_product_id", F.col("product_id").isNull()),
        ("unknown_marketplace", F.col("_known").isNull()),
        ("bad_date", date.isNull() | ~date.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))),
        ("bad_stars", star.isNull() | ~star.between(1, 5)),
        ("bad_votes", h.isNull() | t.isNull() | (h > t)),
        ("bad_flag", ~F.coalesce(F.col("vine").isin("Y", "N"), F.lit(False))
         | ~F.coalesce(F.col("verified_purchase").isin("Y", "N"), F.lit(False))),
    ]
    reasons = F.array_sort(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                                    lambda x: x.isNotNull()))
    return (rows.select("review_id", "batch_id", "landed_at", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def marketplace_spellings(reviews: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Raw marketplace spellings, their upper-cased code, row counts and whether the code is known."""
    per = (reviews.where(F.col("marketplace").isNotNull())
           .groupBy(F.col("marketplace").alias("raw_value")).agg(F.count("*").alias("rows"))
           .withColumn("code", F.upper("raw_value")))
    codes = country_codes.select(F.col("country_code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return (per.join(F.broadcast(codes), per.code == codes._code, "left")
            .select("raw_value", "code", "rows", F.col("_code").isNotNull().alias("known")))


def current_products(reviews: DataFrame) -> DataFrame:
    """The product dimension after all batches: per product, the newest row of its highest batch."""
    rows = (reviews.where(F.col("product_id").isNotNull())
            .select("product_id", "product_parent", "product_title",
                    F.col("product_category").alias("category_code"), "review_date", "batch_id"))
    return keep_first(rows, ["product_id"], [
        F.col("batch_id").desc(), F.col("review_date").desc_nulls_last(),
        F.col("product_parent").asc_nulls_last(), F.col("product_title").asc_nulls_last(),
        F.col("category_code").asc_nulls_last(),
    ]).select("product_id", "product_parent", "product_title", "category_code")


def product_title_variants(reviews: DataFrame) -> DataFrame:
    """Products whose landed rows carry more than one distinct title."""
    per = (reviews.where(F.col("product_id").isNotNull() & F.col("product_title").isNotNull())
           .groupBy("product_id").agg(F.count_distinct("product_title").alias("title_count"),
                                      F.count("*").alias("rows"))
           .where(F.col("title_count") > 1))
    current = current_products(reviews).select("product_id", F.col("product_title").alias("current_title"))
    return per.join(current, "product_id", "left").select("product_id", "title_count", "rows", "current_title")


def preset_categories(presets: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(preset, product_category)``: each preset's categories, repeats removed.

    A preset that lists only NULL stands for every category found in the reviews.
    """
    listed = presets.where(F.col("product_category").isNotNull()).select("preset", "product_category").distinct()
    named = presets.groupBy("preset").agg(count_where(F.col("product_category").isNotNull()).alias("_n"))
    every = named.where(F.col("_n") == 0).select("preset")
    # The category list of a store is short; it is computed once as a scalar
    # subquery and expanded for every-category presets.
    all_categories = (reviews.where(F.col("product_category").isNotNull())
                      .agg(F.array_sort(F.collect_set("product_category"))).scalar())
    expanded = every.select("preset", F.explode(all_categories).alias("product_category"))
    return listed.unionByName(expanded)


def category_preset_sizes(presets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per preset: categories listed and found, and the rows and reviews it would land."""
    cats = preset_categories(presets, reviews)
    per_cat = reviews.groupBy("product_category").agg(F.count("*").alias("_rows"))
    listed = (cats.join(per_cat, "product_category", "left").groupBy("preset").agg(
        F.count("*").alias("listed_categories"),
        count_where(F.col("_rows").isNotNull()).alias("found_categories"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows")))
    ids = (reviews.where(F.col("review_id").isNotNull()).select("product_category", "review_id")
           .join(broadcast_if_small(cats), "product_category")
           .groupBy("preset").agg(F.count_distinct("review_id").alias("reviews")))
    all_presets = presets.select("preset").distinct()
    return (all_presets.join(listed, "preset", "left").join(ids, "preset", "left")
            .select("preset",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["listed_categories", "found_categories", "rows", "reviews"]]))


def staged_sets_by_batch(reviews: DataFrame, clean_country_rows: DataFrame, country_batch: int) -> dict[str, DataFrame]:
    """The six staging sets of every batch at once, each keyed by ``batch_id``.

    ``review`` is the batch's landed rows; ``customer`` its distinct non-NULL
    reviewers; ``product`` its newest row per product; ``product_category``
    and ``marketplace`` (upper-cased) its distinct values, NULL kept as one;
    ``country`` the cleaned country list, staged with ``country_batch``.
    """
    products = keep_first(
        reviews.where(F.col("product_id").isNotNull()).select(
            "batch_id", "product_id", "product_parent", "product_title",
            F.col("product_category").alias("category_code"), "review_date"),
        ["batch_id", "product_id"],
        [F.col("review_date").desc_nulls_last(), F.col("product_parent").asc_nulls_last(),
         F.col("product_title").asc_nulls_last(), F.col("category_code").asc_nulls_last()]).drop("review_date")
    return {
        "review": reviews,
        "customer": reviews.where(F.col("customer_id").isNotNull()).select("batch_id", "customer_id").distinct(),
        "product": products,
        "product_category": reviews.select("batch_id", F.col("product_category").alias("category_code")).distinct()
        .withColumn("category_name", F.regexp_replace("category_code", "_", " ")),
        "marketplace": reviews.select("batch_id", F.upper("marketplace").alias("marketplace_code")).distinct(),
        "country": clean_country_rows.withColumn("batch_id", F.lit(country_batch).cast("int")),
    }


def staged_sizes(staged: dict[str, DataFrame]) -> DataFrame:
    """Rows per batch of each staged set, with 0 for batches an entity has no rows in."""
    batches = staged["review"].select("batch_id").distinct()
    parts = []
    for entity, df in staged.items():
        counts = df.groupBy("batch_id").agg(F.count("*").alias("row_count"))
        parts.append(batches.join(counts, "batch_id", "left").select(
            "batch_id", F.lit(entity).alias("entity"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----- DuckDB restatements over the landing tables, for checking on small data -------------

_KEPT_PER_BATCH_SQL = """
SELECT * FROM (
  SELECT review_id, batch_id, star_rating, review_date, helpful_votes, review_body,
         row_number() OVER (PARTITION BY review_id, batch_id ORDER BY review_date DESC NULLS LAST,
           upper(marketplace) ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
           product_category ASC NULLS LAST, star_rating ASC NULLS LAST, helpful_votes ASC NULLS LAST,
           total_votes ASC NULLS LAST, vine ASC NULLS LAST, verified_purchase ASC NULLS LAST,
           review_headline ASC NULLS LAST, review_body ASC NULLS LAST) AS rn
  FROM reviews WHERE review_id IS NOT NULL) WHERE rn = 1
"""

_WITH_PREVIOUS_SQL = f"""
SELECT *, lag(batch_id) OVER w AS prev_batch, lag(star_rating) OVER w AS prev_star_rating,
       lag(review_date) OVER w AS prev_review_date, lag(helpful_votes) OVER w AS prev_helpful_votes,
       lag(review_body) OVER w AS prev_review_body
FROM ({_KEPT_PER_BATCH_SQL}) WINDOW w AS (PARTITION BY review_id ORDER BY batch_id)
"""

BATCH_TOUCHED_DATES_SQL = f"""
SELECT DISTINCT batch_id, cdate FROM (
  SELECT batch_id, review_date AS cdate FROM ({_WITH_PREVIOUS_SQL})
  UNION ALL SELECT batch_id, prev_review_date FROM ({_WITH_PREVIOUS_SQL})) WHERE cdate IS NOT NULL
"""

REPLACED_REVIEW_CHANGES_SQL = f"""
SELECT batch_id, review_id, prev_star_rating AS old_star_rating, star_rating AS new_star_rating,
       prev_review_date AS old_review_date, review_date AS new_review_date,
       prev_helpful_votes AS old_helpful_votes, helpful_votes AS new_helpful_votes,
       review_body IS DISTINCT FROM prev_review_body AS body_changed
FROM ({_WITH_PREVIOUS_SQL}) WHERE prev_batch IS NOT NULL
"""

BATCH_CHANGE_SUMMARY_SQL = """
WITH raw AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
                    CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_ids,
                    min(landed_at) AS first_landed, max(landed_at) AS last_landed
             FROM reviews GROUP BY batch_id),
dr AS (SELECT batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM reviews) GROUP BY batch_id),
v AS (SELECT batch_id, review_id, count(*) AS versions
      FROM (SELECT DISTINCT * FROM reviews WHERE review_id IS NOT NULL) GROUP BY batch_id, review_id),
f AS (SELECT *, min(batch_id) OVER (PARTITION BY review_id) AS first_batch FROM v),
ids AS (SELECT batch_id, count(*) AS distinct_ids, count(*) FILTER (WHERE versions > 1) AS ids_repeated_in_batch,
               count(*) FILTER (WHERE batch_id = first_batch) AS new_ids,
               count(*) FILTER (WHERE batch_id > first_batch) AS replaced_ids FROM f GROUP BY batch_id)
SELECT raw.batch_id, rows, null_ids, CAST(rows - dr.d AS BIGINT) AS repeated_rows,
       CAST(coalesce(distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(ids_repeated_in_batch, 0) AS BIGINT) AS ids_repeated_in_batch,
       CAST(coalesce(new_ids, 0) AS BIGINT) AS new_ids, CAST(coalesce(replaced_ids, 0) AS BIGINT) AS replaced_ids,
       first_landed, last_landed
FROM raw JOIN dr USING (batch_id) LEFT JOIN ids USING (batch_id)
"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT batch_id, date_diff('day', review_date, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS late
           FROM reviews WHERE review_date IS NOT NULL)
SELECT batch_id, CAST(count(*) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE late > 30) AS BIGINT) AS late_30,
       CAST(count(*) FILTER (WHERE late > 365) AS BIGINT) AS late_365,
       CAST(count(*) FILTER (WHERE late < 0) AS BIGINT) AS future_rows,
       CAST(max(late) AS INT) AS max_lateness_days
FROM r GROUP BY batch_id
"""

CUSTOMER_FIRST_BATCH_SQL = """
WITH f AS (SELECT customer_id, min(batch_id) AS b FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT b AS batch_id, count(*) AS c FROM f GROUP BY b),
bs AS (SELECT DISTINCT batch_id FROM reviews)
SELECT batch_id, CAST(coalesce(c, 0) AS BIGINT) AS new_customers,
       CAST(sum(coalesce(c, 0)) OVER (ORDER BY batch_id) AS BIGINT) AS total_customers
FROM bs LEFT JOIN n USING (batch_id)
"""

NULL_KEY_COUNTS_SQL = """
WITH cols AS (SELECT DISTINCT column_name FROM quality_checks WHERE check_type = 1 AND column_name IS NOT NULL),
c AS (SELECT batch_id,
             count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
             count(*) FILTER (WHERE marketplace IS NULL) AS marketplace,
             count(*) FILTER (WHERE product_id IS NULL) AS product_id,
             count(*) FILTER (WHERE review_id IS NULL) AS review_id
      FROM reviews GROUP BY batch_id),
u AS (UNPIVOT c ON customer_id, marketplace, product_id, review_id INTO NAME column_name VALUE null_count)
SELECT batch_id, column_name, CAST(null_count AS BIGINT) AS null_count FROM u
WHERE column_name IN (SELECT column_name FROM cols)
"""

MARKETPLACE_SPELLINGS_SQL = """
WITH codes AS (SELECT DISTINCT upper(Two_Letter_Country_Code) AS code FROM countries
               WHERE Two_Letter_Country_Code IS NOT NULL)
SELECT marketplace AS raw_value, upper(marketplace) AS code, CAST(count(*) AS BIGINT) AS rows,
       upper(marketplace) IN (SELECT code FROM codes) AS known
FROM reviews WHERE marketplace IS NOT NULL GROUP BY marketplace
"""

CATEGORY_PRESET_SIZES_SQL = """
WITH named AS (SELECT DISTINCT preset, product_category FROM category_presets WHERE product_category IS NOT NULL),
every AS (SELECT preset FROM category_presets GROUP BY preset HAVING count(product_category) = 0),
cats AS (SELECT * FROM named
         UNION ALL SELECT e.preset, c.product_category FROM every e,
                          (SELECT DISTINCT product_category FROM reviews WHERE product_category IS NOT NULL) c),
per AS (SELECT product_category, count(*) AS n FROM reviews GROUP BY product_category),
l AS (SELECT preset, count(*) AS listed_categories, count(per.n) AS found_categories, sum(coalesce(per.n, 0)) AS rows
      FROM cats LEFT JOIN per USING (product_category) GROUP BY preset),
r AS (SELECT cats.preset, count(DISTINCT r.review_id) AS reviews FROM cats JOIN reviews r USING (product_category)
      GROUP BY cats.preset)
SELECT p.preset, CAST(coalesce(listed_categories, 0) AS BIGINT) AS listed_categories,
       CAST(coalesce(found_categories, 0) AS BIGINT) AS found_categories,
       CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(reviews, 0) AS BIGINT) AS reviews
FROM (SELECT DISTINCT preset FROM category_presets) p LEFT JOIN l USING (preset) LEFT JOIN r USING (preset)
"""

INVALID_REVIEW_ROWS_SQL = """
WITH codes AS (SELECT DISTINCT upper(Two_Letter_Country_Code) AS code FROM countries
               WHERE Two_Letter_Country_Code IS NOT NULL),
r AS (SELECT review_id, batch_id, landed_at, list_sort(list_filter([
        CASE WHEN review_id IS NULL THEN 'null_review_id' END,
        CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
        CASE WHEN product_id IS NULL THEN 'null_product_id' END,
        CASE WHEN marketplace IS NULL OR upper(marketplace) NOT IN (SELECT code FROM codes)
             THEN 'unknown_marketplace' END,
        CASE WHEN review_date IS NULL OR review_date NOT BETWEEN DATE '1995-01-01' AND DATE '2024-12-31'
             THEN 'bad_date' END,
        CASE WHEN star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5 THEN 'bad_stars' END,
        CASE WHEN helpful_votes IS NULL OR total_votes IS NULL OR helpful_votes > total_votes THEN 'bad_votes' END,
        CASE WHEN vine IS NULL OR vine NOT IN ('Y', 'N') OR verified_purchase IS NULL
                  OR verified_purchase NOT IN ('Y', 'N') THEN 'bad_flag' END], lambda x: x IS NOT NULL)) AS reasons
      FROM reviews)
SELECT * FROM r WHERE len(reasons) > 0
"""

PRODUCT_TITLE_VARIANTS_SQL = """
WITH v AS (SELECT product_id, count(DISTINCT product_title) AS title_count, count(*) AS rows
           FROM reviews WHERE product_id IS NOT NULL AND product_title IS NOT NULL
           GROUP BY product_id HAVING count(DISTINCT product_title) > 1),
cur AS (SELECT product_id, product_title FROM (
          SELECT product_id, product_title,
                 row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC, review_date DESC NULLS LAST,
                                    product_parent ASC NULLS LAST, product_title ASC NULLS LAST,
                                    product_category ASC NULLS LAST) AS rn
          FROM reviews WHERE product_id IS NOT NULL) WHERE rn = 1)
SELECT v.product_id, CAST(title_count AS BIGINT) AS title_count, CAST(rows AS BIGINT) AS rows,
       cur.product_title AS current_title
FROM v LEFT JOIN cur USING (product_id)
"""
