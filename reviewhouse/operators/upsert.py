"""Type-1 upserts of the warehouse tables, as pure DataFrame transformations.

Each replaces or adds rows by key: rows of the target whose key the batch
carries are dropped (an anti join) and the batch's rows are added. Keys the
batch does not carry keep their row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.mart import product_rating_day
from reviewhouse.operators.sizing import broadcast_if_small
from reviewhouse.operators.staging import (
    category_name,
    keep_first,
    keep_latest_review,
    placeholder_countries,
    product_order,
)
from reviewhouse.sources.schemas import DIM_COUNTRY_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS, MART_COLUMNS, MART_KEY


def upsert(target: DataFrame, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus all rows of ``batch``."""
    keys = [key] if isinstance(key, str) else key
    kept = target.join(batch.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def upsert_reviews(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace or add whole fact rows by review id.

    Both sides carry ``batch_id``; per id the row of the highest batch wins,
    and within a batch the newest date, then the fixed column order. This is
    the same as replacing by key when batches arrive in order, and stays
    right when a late part of a batch arrives after it.
    """
    cols = FACT_COLUMNS + ["batch_id"]
    ids = batch.select("review_id").distinct()
    contested = fact.join(ids, "review_id", "left_semi").select(*cols).unionByName(batch.select(*cols))
    settled = fact.join(ids, "review_id", "left_anti").select(*cols)
    return settled.unionByName(keep_latest_review(contested))


def upsert_customers(dim: DataFrame, batch_customers: DataFrame) -> DataFrame:
    """Add the batch's reviewers (distinct, non-NULL) to the customer dimension."""
    new = batch_customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return dim.select("customer_id").unionByName(new).distinct()


def upsert_products(dim: DataFrame, batch_products: DataFrame) -> DataFrame:
    """Replace or add products by id with the batch's newest attributes.

    Both sides carry the ``batch_id`` and ``review_date`` of the attributes.
    The highest batch wins, so a late part of an earlier batch changes only
    products that no later batch has described.
    """
    cols = [*DIM_PRODUCT_COLUMNS, "batch_id", "review_date"]
    return keep_first(dim.select(*cols).unionByName(batch_products.select(*cols)), ["product_id"],
                      [F.col("batch_id").desc(), *product_order()])


def upsert_categories(dim: DataFrame, batch_categories: DataFrame) -> DataFrame:
    """Replace or add categories (non-NULL codes) with their readable names."""
    new = (batch_categories.where(F.col("category_code").isNotNull())
           .select("category_code", category_name("category_code").alias("category_name")))
    return upsert(dim.select("category_code", "category_name"), new, "category_code")


def upsert_countries(dim: DataFrame, countries: DataFrame | None, marketplaces: DataFrame) -> DataFrame:
    """Replace or add cleaned countries, then add placeholders for unknown marketplaces.

    A marketplace that already has a row, real or placeholder, is left alone,
    so a real country is never renamed.
    """
    out = dim.select(*DIM_COUNTRY_COLUMNS)
    if countries is not None:
        out = upsert(out, countries.select(*DIM_COUNTRY_COLUMNS), "country_code")
    codes = marketplaces.select("marketplace_code").where(F.col("marketplace_code").isNotNull()).distinct()
    missing = codes.join(out.select(F.col("country_code").alias("marketplace_code")), "marketplace_code", "left_anti")
    return out.unionByName(placeholder_countries(missing))


def refresh_rating_mart(mart: DataFrame, fact: DataFrame, touched: DataFrame | None) -> DataFrame:
    """Replace the mart rows that ``touched`` names with a recomputation from the whole fact.

    ``touched`` has ``cdate``, and may have ``product_id`` and ``marketplace``
    to name single rows instead of whole days; NULLs match each other there.
    None stands for all rows, as for a mart that is still empty.
    """
    if touched is None:
        return product_rating_day(fact)
    return replace_mart_rows(mart.select(*MART_COLUMNS), touched, touched_mart_rows(fact, touched))


def touched_mart_rows(fact: DataFrame, touched: DataFrame) -> DataFrame:
    """The mart rows that ``touched`` names, recomputed from the fact; groups without reviews have none."""
    keys = _touched_keys(touched)
    same = [fact["review_date" if c == "cdate" else c].eqNullSafe(keys[c]) for c in keys.columns]
    return product_rating_day(fact.join(keys, same, "left_semi"))


def replace_mart_rows(mart: DataFrame, touched: DataFrame, fresh: DataFrame) -> DataFrame:
    """``mart`` with ``fresh`` in place of the rows that ``touched`` names."""
    keys = _touched_keys(touched)
    kept = mart.join(keys, [mart[c].eqNullSafe(keys[c]) for c in keys.columns], "left_anti")
    return kept.unionByName(fresh)


def _touched_keys(touched: DataFrame) -> DataFrame:
    keys = [c for c in MART_KEY if c in touched.columns]
    return broadcast_if_small(touched.select(*keys).where("cdate IS NOT NULL").distinct())
