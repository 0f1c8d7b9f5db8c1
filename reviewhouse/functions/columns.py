"""Reusable column expressions over review rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rated(star: str | Column = "star_rating") -> Column:
    """True for a valid rating: 1 to 5 stars."""
    c = F.col(star) if isinstance(star, str) else star
    return c.between(1, 5)


def is_yes(flag: str | Column) -> Column:
    """True only for a flag stored exactly as 'Y'."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return c == F.lit("Y")


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true, as a bigint (0 when none)."""
    return F.count_if(cond).cast("bigint")


def mean_of_rated(star: str = "star_rating") -> Column:
    """Mean stars over rows with 1 to 5 stars; NULL when there are none."""
    return F.avg(F.when(rated(star), F.col(star)))


def star_sum_over(prefix: str = "star_rating_cnt_") -> Column:
    """Sum of k times the k-star count, from mart count columns."""
    return sum((F.lit(k) * F.col(f"{prefix}{k}") for k in range(1, 6)), F.lit(0))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def letter_words(text: str | Column) -> Column:
    """Array of maximal runs of Unicode letters in ``text``, lower-cased.

    NULL text gives an empty array.
    """
    c = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"\p{L}+"), 0)
    return F.transform(runs, lambda w: F.lower(w))


def whitespace_words(text: str | Column) -> Column:
    """Number of maximal runs of non-whitespace characters in ``text``."""
    c = F.col(text) if isinstance(text, str) else text
    return F.size(F.regexp_extract_all(c, F.lit(r"\S+"), 0))
