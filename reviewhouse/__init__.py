"""Spark-native warehouse for product reviews.

Landed review files and a country list are cleaned into a star schema (one
review fact, customer, product, category and country dimensions, a calendar
and a rating dimension), new and corrected batches are applied as repeatable
upserts, a daily product-ratings mart is kept current, data-quality checks are
logged, and a set of analyses answers questions about ratings, trends,
helpfulness, reviewers and review text.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming so
that Catalyst plans the work and executors run it.
"""

__all__ = ["session"]
