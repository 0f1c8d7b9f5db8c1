"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``limit`` rows.

    The check runs a count limited to ``limit + 1`` rows, so it stops early on
    a large input; above the bound the join is left to the planner (shuffle
    join, with adaptive skew handling).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
