"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node that it can reach.

    Returns ``node, component``. Each round a node takes the smallest label
    among its neighbours and then its label's own label, so the rounds grow
    with the logarithm of the longest chain. Each round is written to the
    checkpoint folder; only the number of changed labels reaches the driver.
    Nodes without a link are not in the result.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b")
    both = (links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .distinct().checkpoint())
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy("a").agg(F.min("component").alias("near")))
        stepped = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("step"), F.col("component").alias("before"))
        tops = labels.select(F.col("node").alias("step"), F.col("component").alias("top"))
        moved = stepped.join(tops, "step").select(
            "node", F.least("step", "top").alias("component"), "before").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> before").limit(1).count() == 0:
            return labels
