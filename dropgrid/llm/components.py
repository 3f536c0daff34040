"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node that each can reach.

    Each round every node takes the least label among its neighbours and then
    its label's own label, so a chain shortens by more than half a round. The
    labels go to the shared checkpoint folder after each round.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    labels = materialize(labels)
    while True:
        near = edges.join(labels, edges["a"] == labels["node"]).groupBy(F.col("b").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        of_label = labels.select(F.col("node").alias("_label"), F.col("component").alias("_next"))
        jumped = nearer.join(of_label, nearer["component"] == of_label["_label"], "left")
        after = materialize(jumped.select("node", F.least("component", "_next").alias("component"), "before"))
        labels = after.select("node", "component")
        if after.filter("component < before").isEmpty():
            return labels
