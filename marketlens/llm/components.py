"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a, b``): the smallest node it can reach.

    Every round each node takes the smallest label among its neighbours and
    then the label of that label, so far ends of a chain come together in a
    logarithmic number of rounds.  Rounds are written to the shared folder.

    ``links`` is evaluated once, so it may differ from one evaluation to the next.
    """
    given = staged(links.select("a", "b").where("a != b"), "links")
    edges = staged(given.union(given.select("b", "a")).distinct(), "links")
    labels = staged(edges.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        of_label = nearest.select(F.col("node").alias("label"), F.col("component").alias("next"))
        jumped = nearest.join(of_label, F.col("component") == F.col("label")).select(
            "node", F.least("component", "next").alias("component"), (F.col("old") != F.least("component", "next")).alias("moved"))
        now = staged(jumped, "labels")
        labels = now.select("node", "component")
        if now.where("moved").isEmpty():
            return labels
