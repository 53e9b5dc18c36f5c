"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.tables import stored


def roots(parents: DataFrame) -> DataFrame:
    """Follow node -> parent to the end, doubling the step each time. Parents are smaller than nodes."""
    parents = stored(parents, "parents")
    while True:
        up = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_up"))
        jumped = stored(parents.join(up, F.col("parent") == F.col("_node"), "left")
                        .select("node", F.coalesce("_up", "parent").alias("parent"), F.col("_up").isNotNull().alias("moved")), "parents")
        parents = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return parents


def renamed(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """df with the values of a column replaced by their labels, where they have one."""
    labels = labels.select(F.col("node").alias("_node"), F.col("parent").alias("_label"))
    return df.join(labels, F.col(column) == F.col("_node"), "left").withColumn(column, F.coalesce("_label", column)).drop("_node", "_label")


def components(edges: DataFrame) -> DataFrame:
    """node, parent: the smallest node that each node of the edges (a, b) can reach.

    Nodes that are the smallest of their component have no row. In each round every node
    with a smaller neighbour joins the smallest one, trees collapse to their roots, and the
    edges are renamed. Only edges between different trees stay, so rounds are few.
    """
    labels = None
    while True:
        edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "edges")
        if labels is not None and edges.isEmpty():
            return labels
        found = roots(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")))
        labels = found if labels is None else stored(renamed(labels, "parent", found).unionByName(found), "labels")
        edges = renamed(renamed(edges, "a", found), "b", found)
