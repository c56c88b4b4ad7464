"""Connected components of a graph given as a table of edges.

Every round hooks each node to its smallest neighbour, shortens the chains
that arise by following them, and rewrites the edges to the new labels.
Edges inside one label disappear, so the table shrinks quickly and the loop
ends when none is left: after about log(longest path) rounds. Every round is
written to the shared folder, so losing an executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import stored

# Times a chain of hooks is shortened per round; each halves its length.
_SHORTENINGS = 2


def _hooks(edges: DataFrame) -> DataFrame:
    """(node, parent): the smallest of a node and its neighbours."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
    )
    hooks = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("parent")), "hooks")
    for _ in range(_SHORTENINGS):
        above = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        hooks = hooks.join(above, "parent").select("node", F.col("_above").alias("parent"))
    return stored(hooks, "hooks")


def _relabel(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    new = hooks.select(F.col("node").alias(column), F.col("parent").alias("_new"))
    return df.join(new, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b), where
    component is the smallest node that can be reached.

    Loops, repeated edges and either direction are fine; an edge with a NULL
    end is ignored. Without edges the result is empty.
    """
    edges = stored(edges.select("a", "b").dropna().distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        hooks = _hooks(edges)
        if labels is None:
            labels = hooks.withColumnRenamed("parent", "component")
        else:
            labels = stored(_relabel(labels, "component", hooks), "labels")
        edges = stored(_relabel(_relabel(edges, "a", hooks), "b", hooks).filter("a <> b").distinct(), "edges")
    return labels
