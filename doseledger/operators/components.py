"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

A chain of n edges takes about log n iterations, the edge count never grows, and a node's neighbours are only
aggregated with ``min``, so neither long chains nor high-degree nodes overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.operators.joins import skew_join
from doseledger.session import truncate_lineage


def label_components(
    nodes: DataFrame, edges: DataFrame, node_column: str, label_column: str
) -> DataFrame:
    """Label each node with the smallest id in its connected component. ``edges`` has two id columns, in any order."""
    stars = _contract_to_stars(edges).toDF(node_column, label_column)
    return nodes.join(stars, node_column, "left").withColumn(
        label_column, F.coalesce(label_column, node_column)
    )


def _contract_to_stars(raw_edges: DataFrame) -> DataFrame:
    """Contract each component to a star rooted at its smallest id. Edges always run from ``node`` to a smaller ``parent``."""
    edges = raw_edges.select(
        F.greatest(*raw_edges.columns).alias("node"),
        F.least(*raw_edges.columns).alias("parent"),
    )
    edges = truncate_lineage(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(_large_star(edges)))
    return edges


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    return skew_join(edges, grandparents, "parent", "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_smallest = skew_join(edges, _smallest_parents(edges), "node")
    return with_smallest.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    violates_star = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
