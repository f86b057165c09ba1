"""Find the roots of a forest by pointer jumping.

When each node has at most one parent, its root identifies its connected component. Each pass quadruples the distance
a pointer covers, so a tree of depth d takes about log4(d) passes, and the table never grows. This is much cheaper
than general graph contraction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.operators.joins import skew_join
from doseledger.session import stage

_JUMPS_PER_PASS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` that has a parent.

    ``parents`` must contain (node, parent) rows, with one parent per node and no cycles.
    """
    pointers = parents.toDF("node", "ancestor").withColumn("at_root", F.lit(False))
    while not pointers.filter("NOT at_root").isEmpty():
        next_hops = pointers.toDF("ancestor", "further", "further_at_root")
        unresolved = pointers.filter("NOT at_root")
        for _ in range(_JUMPS_PER_PASS):
            unresolved = skew_join(
                unresolved, next_hops, "ancestor", "left"
            ).selectExpr(
                "node",
                "coalesce(further, ancestor) AS ancestor",
                "coalesce(further_at_root, true) AS at_root",
            )
        pointers = stage(
            unresolved.unionByName(pointers.filter("at_root")), "ancestors"
        )
    return pointers.select("node", F.col("ancestor").alias("root"))
