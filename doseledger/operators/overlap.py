"""Set similarity join on member overlap that avoids generating all pairs for high-frequency members."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.operators.components import label_components
from doseledger.operators.joins import skew_join
from doseledger.session import truncate_lineage


def overlap_links(
    memberships: DataFrame,
    min_overlap: int,
    min_ratio: Fraction,
    popular_threshold: int = 32,
) -> DataFrame:
    """Return edges between sets whose overlap is at least ``min_overlap`` members and ``min_ratio`` of each set.

    ``memberships`` holds distinct (set, member) rows. The result is a subset of the qualifying edges that yields
    the same connected components as the full edge list.

    A member is popular if it occurs in more than ``popular_threshold`` sets, as placeholder ids do. Other members
    generate candidate pairs directly, fewer than ``popular_threshold`` per row, while popular members are looked up
    only for the pairs whose result depends on them. To find edges based on popular members alone, each set is first
    compared with one anchor set per member, and only sets that remain in different components are then paired.
    """
    memberships = memberships.toDF("id", "member")
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("reach"))
    with_frequency = skew_join(memberships, frequencies, "member")
    is_popular = F.col("reach") > popular_threshold
    numerator, denominator = min_ratio.as_integer_ratio()
    required_by_ratio = F.expr(
        f"(count(*) * {numerator} + {denominator - 1}) div {denominator}"
    )
    set_stats = with_frequency.groupBy("id").agg(
        F.greatest(required_by_ratio, F.lit(min_overlap)).alias("needed"),
        F.count_if(F.col("reach") > 1).alias("shareable"),
        F.count_if(is_popular).alias("popular"),
    )
    eligible = truncate_lineage(
        skew_join(
            with_frequency.filter("reach > 1"),
            set_stats.filter("shareable >= needed"),
            "id",
        ).select(
            F.struct("needed", "id", "shareable", "popular").alias("set"),
            "member",
            "reach",
        )
    )
    popular = eligible.filter(is_popular)
    infrequent = eligible.filter(~is_popular)
    prefixes = truncate_lineage(_prefix_filter_members(popular))
    anchors = prefixes.groupBy("member").agg(F.min("set").alias("set"))
    direct_pairs = _candidate_set_pairs(infrequent, infrequent).withColumn(
        "shared", F.lit(1)
    )
    edges = truncate_lineage(
        _confirmed(
            direct_pairs.union(
                _candidate_set_pairs(anchors, prefixes).withColumn("shared", F.lit(0))
            ),
            popular,
        )
    )
    if prefixes.isEmpty():
        return edges

    labelled = truncate_lineage(
        label_components(
            prefixes.withColumn("id", F.col("set.id")), edges, "id", "component"
        )
    )
    component_sizes = labelled.groupBy("member", "component").count()
    largest = component_sizes.groupBy("member").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    outside_largest = skew_join(labelled, largest, ["member", "component"], "left_anti")
    remaining_pairs = skew_join(
        outside_largest.selectExpr("member", "set AS one", "component AS own"),
        labelled,
        "member",
    )
    remaining_pairs = remaining_pairs.filter("own != component").selectExpr(
        "least(one, set) AS a", "greatest(one, set) AS b", "0 AS shared"
    )
    return edges.union(_confirmed(remaining_pairs, popular))


def _candidate_set_pairs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one (a, b) row per common member, if ``a`` is large enough to meet ``b``'s equal or higher threshold."""
    pairs = skew_join(
        first.selectExpr("set AS a", "member"),
        second.selectExpr("set AS b", "member"),
        "member",
    )
    return pairs.filter("a < b AND a.shareable >= b.needed").select("a", "b")


def _confirmed(pairs: DataFrame, popular: DataFrame) -> DataFrame:
    """Return the id pairs whose summed ``shared`` count plus common popular members meets the overlap threshold."""
    candidates = truncate_lineage(
        pairs.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter("shared + least(a.popular, b.popular) >= b.needed")
        .selectExpr("a.id AS a", "b.id AS b", "b.needed - shared AS lacking")
    )
    a_members = skew_join(
        candidates.filter("lacking > 0"),
        popular.selectExpr("set.id AS a", "member"),
        "a",
    )
    common_members = skew_join(
        a_members, popular.selectExpr("set.id AS b", "member"), ["b", "member"]
    )
    verified = (
        common_members.groupBy("a", "b", "lacking").count().filter("count >= lacking")
    )
    return (
        candidates.filter("lacking <= 0")
        .select("a", "b")
        .union(verified.select("a", "b"))
    )


def _prefix_filter_members(popular: DataFrame) -> DataFrame:
    """Apply prefix filtering to the sets that could match on popular members alone.

    Matching sets share at least ``needed`` members, so each can drop its ``needed - 1`` most frequent ones and
    still have a member in common with every match.
    """
    frequency_window = Window.partitionBy("set").orderBy(F.desc("reach"), "member")
    ranked = popular.filter("set.popular >= set.needed").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    return ranked.filter("place >= set.needed").select("set", "member")
