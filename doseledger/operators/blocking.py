"""Candidate pair generation for record linkage, using blocking rules that depend only on the two records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.operators.edit_distance import similar_texts
from doseledger.operators.joins import bloom_filter_rows, skew_join
from doseledger.session import set_aside

BlockingRules = Sequence[Sequence[str]]


def candidate_pairs(
    records: DataFrame,
    name: Column,
    fuzzy_rules: BlockingRules,
    exact_rules: BlockingRules,
    max_edits: int = 2,
) -> DataFrame:
    """Return the distinct pairs that satisfy a blocking rule, as structs ``a < b``. ``records`` must be deduplicated.

    A pair must match on every field of a rule, and nulls never match. ``fuzzy_rules`` also require names within
    ``max_edits`` edits. These are found by an exact similarity join, so such a rule may be as broad as a birth date
    or a placeholder card. Whether two records are paired never depends on any other record.
    """
    blocked = _explode_blocking_keys(records, fuzzy_rules, name.alias("text")).dropna(
        subset="text"
    )
    blocked = set_aside(_prune_singleton_blocks(blocked), "named-records")
    name_counts = set_aside(blocked.groupBy("block", "text").count(), "names")
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b"
    )
    fuzzy_matches = (
        similar_texts(name_counts.drop("count"), max_edits)
        .filter("distance > 0")
        .drop("distance")
    )
    pairs = set_aside(fuzzy_matches.union(exact_matches), "alike-names")
    blocked = bloom_filter_rows(
        blocked,
        pairs.selectExpr("block", "explode(array(text_a, text_b)) AS text"),
        ["block", "text"],
    )
    for side in ("a", "b"):
        side_records = blocked.selectExpr(
            "block", f"text AS text_{side}", f"record AS {side}"
        )
        pairs = skew_join(pairs, side_records, ["block", f"text_{side}"])
    pairs = pairs.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return pairs.union(
        pairs_within_blocks(
            _prune_singleton_blocks(_explode_blocking_keys(records, exact_rules))
        )
    ).distinct()


def pairs_within_blocks(df: DataFrame) -> DataFrame:
    """Self-join on ``block`` to return all ``record`` pairs ``a < b``. Suitable only for small blocks."""
    pairs = skew_join(
        df.selectExpr("block", "record AS a"),
        df.selectExpr("block", "record AS b"),
        "block",
    )
    return pairs.filter("a < b").select("a", "b")


def _prune_singleton_blocks(df: DataFrame) -> DataFrame:
    """Drop most single-row blocks using a Bloom filter. Only a hash of each ``block`` is shuffled."""
    hashed = df.withColumn("code", F.xxhash64("block"))
    return bloom_filter_rows(
        hashed, hashed.groupBy("code").count().filter("count > 1"), ["code"]
    ).drop("code")


def _explode_blocking_keys(
    records: DataFrame, rules: BlockingRules, *extra_columns: Column
) -> DataFrame:
    keys = [
        F.array(F.lit(" ".join(rule)), *[F.col(field).cast("string") for field in rule])
        for rule in rules
    ]
    non_null_keys = F.filter(
        F.array(*keys).cast("array<array<string>>"),
        lambda key: F.forall(key, F.isnotnull),
    )
    return records.select(
        F.struct("*").alias("record"),
        *extra_columns,
        F.explode(non_null_keys).alias("block"),
    )
