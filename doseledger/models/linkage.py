"""Unsupervised probabilistic linkage of patient records (Fellegi and Sunter, 1969).

Spark generates and compares candidate pairs, then counts each agreement pattern. There are at most a few thousand
patterns, so expectation maximisation (EM) runs on those counts on the driver, and Spark scores the pairs with the
fitted parameters. Card matches get a term frequency adjustment, so placeholder numbers need no special handling.

Pairs belong to one of three latent classes: same person, relatives or strangers. Without the relatives class, a
shared surname and address would be mistaken for evidence of a match.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.text import blank_to_null
from doseledger.operators.blocking import candidate_pairs
from doseledger.operators.edit_distance import similar_texts
from doseledger.operators.joins import null_safe_join, bloom_filter_rows, skew_join
from doseledger.session import set_aside, small_tasks

# The levels of each comparison, strongest agreement first. A missing value has no level and does not affect the score.
COMPARISON_LEVELS = {
    "first_name": ("same", "close", "different"),
    "last_name": ("same", "close", "different"),
    "birth_date": ("same", "different"),
    "card": ("same", "different"),
    "address": ("same", "same postcode", "different"),
}

_FIELDS = ("first_name", "last_name", "birth_date", "card", "postcode", "street")
_NAME_FIELDS = ("first_name", "last_name")
_MAX_EDIT_DISTANCE = 2

# Blocking rules: a candidate pair must agree on every field of some rule. The first set also requires a fuzzy name match.
_RULES_WITH_NAME = (("birth_date",), ("card",), ("postcode", "street"))
_RULES_WITHOUT_NAME = tuple(
    ("birth_date", name, *extra_fields)
    for name in _NAME_FIELDS
    for extra_fields in (("card",), ("postcode", "street"))
)

# Frequency bucket for a pair with matching cards: floor(log2(number of other ids with that card)).
_CARD_SPREAD = "card_spread"

# Initial level probabilities for the same-person and relatives classes. Each acts as a prior with the weight of one pair.
_INITIAL_PROBABILITIES = {
    "first_name": ((0.9, 0.09, 0.01), (0.001, 0.009, 0.99)),
    "last_name": ((0.9, 0.05, 0.05), (0.6, 0.01, 0.39)),
    "birth_date": ((0.98, 0.02), (0.1, 0.9)),
    "card": ((0.5, 0.5), (0.3, 0.7)),
    "address": ((0.5, 0.1, 0.4), (0.6, 0.1, 0.3)),
}
_PERSON, _RELATIVES, _STRANGERS = range(3)


@dataclass(frozen=True)
class LinkageModel:
    """A fitted linkage model and its ``compared`` candidate pairs.

    ``ids`` is the number of distinct patient ids and ``pairs`` is the estimated pair count per class. ``chances``
    maps each comparison to a class-by-level probability matrix.
    """

    compared: DataFrame
    ids: int
    pairs: np.ndarray
    chances: dict[str, np.ndarray]

    def _log_likelihood(self, pair_class: int) -> Column:
        terms = [
            f"coalesce(get(array({', '.join(f'{value:.9f}D' for value in np.log(probs[pair_class]))}), {name}), 0)"
            for name, probs in self.chances.items()
        ]
        base_card_prob = float(self.chances["card"][pair_class, 0])
        adjusted_card_prob = base_card_prob * (pair_class != _STRANGERS) + F.pow(
            F.lit(2), _CARD_SPREAD
        ) / max(self.ids, 1)
        return F.expr(" + ".join(terms)) + F.coalesce(
            F.log(adjusted_card_prob / base_card_prob), F.lit(0.0)
        )

    def scored_pairs(self, threshold: float = 0.9) -> DataFrame:
        """Return the levels, match weight (in bits) and probability of the best record pair per candidate id pair."""
        person_ll, relatives_ll, strangers_ll = (
            self._log_likelihood(pair_class)
            for pair_class in (_PERSON, _RELATIVES, _STRANGERS)
        )
        prior_odds = (self.pairs / self.pairs[_PERSON]).tolist()
        non_match_odds = prior_odds[_RELATIVES] * F.exp(
            relatives_ll - person_ll
        ) + prior_odds[_STRANGERS] * F.exp(strangers_ll - person_ll)
        score = F.struct(
            F.round(1 / (1 + non_match_odds), 6).alias("match_probability"),
            F.round((person_ll - strangers_ll) / F.log(F.lit(2)), 3).alias(
                "match_weight"
            ),
            *[
                F.get(F.lit(list(levels)), F.col(name)).alias(name)
                for name, levels in COMPARISON_LEVELS.items()
            ],
        )
        return (
            self.compared.groupBy("patient_id_a", "patient_id_b")
            .agg(F.max(score).alias("best"))
            .select("patient_id_a", "patient_id_b", "best.*")
            .withColumn("is_match", F.col("match_probability") >= threshold)
        )

    def weights(self) -> DataFrame:
        """Return each level's m probability (same person), u probability (strangers) and match weight in bits.

        The values for a card match are averages over all cards; scoring adjusts for each card's frequency.
        """
        rows = [
            (name, level, float(m), float(u), float(np.log2(m / u)))
            for name, probs in self.chances.items()
            for level, m, u in zip(
                COMPARISON_LEVELS[name], probs[_PERSON], probs[_STRANGERS]
            )
        ]
        schema = "comparison string, outcome string, m_probability double, u_probability double, weight double"
        return self.compared.sparkSession.createDataFrame(rows, schema)


def fit_linkage(patients: DataFrame) -> LinkageModel:
    """Fit the linkage model on all cleansed patient records.

    Records that differ only by id are deduplicated to the smallest id, and each duplicate is paired only with
    that canonical record.
    """
    with small_tasks(patients.sparkSession):
        return _fit(set_aside(_records(patients), "linkage-records"))


def _fit(records: DataFrame) -> LinkageModel:
    num_records, num_ids = records.agg(
        F.count("*"), F.count_distinct("patient_id")
    ).first()
    grouped = records.groupBy(*records.columns[1:]).agg(
        F.min("patient_id").alias("patient_id"), F.count("*").alias("n")
    )
    grouped = set_aside(grouped, "distinct-records")
    deduplicated = grouped.select(records.columns)
    canonical = grouped.filter("n > 1").select(
        *_FIELDS, F.struct(*records.columns).alias("a")
    )
    duplicates = bloom_filter_rows(records, canonical, _FIELDS).select(
        *_FIELDS, F.struct(*records.columns).alias("b")
    )
    duplicates = null_safe_join(duplicates, canonical, _FIELDS).select("a", "b")
    full_name = blank_to_null(F.concat_ws(" ", "first_name", "last_name"))
    candidates = candidate_pairs(
        deduplicated, full_name, _RULES_WITH_NAME, _RULES_WITHOUT_NAME
    )
    compared = set_aside(_compare_pairs(candidates.union(duplicates)), "compared-pairs")
    params = _fit_em(
        _pattern_counts(compared),
        _random_pair_counts(records),
        num_records * (num_records - 1) / 2,
        num_ids,
    )
    return LinkageModel(compared, num_ids, *params)


def _records(patients: DataFrame) -> DataFrame:
    records = patients.select(
        "patient_id",
        blank_to_null(F.lower("first_name")).alias("first_name"),
        blank_to_null(F.lower("last_name")).alias("last_name"),
        F.col("date_of_birth").alias("birth_date"),
        blank_to_null("medicare_number").alias("card"),
        blank_to_null("postcode").alias("postcode"),
        blank_to_null(F.lower("address_line1")).alias("street"),
    ).distinct()
    card_counts = records.groupBy("card").agg(
        F.count_distinct("patient_id").alias("holders")
    )
    return skew_join(records, card_counts, "card", "left").select(
        *records.columns, "holders"
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the comparison vector, as indices into ``COMPARISON_LEVELS``, for each record pair with different ids."""

    def name_level_sql(field: str) -> str:
        distance = f"levenshtein(a.{field}, b.{field}, {_MAX_EDIT_DISTANCE})"
        return f"CASE sign({distance}) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN -1 THEN 2 END AS {field}"

    return pairs.filter("a.patient_id != b.patient_id").selectExpr(
        "a.patient_id AS patient_id_a",
        "b.patient_id AS patient_id_b",
        name_level_sql("first_name"),
        name_level_sql("last_name"),
        "int(a.birth_date != b.birth_date) AS birth_date",
        "int(a.card != b.card) AS card",
        "CASE WHEN a.postcode != b.postcode THEN 2 WHEN a.street = b.street THEN 0"
        " WHEN a.postcode = b.postcode THEN 1 END AS address",
        f"CASE WHEN a.card = b.card THEN length(bin(a.holders - 1)) - 1 END AS {_CARD_SPREAD}",
    )


def _random_pair_counts(records: DataFrame) -> dict[str, np.ndarray]:
    """Use value frequencies to count how often ``_compare_pairs`` would yield each level over all record pairs."""
    base_fields = (*_NAME_FIELDS, "birth_date", "card", "postcode")
    has_full_address = F.isnotnull("postcode") & F.isnotnull("street")
    keyed = records.select(
        "patient_id",
        *[F.col(field).cast("string") for field in _FIELDS],
        *[
            F.when(F.isnotnull(field), "").alias(f"any_{field}")
            for field in base_fields
        ],
        F.when(has_full_address, F.col("street")).alias("placed_street"),
        F.when(has_full_address, F.to_json(F.array("postcode", "street"))).alias(
            "address"
        ),
    )
    repeated_id_rows = bloom_filter_rows(
        keyed, records.groupBy("patient_id").count().filter("count > 1"), ["patient_id"]
    )
    value_counts = set_aside(
        _value_frequencies(keyed, "field").union(
            _value_frequencies(repeated_id_rows, "field", "patient_id")
        ),
        "value-counts",
    )
    equal = dict.fromkeys(keyed.columns[1:], 0) | _count_exact_pairs(value_counts)
    fuzzy = _count_fuzzy_pairs(
        value_counts.filter(F.col("block")[0].isin(*_NAME_FIELDS))
    )
    unequal = {field: equal[f"any_{field}"] - equal[field] for field in base_fields}
    counts = {
        name: (equal[name], fuzzy.get(name, 0), unequal[name] - fuzzy.get(name, 0))
        for name in _NAME_FIELDS
    }
    counts |= {
        field: (equal[field], unequal[field]) for field in ("birth_date", "card")
    }
    # Matching streets count as the same address unless both postcodes are present and differ.
    same_address = equal["street"] - equal["placed_street"] + equal["address"]
    counts["address"] = (
        same_address,
        equal["postcode"] - equal["address"],
        unequal["postcode"],
    )
    return {name: np.array(counts[name], dtype=float) for name in COMPARISON_LEVELS}


def _value_frequencies(keyed: DataFrame, *block_columns: str) -> DataFrame:
    """Count ``records`` per ``block`` and ``text``. A block is a field, either register-wide or within one id."""
    unpivoted = keyed.unpivot("patient_id", None, "field", "text").dropna()
    return unpivoted.groupBy(F.array(*block_columns).alias("block"), "text").agg(
        F.count("*").alias("records")
    )


def _count_exact_pairs(value_counts: DataFrame) -> dict[str, int]:
    """Count the record pairs that match exactly on each field, excluding pairs with the same id."""
    pair_count = F.expr(
        "sum(if(size(block) = 1, 1, -1) * (records * (records - 1) div 2))"
    )
    return dict(value_counts.groupBy(F.col("block")[0]).agg(pair_count).collect())


def _count_fuzzy_pairs(value_counts: DataFrame) -> dict[str, int]:
    """Like ``_count_exact_pairs``, but for values with an edit distance from 1 to ``_MAX_EDIT_DISTANCE``."""
    multi_value_blocks = value_counts.groupBy("block").count().filter("count > 1")
    texts = set_aside(
        skew_join(value_counts, multi_value_blocks, "block", "left_semi"),
        "varied-names",
    )
    pairs = similar_texts(texts.select("block", "text"), _MAX_EDIT_DISTANCE).filter(
        "distance > 0"
    )
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, texts.toDF("block", f"text_{side}", side), ["block", f"text_{side}"]
        )
    return dict(
        pairs.groupBy(F.col("block")[0])
        .agg(F.expr("sum(if(size(block) = 1, a * b, -a * b))"))
        .collect()
    )


def _pattern_counts(compared: DataFrame) -> np.ndarray:
    """Return one row per agreement pattern: its levels, card frequency bucket and pair count. Nulls become -1."""
    rows = (
        compared.fillna(-1).groupBy(*COMPARISON_LEVELS, _CARD_SPREAD).count().collect()
    )
    return np.array(sorted(rows), dtype=np.int64).reshape(
        len(rows), len(COMPARISON_LEVELS) + 2
    )


def _one_hot_encode(patterns: np.ndarray) -> dict[str, np.ndarray]:
    """Return a one-hot pattern-by-level matrix for each comparison."""
    return {
        name: (patterns[:, [index]] == np.arange(len(levels))).astype(float)
        for index, (name, levels) in enumerate(COMPARISON_LEVELS.items())
    }


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _fit_em(
    patterns: np.ndarray,
    random_counts: dict[str, np.ndarray],
    total_pairs: float,
    num_ids: int,
    iterations: int = 100,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Estimate the pair count and level probabilities of each class by expectation maximisation.

    Non-candidate pairs count as strangers, whose probabilities are fixed at their frequencies over all pairs.
    """
    one_hot = _one_hot_encode(patterns)
    card_bucket = patterns[:, [-2]]
    counts = patterns[:, [-1]]
    stranger_counts = {
        name: level_counts + 0.5 for name, level_counts in random_counts.items()
    }
    expected = np.zeros((len(patterns), 2))
    related_counts = np.full(2, counts.sum() / 4)
    for _ in range(iterations):
        class_counts = (
            np.append(related_counts, max(total_pairs - related_counts.sum(), 0)) + 0.5
        )
        probs = {
            name: _normalise_counts(
                np.vstack(
                    [
                        expected.T @ one_hot[name] + _INITIAL_PROBABILITIES[name],
                        stranger_counts[name],
                    ]
                )
            )
            for name in COMPARISON_LEVELS
        }
        likelihood = np.exp(
            sum(one_hot[name] @ np.log(probs[name]).T for name in COMPARISON_LEVELS)
        )
        base_card_prob = probs["card"][:, 0]
        likelihood *= np.where(
            card_bucket < 0,
            1,
            (np.arange(3) != _STRANGERS)
            + 2.0**card_bucket / max(num_ids, 1) / base_card_prob,
        )
        expected = (counts * _normalise_counts(class_counts * likelihood))[
            :, :_STRANGERS
        ]
        related_counts = expected.sum(axis=0)
    return class_counts, probs
