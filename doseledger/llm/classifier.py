"""Linear text classifiers: feature hashing, training on a size-limited sample, and scoring of all rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from doseledger.llm.batches import run_starts, text_slices
from doseledger.llm.corpus import text, valid_utf8_text
from doseledger.llm.ordinal import Features, OrdinalModel, fit_ordinal
from doseledger.llm.words import TermCounts
from doseledger.operators.ranking import keep_first
from doseledger.session import stage

Featuriser = Callable[[pa.Array], Features]

_MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of examples and text bytes in a training sample, subject to sampling error."""

    examples: int = 12_000
    text_bytes: int = 24_000_000

    def rates(self, strata: list[tuple[int, int]]) -> list[float]:
        """Return the sampling rate of each (rows, bytes) stratum. The limits are split evenly across strata."""
        max_rates = [
            min(self.examples / max(rows, 1), self.text_bytes / max(size, 1))
            for rows, size in strata
        ]
        return [min(1.0, rate / len(strata)) for rate in max_rates]


def lot() -> Column:
    """Return a deterministic, hash-based sampling key in [0, 1) for each row."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", text()), 11) / 2.0**53


def broadcast_if_small(labels: DataFrame) -> DataFrame:
    """Stage a narrow ``labels`` table and add a broadcast hint if it is small, to avoid shuffling text in joins."""
    labels = stage(labels, "labels")
    return F.broadcast(labels) if labels.count() <= _MAX_BROADCAST_LABELS else labels


def hash_term_features(counts: TermCounts, values: np.ndarray) -> Features:
    ids = np.fromiter(
        map(
            xxh32_intdigest,
            counts.terms.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint32,
    )
    return Features(
        ids.view(np.int32), counts.row, counts.term, values, len(counts.lengths)
    )


@dataclass(frozen=True)
class TextClassifier:
    featurise: Featuriser
    model: OrdinalModel

    def tails(self) -> Column:
        """Return the tail probabilities P(grade >= 1), P(grade >= 2), ... for each row's ``text``."""
        featurise, model = self.featurise, self.model

        @F.arrow_udf("array<double>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_slices(batches):
                yield pa.array(list(model.tails(featurise(texts))))

        return score.asNondeterministic()(valid_utf8_text())


def fit_classifier(
    sample: DataFrame, featurise: Featuriser, num_grades: int, l2_penalty: float
) -> TextClassifier:
    """Fit a classifier on a sample within ``SampleLimits`` that has ``lot``, ``text`` and a per-grade ``mass``.

    Features are computed in parallel, then shuffled to a single task for training. Only the model is collected.
    """

    @F.arrow_udf("ids array<int>, values array<float>")
    def vectorise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            features = featurise(texts)
            ids = features.ids[features.column]
            order = np.argsort(features.row << 32 | ids.view(np.uint32))
            offsets = np.searchsorted(
                features.row[order], np.arange(len(texts) + 1)
            ).astype(np.int32)
            values = features.value.astype(np.float32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, flat[order]) for flat in (ids, values)
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["ids", "values"])

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("lot")
        grade_weights = (
            pc.list_flatten(examples["mass"]).to_numpy().reshape(-1, num_grades)
        )
        model = fit_ordinal(_to_sparse_matrix(examples), grade_weights, l2_penalty)
        return pa.table({name: [values] for name, values in model._asdict().items()})

    # Deduplicate first: identical rows share a sampling key, so every copy would otherwise enter the sample.
    deduplicated = keep_first(sample.select("lot", "text", "mass"), ["lot"], ["mass"])
    examples = deduplicated.select(
        "lot", "mass", vectorise(valid_utf8_text()).alias("x")
    ).select("lot", "mass", "x.*")
    fitted = examples.groupBy().applyInArrow(
        fit, "ids array<int>, weights array<double>, thresholds array<double>"
    )
    models = [OrdinalModel(*map(np.array, row)) for row in fitted.collect()]
    return TextClassifier(
        featurise, models[0] if models else OrdinalModel.untrained(num_grades)
    )


def _to_sparse_matrix(examples: pa.Table) -> Features:
    ids, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("ids", "values")
    )
    unique_ids = np.sort(ids)
    unique_ids = unique_ids[run_starts(unique_ids)]
    row_indexes = np.arange(len(examples), dtype=np.int32).repeat(
        pc.list_value_length(examples["ids"]).to_numpy()
    )
    return Features(
        unique_ids, row_indexes, np.searchsorted(unique_ids, ids), values, len(examples)
    )
