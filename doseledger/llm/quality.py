"""Document quality scoring, trained on graded ratings with cumulative-link ordinal regression on hashed features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.llm.classifier import (
    SampleLimits,
    TextClassifier,
    fit_classifier,
    hash_term_features,
    broadcast_if_small,
    lot,
)
from doseledger.llm.corpus import text
from doseledger.llm.ordinal import Features
from doseledger.llm.words import TermCounts, count_words_and_stems, hstack_term_counts
from doseledger.operators.joins import skew_join

# ASCII character classes whose relative frequencies are used as text shape features.
_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "spaces": b" \t",
    "breaks": b"\n",
}
_STEPS_PER_DOUBLING = 2
_DOUBLINGS = 12


@dataclass(frozen=True)
class QualityModel:
    classifier: TextClassifier

    def score(
        self, documents: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``tail_probabilities``, ``expected_grade``, ``score`` and ``kept`` to every input row.

        The tail probabilities are P(grade >= 1), P(grade >= 2) and so on. ``score`` is P(grade >= ``min_grade``), and
        ``kept`` is true when it is at least ``min_probability``. The results depend only on the text, so ids may be
        null or duplicated. A null text is scored as an empty string.
        """
        if not 1 <= min_grade <= len(self.classifier.model.thresholds):
            raise ValueError("min_grade must be one of the model's grades above 0")
        tail_probs = F.col("tail_probabilities")
        return documents.withColumn(
            "tail_probabilities", self.classifier.tails()
        ).withColumns(
            {
                "expected_grade": F.aggregate(
                    tail_probs, F.lit(0.0), lambda acc, prob: acc + prob
                ),
                "score": tail_probs[min_grade - 1],
                "kept": tail_probs[min_grade - 1] >= min_probability,
            }
        )


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    limits: SampleLimits = SampleLimits(),
    ridge: float = 0.001,
) -> QualityModel:
    """Fit a quality model on the ``documents`` that have a ``grade``, from 0 to ``grades`` - 1, in ``ratings``.

    Multiple ratings of one id split its weight. Ratings without an id or an in-range grade are ignored. Sampling is
    stratified by grade to stay within ``limits``, and each grade is reweighted to its original proportion.
    """
    if grades < 2:
        raise ValueError("there must be at least two grades")
    grade = F.col("grade")
    grade_shares = F.array(
        *[F.avg((grade == value).cast("double")) for value in range(grades)]
    )
    labels = ratings.filter(grade.isin(*range(grades))).groupBy("doc_id")
    labels = broadcast_if_small(
        labels.agg(
            grade_shares.alias("shares"), F.min(grade).cast("int").alias("stratum")
        )
    )
    doc_sizes = skew_join(
        documents.select("doc_id", F.octet_length(text()).alias("bytes")),
        labels,
        "doc_id",
    )
    totals = {
        row[0]: row[1:]
        for row in doc_sizes.groupBy("stratum")
        .agg(F.count("*"), F.sum("bytes"))
        .collect()
    }
    strata = [totals.get(value, (0, 0)) for value in range(grades)]
    rates = limits.rates(strata)
    mean_rate = sum(count * rate for (count, _), rate in zip(strata, rates)) / max(
        sum(count for count, _ in strata), 1
    )

    candidates = documents.select("doc_id", "text", lot().alias("lot")).filter(
        F.col("lot") < max(rates)
    )
    rate = F.lit(rates)[F.col("stratum")]
    sample = skew_join(candidates, labels, "doc_id").filter(F.col("lot") < rate)
    sample = sample.withColumn(
        "mass", F.transform("shares", lambda share: share * mean_rate / rate)
    )
    return QualityModel(fit_classifier(sample, _extract_features, grades, ridge))


def _extract_features(texts: pa.Array) -> Features:
    """Build hashed features from the square-root term frequencies of words and stems, plus synthetic shape terms."""
    word_counts = count_words_and_stems(texts)
    shape_counts = _shape_terms(texts, word_counts)
    values = np.append(
        np.sqrt(word_counts.count / word_counts.lengths[word_counts.row]),
        shape_counts.count,
    )
    return hash_term_features(hstack_term_counts([word_counts, shape_counts]), values)


def _shape_terms(texts: pa.Array, word_counts: TermCounts) -> TermCounts:
    """Encode each text shape metric (0 to 1) as one above/below indicator term per log-spaced threshold."""
    data = texts.cast(pa.binary()).to_pylist()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in data]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    n_words = np.maximum(word_counts.lengths, 1)
    metrics = {
        name: histograms[:, list(chars)].sum(axis=1) / n_bytes
        for name, chars in _CHARACTER_CLASSES.items()
    }
    n_terms = np.maximum(
        np.bincount(word_counts.row, word_counts.count, minlength=len(data)), 1
    )
    metrics |= {
        "variety": np.bincount(word_counts.row, minlength=len(data)) / n_terms,
        "brevity": 1 / n_words,
    }

    thresholds = 0.5 ** (
        np.arange(1, _STEPS_PER_DOUBLING * _DOUBLINGS + 1) / _STEPS_PER_DOUBLING
    )
    above = (np.column_stack(list(metrics.values()))[:, :, None] > thresholds).reshape(
        len(data), -1
    )
    names = [
        f"{metric} {op} {threshold:.2g}"
        for metric in metrics
        for threshold in thresholds
        for op in "<>"
    ]
    term = (2 * np.arange(above.shape[1]) + above).ravel()
    return TermCounts(
        pa.array(names),
        np.arange(len(data)).repeat(above.shape[1]),
        term,
        np.ones_like(term),
        n_words,
    )
