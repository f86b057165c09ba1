"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions vote on every text. A generative label model estimates their accuracies and
correlations from the counts of the distinct vote patterns. A linear classifier over hashed words and stems is then
trained on the label model's posterior probabilities. The score comes from the classifier alone, so it generalises
to words that no labeling function covers.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.llm.batches import text_slices
from doseledger.llm.classifier import (
    SampleLimits,
    TextClassifier,
    fit_classifier,
    hash_term_features,
    broadcast_if_small,
    lot,
)
from doseledger.llm.corpus import valid_utf8_text
from doseledger.llm.label_model import LabelModel, fit_label_model
from doseledger.llm.ordinal import Features
from doseledger.llm.voters import LabelingFunctions, mine_lexicons
from doseledger.llm.words import count_words_and_stems
from doseledger.operators.joins import skew_join
from doseledger.session import stage


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    classifier: TextClassifier

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and ``predicted``, which is 1 if the score is at least 0.5.

        Scores depend only on the text, so ids may be null or duplicated. Null and empty texts get the same score as
        a text with no known words.
        """
        scored = documents.withColumn("score", self.classifier.tails()[0])
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving the input schema."""
        return documents.filter(self.classifier.tails()[0] < 0.5)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labeling_fns: LabelingFunctions = LabelingFunctions(),
    bound: SampleLimits = SampleLimits(),
    l2_penalty: float = 0.003,
) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` and optional ``labels``, with a 0/1 ``toxic`` column for a subset of ids.

    Labels are used to mine extra lexicons and to supervise the label model. Rows with a null label or id are ignored,
    and an id with conflicting labels is treated as toxic. The lexicons and label model are fitted without sampling;
    only the classifier is trained on a sample, limited by ``bound``.
    """
    texts = documents.select("doc_id", valid_utf8_text().alias("text"))
    if labels is None:
        labels = documents.sparkSession.createDataFrame([], "doc_id long, toxic int")
    labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labels = broadcast_if_small(labels)
    mined_lexicons = mine_lexicons(
        stage(skew_join(texts, labels, "doc_id").select("text", "toxic"), "labelled")
    )
    labeling_fns = replace(
        labeling_fns, lexicons={**labeling_fns.lexicons, **mined_lexicons}
    )

    votes = texts.select(
        "doc_id",
        _apply_labeling_functions(labeling_fns).alias("ballot"),
        F.octet_length("text").alias("bytes"),
    )
    stats = skew_join(votes, labels, "doc_id", "left").groupBy(
        "ballot", F.col("toxic").cast("double").alias("toxic")
    )
    stats = stats.agg(
        F.count("*").alias("texts"), F.sum("bytes").alias("bytes")
    ).toArrow()
    stats = stats.sort_by([("ballot", "ascending"), ("toxic", "ascending")])
    vote_masks, toxic, counts, sizes = (column.to_numpy() for column in stats.columns)
    label_model = fit_label_model(labeling_fns.votes(vote_masks), toxic, counts)

    likely_toxic = label_model.posterior(labeling_fns.votes(vote_masks)) >= 0.5
    rates = bound.rates(
        [
            (int(counts[mask].sum()), int(sizes[mask].sum()))
            for mask in (~likely_toxic, likely_toxic)
        ]
    )
    candidates = texts.withColumn("lot", lot()).filter(F.col("lot") < max(rates))
    candidates = candidates.withColumn(
        "posterior", _posterior(labeling_fns, label_model)
    )
    posterior = F.col("posterior")
    sample = candidates.filter(
        F.col("lot") < F.when(posterior >= 0.5, rates[1]).otherwise(rates[0])
    )
    target = F.coalesce(F.col("toxic").cast("double"), posterior)
    sample = skew_join(sample, labels, "doc_id", "left").withColumn(
        "mass", F.array(1 - target, target)
    )
    classifier = fit_classifier(sample, _extract_features, 2, l2_penalty)
    return ToxicityModel(labeling_fns, label_model, classifier)


def _extract_features(texts: pa.Array) -> Features:
    """Return hashed, log-scaled term counts, without length normalisation so abuse in a long text is not diluted."""
    counts = count_words_and_stems(texts)
    return hash_term_features(counts, np.log1p(counts.count))


def _apply_labeling_functions(labeling_fns: LabelingFunctions) -> Column:
    @F.arrow_udf("int")
    def compute_vote_masks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(labeling_fns.ballots(texts))

    return compute_vote_masks("text")


def _posterior(labeling_fns: LabelingFunctions, label_model: LabelModel) -> Column:
    @F.arrow_udf("double")
    def compute_posterior(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(
                label_model.posterior(labeling_fns.votes(labeling_fns.ballots(texts)))
            )

    return compute_posterior.asNondeterministic()("text")
