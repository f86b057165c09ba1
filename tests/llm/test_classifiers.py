"""Tests for toxicity and quality scores on held-out rows, and their models on synthetic data. Abusive text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from doseledger.llm import queries
from doseledger.llm.classifier import SampleLimits
from doseledger.llm.label_model import fit_label_model
from doseledger.llm.ordinal import Features, fit_ordinal
from doseledger.llm.quality import fit_quality
from doseledger.llm.toxicity import fit_toxicity
from doseledger.llm.voters import mine_lexicons
from tests.compare import assert_results_equal, collect_rows
from tests.llm import corpora
from tests.records import make_dataframe


def held_out_rows(scores, data_dir: str):
    labels = queries.read_table(scores.sparkSession, data_dir, "labels")
    return scores.where("held_out").join(labels, "doc_id").toArrow().to_pandas()


def test_label_model_recovers_accuracies_and_downweights_correlated_voter_without_labels():
    rng = np.random.default_rng(11)
    true_labels = rng.random(60_000) < 0.2
    sensitivities = np.array([0.9, 0.7, 0.6, 0.8, 0.5])
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.03, 0.2])
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], sensitivities, false_positive_rates
    )
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, np.full(len(vote_patterns), np.nan), counts)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.sensitivities[:5] == pytest.approx(sensitivities, abs=0.04)
    assert model.specificities[:5] == pytest.approx(1 - false_positive_rates, abs=0.02)
    assert model.correlations[4, 5] > 0.9 > 0.1 > abs(model.correlations[0, 1])
    baseline, with_correlated_vote = model.posterior(
        np.array([[1, 0, 0, 0, 1, 0], [1, 0, 0, 0, 1, 1]])
    )
    assert with_correlated_vote == pytest.approx(baseline, abs=0.1)


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(12)
    feature_matrix = rng.random((20_000, 3)) < 0.4
    weights = np.array([2.0, -1.5, 1.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    row_indices, column_indices = feature_matrix.nonzero()
    model = fit_ordinal(
        Features(
            np.arange(3),
            row_indices,
            column_indices,
            np.ones(len(row_indices)),
            len(feature_matrix),
        ),
        np.eye(4)[grades],
        1e-6,
    )
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_toxicity_model_classifies_held_out_rows_without_label_leakage(
    spark, medium_sample, tmp_path
):
    scores = queries.toxicity_scores(spark, medium_sample)
    held_out = held_out_rows(scores, medium_sample)
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02

    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = queries.read_table(spark, medium_sample, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    texts = queries.read_table(spark, medium_sample, "documents").select(
        "doc_id", "text"
    )
    texts.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_results_equal(queries.toxicity_scores(spark, str(tmp_path)), scores)


def test_toxicity_model_learns_out_of_lexicon_term_without_labels(spark):
    rng = random.Random(13)
    insults = ["idiot", "stupid", "scum", "shut up", "trottel"]
    texts = [
        (
            doc_id,
            corpora.generate_text(rng, 40)
            + (doc_id % 6 == 0) * f" {' '.join(rng.sample(insults, 2))} blorgh",
        )
        for doc_id in range(10, 900)
    ]
    model = fit_toxicity(
        corpora.documents(spark, [*texts, *corpora.edge_case_texts()]),
        bound=SampleLimits(examples=500),
    )
    eval_texts = [
        (7, "Blorgh, BLORGH!"),
        *corpora.edge_case_texts(),
        *corpora.edge_case_ids("w1 w2"),
    ]
    df = corpora.with_conflicting_columns(
        corpora.documents(spark, eval_texts)
    ).withColumn("score", F.lit("old"))
    scored = model.score(df)
    assert collect_rows(scored.where("predicted = 1").select("doc_id")) == [(7,)]
    assert scored.where("score BETWEEN 0 AND 1").count() == len(eval_texts)
    assert_results_equal(model.drop_toxic(df), df.where("NOT doc_id <=> 7"))


@pytest.mark.parametrize("words_per_text", [3, 300])
def test_mine_lexicons_finds_rare_term_among_many_stronger_terms(spark, words_per_text):
    words = [np.base_repr(number, 36).lower().zfill(3) for number in range(21_000)]
    word_chunks = [
        words[start : start + words_per_text]
        for start in range(0, len(words), words_per_text)
    ]
    toxic_texts = [" ".join(chunk) for chunk in word_chunks] * 12 + ["zzz"] * 9
    rows = [(text, 1) for text in toxic_texts] + [("hello", 0)] * len(toxic_texts)
    lexicons = mine_lexicons(make_dataframe(spark, "text string, toxic int", rows))
    terms = sorted(term for lexicon in lexicons.values() for term in lexicon)
    assert terms[-1] == "zzz"
    assert terms[:-1] == [word for chunk in word_chunks for word in chunk[:3]]


def test_quality_model_classifies_held_out_rows(spark, medium_sample):
    held_out = held_out_rows(
        queries.quality_grades(spark, medium_sample), medium_sample
    )
    assert held_out.kept[held_out.quality == 1].mean() >= 0.97
    assert held_out.kept[held_out.quality == 0].mean() <= 0.1


def test_expected_grades_match_ratings_when_trained_on_bounded_sample(spark):
    rng = random.Random(14)

    def generate_graded_text(grade: int) -> str:
        return (
            corpora.generate_text(rng, 30)
            + " lucid" * 2 * grade
            + " blah" * 2 * (3 - grade)
        )

    texts = [
        *[(doc_id, generate_graded_text(doc_id % 4)) for doc_id in range(4, 1200)],
        *corpora.edge_case_ids(generate_graded_text(1)),
    ]
    ratings = [
        *[(doc_id, doc_id % 4) for doc_id in range(1000)],
        (1, 2),
        (None, 1),
        (5, None),
        (6, 99),
    ]
    df = corpora.with_conflicting_columns(
        corpora.documents(spark, [*texts, *corpora.edge_case_texts()])
    )
    model = fit_quality(
        df,
        make_dataframe(spark, "doc_id long, grade int", ratings),
        4,
        SampleLimits(examples=600),
    )
    scored = model.score(df, min_grade=2)
    predictions = (
        scored.select("doc_id", "expected_grade", "kept", "tail_probabilities")
        .toArrow()
        .to_pandas()
    )
    held_out = predictions[predictions.doc_id.between(1000, 1199)]
    assert (held_out.expected_grade - held_out.doc_id % 4).abs().mean() < 0.3
    assert (held_out.kept == (held_out.doc_id % 4 >= 2)).mean() > 0.9
    assert (
        np.diff(np.stack(predictions.tail_probabilities), prepend=1, append=0) <= 0
    ).all()
    corpora.assert_extra_columns_preserved(scored)


def test_grades_are_equally_likely_without_ratings(spark):
    model = fit_quality(
        corpora.documents(spark, []),
        make_dataframe(spark, "doc_id long, grade int", []),
        grades=3,
    )
    assert model.score(
        corpora.documents(spark, [(1, "a text")])
    ).first().expected_grade == pytest.approx(1, abs=0.01)
    assert model.score(corpora.documents(spark, [])).isEmpty()


def test_corpus_without_words_is_not_toxic(spark):
    df = corpora.documents(spark, [(1, None), (2, ""), (3, "?!")])
    assert fit_toxicity(df).drop_toxic(df).count() == 3
