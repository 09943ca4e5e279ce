"""Tests for the label model on simulated votes, and for the classifier on held-out documents and labels."""

import random
from statistics import fmean

import numpy as np
import pyarrow as pa

from marquee.llm.quality_classifier import QualityClassifier
from marquee.llm.queries import quality_scores
from marquee.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    LabelModel,
    TextProfile,
    apply_labelling_functions,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, junk, prose, tokenize
from tests.support import connect_duckdb


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(10)
    accuracies = np.array([[0.95, 0.9, 0.6, 0.55, 0.7], [0.9, 0.97, 0.65, 0.6, 0.55]])
    is_good = rng.random(50_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracies[is_good.astype(int)]
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good[:, None], GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert (
        np.abs(model.accuracies - accuracies).max() < 0.03
        and abs(model.good_share - 0.7) < 0.02
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_votes_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    unbatched_votes = [
        apply_labelling_functions(TextProfile(pa.array([text])), LABELLING_FUNCTIONS)[0]
        for text in texts
    ]
    assert np.array_equal(
        apply_labelling_functions(TextProfile(pa.array(texts)), LABELLING_FUNCTIONS),
        unbatched_votes,
    )


def test_sampled_fit_is_independent_of_partitioning_and_classifies_unseen_documents(
    spark,
):
    rng = random.Random(11)
    docs = make_documents(
        spark,
        [
            (junk if n % 5 == 0 else prose)(rng, rng.randint(20, 300))
            for n in range(600)
        ],
    )
    classifier, repartitioned_classifier = (
        QualityClassifier.fit(df, max_training_rows=300)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(classifier.weights, repartitioned_classifier.weights)
    good_texts = [prose(rng, count) for count in (*range(20, 300, 7), 400_000)]
    bad_texts = [
        *(junk(rng, count) for count in range(20, 300, 7)),
        prose(rng, 2000) + junk(rng, 60_000),
    ]
    blank_texts = [text for text in EDGE_CASE_TEXTS if not tokenize(text)]
    scored_rows = (
        classifier.score(make_documents(spark, good_texts + bad_texts + blank_texts))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True] * len(good_texts) + [
        False
    ] * len(bad_texts + blank_texts)
    assert {row.quality_score for row in scored_rows[-len(blank_texts) :]} == {0}


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(12)
    docs = make_documents(spark, [prose(rng, rng.randint(3, 300)) for _ in range(200)])
    assert QualityClassifier.fit(docs).keep_good(docs).count() == 200


def test_quality_scores_agree_with_held_out_labels(spark, medium_data):
    kept_by_doc = {
        row.doc_id: row.kept for row in quality_scores(spark, medium_data).collect()
    }
    labels = (
        connect_duckdb(medium_data).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    assert (
        fmean(kept_by_doc[doc_id] for doc_id, quality in labels if quality == 1) >= 0.99
    )
    assert (
        fmean(kept_by_doc[doc_id] for doc_id, quality in labels if quality == 0) <= 0.03
    )
