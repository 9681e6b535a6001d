"""Tests for toxicity scoring and filtering. All abusive text is synthetic test data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    corpus,
    generate_text,
    read_table_rows,
    build_corpus_rows,
)
from tests.support import to_multiset
from tieout.llm import jobs
from tieout.llm.label_model import LabelModel
from tieout.llm.toxicity import fit_toxicity_model
from tieout.llm.voters import PATTERNS, VoterEnsemble, TokenizedTexts

LABEL_SCHEMA = "doc_id long, toxic int"


def test_voters_match_words_stems_and_patterns():
    ensemble = VoterEnsemble(
        {"rude": ("idiot", "zorbl*")}, {"threat": PATTERNS["threat"]}
    )
    texts = [
        "",
        "idio",
        "t idiotic",
        "“IDIOT”",
        "zorbles, zorblish!",
        "I'll hurt you",
        f"idiot {generate_text(0, 900)}",
    ]
    votes = ensemble.unpack(ensemble.vote(TokenizedTexts.of(pa.array(texts))))
    assert ensemble.names == ["rude mentioned", "rude repeated", "threat"]
    assert votes.tolist() == [
        [0, 0, 0],
        [0, 0, 0],
        [0, 0, 0],
        [1, 0, 0],
        [1, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
    ]


def test_label_model_recovers_accuracies_and_downweights_correlated_voters():
    rng = np.random.default_rng(0)
    true_labels = rng.random(60_000) < 0.2
    votes = rng.random((len(true_labels), 4)) < np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5], [0.02, 0.05, 0.01, 0.2]
    )
    votes = np.column_stack(
        [votes, votes[:, 3] & (rng.random(len(true_labels)) < 0.95)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(patterns), np.nan))
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.correlations[3, 4] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(
        np.array([[0, 0, 0, 1, 1], [1, 1, 0, 0, 0]])
    ).round().tolist() == [0, 1]


def test_f1_score_on_held_out_labels(spark, data):
    true_labels = dict(read_table_rows(data["medium"], "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, data["medium"]).collect()
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert len(rows) == len(read_table_rows(data["medium"], "documents", "doc_id"))
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_learns_new_vocabulary_from_noisy_labels_and_preserves_non_toxic_rows(spark):
    training_docs = [
        (
            n,
            generate_text(n, 60)
            + (f" zorbl{n % 7} zorbl{n % 4}x" if n % 5 == 0 else ""),
        )
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 200)] * 2 + [
        (None, 1),
        (201, None),
        (999, 1),
        (1, 0),
        (101, 1),
    ]
    model = fit_toxicity_model(
        corpus(spark, training_docs + EDGE_CASE_DOCS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    docs_df = corpus(
        spark, [*EDGE_CASE_DOCS, (50, f"zorblish {generate_text(50, 40)} zorbled")]
    )
    assert to_multiset(model.drop_toxic(docs_df)) == Counter(
        build_corpus_rows(EDGE_CASE_DOCS)
    )
    assert [
        row.score for row in model.score(docs_df).collect() if row.doc_id in (1, 2, 3)
    ] == [0, 0, 0]


def test_classifier_trains_on_weak_supervision_alone(spark):
    training_docs = [
        (
            n,
            generate_text(n, 60)
            + (" you are a stupid idiot, loser" if n % 5 == 0 else ""),
        )
        for n in range(300)
    ]
    model = fit_toxicity_model(
        corpus(spark, training_docs), spark.createDataFrame([], LABEL_SCHEMA)
    )
    toxic_text = "what a pathetic moron, a real clown"
    long_text = generate_text(999, 20_000)
    texts = [
        toxic_text,
        f"{long_text} {toxic_text} {toxic_text}",
        generate_text(999, 60),
        long_text,
    ]
    assert model.predict(pa.array(texts)).round().tolist() == [1, 1, 0, 0]


def test_fit_and_score_handle_empty_input(spark):
    model = fit_toxicity_model(
        corpus(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        model.predict(pa.array(["text"]))[0] < 0.5
        and not model.score(corpus(spark, [])).collect()
    )
