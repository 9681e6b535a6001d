from collections import Counter

import numpy as np

from tests.llm.corpora import EDGE_CASE_DOCS, corpus, generate_text, read_table_rows
from tests.support import to_multiset
from tieout.llm import jobs
from tieout.llm.language_id import (
    NgramVectorizer,
    fit_language_model,
    hash_ngram_features,
)

ALPHABETS = {"latin": "abcdefghijklmnop", "greek": "αβγδεζηθ"}


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = [generate_text(seed, 20) for seed in range(4)]
    ngrams = [
        {
            f" {text} "[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(text) + 3 - n)
        }
        for text in texts
    ]
    landmarks = [np.flatnonzero(hash_ngram_features(text, 4)) for text in texts[:2]]
    vectorizer = NgramVectorizer(np.unique(np.concatenate(landmarks)), 4)
    expected = [
        [len(left & right) / (len(left) * len(right)) ** 0.5 for right in ngrams[:2]]
        for left in ngrams
    ]
    assert np.allclose(
        vectorizer.times(texts, vectorizer.matrix_of(landmarks)), expected, atol=0.02
    )


def test_accuracy_on_held_out_documents(spark, data):
    labels = dict(read_table_rows(data["medium"], "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, data["medium"]).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and 0.25 < len(is_correct) / len(rows) < 0.4
        and np.mean(is_correct) > 0.98
    )


def test_predicts_language_for_edge_case_docs(spark):
    labelled_docs = [
        (n, generate_text(n, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    model = fit_language_model(
        corpus(
            spark,
            [*labelled_docs * 2, (1, None, "x"), (2, "123", "y"), *EDGE_CASE_DOCS],
        )
    )
    rows = model.predict(
        corpus(spark, [*EDGE_CASE_DOCS, (10, "12 + ½"), (11, "ΑΒΓ δεζ")])
    ).collect()
    assert model.languages == ["greek", "latin"] and all(
        0 <= row.score <= 1 for row in rows
    )
    expected = [
        (doc_id, "und" if doc_id in (1, 2, 3) else "latin")
        for doc_id, _ in EDGE_CASE_DOCS
    ] + [(10, "und"), (11, "greek")]
    assert Counter(row[:2] for row in rows) == Counter(expected)


def test_empty_input(spark):
    model = fit_language_model(corpus(spark, []))
    assert to_multiset(model.predict(corpus(spark, [(1, "text")]))) == {
        (1, "und", 0.0): 1
    }
    assert not model.predict(corpus(spark, [])).collect()
