"""Test forward-backward against brute-force enumeration, and CRF accuracy on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest

from taplake.llm import corpus, language, queries
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for n in range(100, 160)
        for lang in ("en", "de", "ru")
    ]
    return language.train(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    )


def test_posteriors_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5])
    potentials = rng.random((14, 3))
    transitions = rng.random((3, 3))
    _, posteriors = language.forward_backward(potentials, lengths, transitions)
    for start, stop in pairwise([0, 3, 8, 9, 14]):
        positions = np.arange(start, stop)
        weight_sums = np.zeros((14, 3))
        for labels in map(list, product(range(3), repeat=stop - start)):
            weight = (
                potentials[positions, labels].prod()
                * transitions[labels[:-1], labels[1:]].prod()
            )
            weight_sums[positions, labels] += weight
        assert posteriors[positions] == pytest.approx(
            weight_sums[positions] / weight_sums[start].sum()
        )


def test_learned_transitions_favor_same_language(model):
    assert list(model.transitions.argmax(axis=1)) == [0, 1, 2]


def test_labels_code_switched_text_per_word(spark, model):
    segments = [("en", 30), ("de", 12), ("ru", 5), ("de", 9), ("en", 20)]
    texts = [
        " ".join(generate_text(n, num_words, lang) for lang, num_words in segments)
        for n in range(30)
    ]
    expected = [lang for lang, num_words in segments for _ in range(num_words)]
    rows = language.identify_languages(
        documents(spark, enumerate(texts)), model
    ).collect()
    predictions = [
        [span.lang for span in row.spans for _ in range(span.start, span.end)]
        for row in rows
    ]
    assert (np.array(predictions) == expected).mean() > 0.98
    assert all(
        row.lang_pred == "en" and abs(row.score - 50 / 76) < 0.05 for row in rows
    )


def test_prediction_uses_full_text_and_span_offsets_count_all_tokens(spark, model):
    text = f" 12 {generate_text(1, 2000, 'de')} -- {generate_text(1, 3000, 'ru')} 34"
    (row,) = language.identify_languages(
        documents(spark, [(1, text, "en")]), model
    ).collect()
    assert row.lang_pred == "ru"
    assert (row.spans[0].start, tuple(row.spans[-1])) == (1, ("ru", 2002, 5002))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [make_edge_case_rows()[n] for n in (0, 1, 2, *range(5, 14))] + [
        (20, "12 + 🍺", None)
    ]
    predictions = language.identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    expected = [
        (doc_id, lang if len(text or "") > 20 else "und") for doc_id, text, lang in rows
    ]
    assert sort_rows(row[:2] for row in predictions) == sort_rows(expected)
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )


def test_handles_no_training_data_and_empty_input(spark, model):
    unlabelled = documents(spark, [(1, "some words", None), (2, "123", "en")])
    assert language.train(documents(spark, [])) is None
    predictions = language.identify_languages(
        unlabelled, language.train(unlabelled)
    ).collect()
    assert sort_rows(predictions) == [(1, "und", 0.0, []), (2, "und", 0.0, [])]
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_query_accuracy_on_held_out_documents(spark, medium_tables):
    true_labels = dict(
        corpus.documents(spark, medium_tables).select("doc_id", "lang").collect()
    )
    rows = queries.predicted_languages(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
