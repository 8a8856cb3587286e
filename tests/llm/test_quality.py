"""Tests for quality ranking on held-out documents and for exact quantile thresholds."""

import random

import numpy as np
import pytest

from gatherlake.llm.quality import (
    NUM_FEATURES,
    fit_ranking,
    build_preference_pairs,
    score_quality,
    text_features,
)
from gatherlake.llm.words import Words
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import create_df, collect_tuples

LABELS_SCHEMA = "doc_id long, label int"

# Transformations that deliberately corrupt a text to create low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:5] for _ in range(9)),
]


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randrange(20, 200)) for _ in range(count)]
    return [
        (n, text, 1) if n % 4 else (n, rng.choice(TEXT_CORRUPTIONS)(text.split()), 0)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = generate_labelled_texts(1, 200)
    docs_df = documents(
        spark, [row[:2] for row in rows] * 2 + [(200, None), (None, "x")]
    )
    labels = [(n, label) for n, _, label in rows] + [
        (200, 1),
        (None, 0),
        (1, None),
        (404, 0),
    ]
    return build_preference_pairs(
        add_conflicting_columns(docs_df), create_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def weights(pairs):
    return fit_ranking(pairs)


def test_preference_pairs_favour_high_quality_and_have_bounded_count(pairs):
    label_by_text = {
        text: label for _, text, label in generate_labelled_texts(1, 200)
    } | {None: 1}
    actual = collect_tuples(pairs)
    assert 300 < len(actual) <= 2 * 201
    assert {
        (label_by_text[winner], label_by_text[loser]) for winner, loser in actual
    } == {(1, 0)}


def test_classifies_held_out_documents_correctly(spark, weights):
    rows = generate_labelled_texts(2, 300)
    sample_labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, label) for n, _, label in rows[:60]]
    )
    scored_df = score_quality(
        documents(spark, [row[:2] for row in rows]), weights, sample_labels_df
    )
    assert [int(score >= 0.5) for *_, score in collect_tuples(scored_df)] == [
        label for *_, label in rows
    ]


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_threshold_is_exact_quantile_and_inclusive(spark, weights, share):
    docs_df = documents(spark, [row[:2] for row in generate_labelled_texts(3, 25)] * 4)
    scored = collect_tuples(score_quality(docs_df, weights, share), "strength", "score")
    threshold = [*(strength for strength, _ in scored), np.inf][round(100 * share)]
    assert [score >= 0.5 for _, score in scored] == [
        strength >= threshold for strength, _ in scored
    ]


def test_edge_case_rows_have_defined_scores(spark, weights):
    long_text = generate_text(random.Random(4), 200_000)
    docs_df = add_conflicting_columns(
        documents(
            spark, [(1, None), (2, ""), (3, "?"), (4, long_text), (None, long_text)]
        )
    )
    scored_df = score_quality(docs_df, weights, 0)
    assert collect_tuples(scored_df, "doc_id", "score") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0.5),
        (None, 0.5),
    ]
    assert (
        collect_tuples(
            score_quality(
                docs_df.limit(0), weights, create_df(spark, LABELS_SCHEMA, [])
            )
        )
        == []
    )


def test_features_are_independent_of_other_texts_in_chunk():
    texts = ["ba ba", "ba BA!! ba", "", "de ba de ba"]
    per_text_features = np.vstack([text_features(Words([text])) for text in texts])
    assert text_features(Words(texts)) == pytest.approx(per_text_features)


def test_all_texts_score_equally_without_training_pairs(spark):
    docs_df = documents(spark, [(1, "ba"), (2, "de | fi")])
    labels_df = create_df(spark, LABELS_SCHEMA, [(1, 1)])
    untrained_weights = fit_ranking(build_preference_pairs(docs_df, labels_df))
    assert untrained_weights.tolist() == [0] * NUM_FEATURES
    assert collect_tuples(
        score_quality(docs_df, untrained_weights, labels_df), "score"
    ) == [(0.5,), (0.5,)]
