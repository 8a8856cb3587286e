"""Tests for the CRF against exhaustive enumeration and for the classifier on held-out documents."""

import random
import re
from itertools import product

import numpy as np
import pytest

from gatherlake.llm.crf import (
    BIAS,
    MODEL_SIZE,
    TRANSITIONS,
    ForwardBackward,
    word_features,
    word_marginals,
)
from gatherlake.llm.cues import SPANS_SCHEMA
from gatherlake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    build_span_examples,
)
from gatherlake.llm.words import Words
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import create_df, settings, collect_tuples

# Synthetic insults: two fixed words and a stem that takes any suffix.
INSULT_PATTERN = re.compile(r"\b(?:zork|blarg|grumx\w+)\b", re.IGNORECASE)


def generate_toxic_text(rng, num_words, suffixes="abcdefgh"):
    words = generate_text(rng, num_words).split()
    for _ in range(3):
        insult = rng.choice(["zork", "Blarg", f"grumx{rng.choice(suffixes)}"])
        words.insert(rng.randrange(len(words)), f"{insult} ba")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 60) if n % 4 else generate_toxic_text(rng, 60)
        for n in range(240)
    ]
    # Add near-duplicates of one toxic text; its benign words must not be learned as toxic.
    texts += [f"{texts[0]} {generate_text(rng, 1)}" for _ in range(40)]
    labels = [(n, int(n % 4 == 0 or n >= 240)) for n in range(280)]
    labels += [(None, 1), (1, None), (4, 1), (999, 1), (300, 1)]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (4, texts[4]), (300, None)])
    )
    return fit_toxicity(
        build_span_examples(docs_df, create_df(spark, "doc_id long, label int", labels))
    )


@pytest.fixture
def random_model():
    return np.random.default_rng(1).normal(0, 0.7, MODEL_SIZE)


def compute_tagging_probabilities(model, text):
    """Return all possible tag sequences for a text and their probabilities."""
    emission_scores = model[word_features(Words([text]))].sum(axis=0) + model[BIAS]
    tag_sequences = np.array(list(product((0, 1), repeat=len(emission_scores))), int)
    transition_scores = np.r_[0, model[TRANSITIONS]][
        2 * tag_sequences[:, :-1] + tag_sequences[:, 1:]
    ]
    weights = np.exp(tag_sequences @ emission_scores + transition_scores.sum(axis=1))
    return tag_sequences, weights / weights.sum()


@pytest.mark.parametrize("stickiness", [0, 8])
def test_marginals_match_exhaustive_enumeration(random_model, stickiness):
    random_model[TRANSITIONS] -= [stickiness, stickiness, 0]
    texts = [
        "one two three four five six seven eight nine ten",
        "",
        "alone",
        "two, two",
    ]
    distributions = (
        compute_tagging_probabilities(random_model, text) for text in texts
    )
    expected = [
        probabilities @ tag_sequences for tag_sequences, probabilities in distributions
    ]
    assert word_marginals(random_model, Words(texts)) == pytest.approx(
        np.concatenate(expected)
    )


def test_loss_and_gradient_match_negative_log_likelihood(random_model):
    text = "one two two three four"
    tags = np.array([0, 1, 1, 0, 1], bool)
    features = word_features(Words([text]))

    def compute_loss(model):
        tag_sequences, probabilities = compute_tagging_probabilities(model, text)
        return -np.log(probabilities[(tag_sequences == tags).all(axis=1)][0])

    actual = ForwardBackward(random_model, features, np.arange(5) > 0).evaluate(tags)

    assert actual.loss == pytest.approx(compute_loss(random_model))
    for index in [*features[0], *range(BIAS, MODEL_SIZE)]:
        step = 1e-6 * (np.arange(MODEL_SIZE) == index)
        numerical_gradient = (
            compute_loss(random_model + step) - compute_loss(random_model - step)
        ) / 2e-6
        assert actual.gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_tags_correct_spans_in_held_out_documents_with_unseen_suffixes(spark, model):
    rng = random.Random(2)
    texts = [
        (
            generate_text(rng, 200)
            if n % 2
            else f"𝒳 {generate_toxic_text(rng, 200, 'xyz')}"
        )
        for n in range(100)
    ]

    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 2 == 0)
        assert [tuple(span) for span in row.spans] == [
            m.span() for m in INSULT_PATTERN.finditer(row.text)
        ]


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    long_text = generate_text(random.Random(3), 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, "ba de"),
        (5, "ba de"),
        (None, "de"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*clean_rows, (6, f"{long_text} zork ba zork ba blarg")])
    )

    scores = dict(collect_tuples(score_toxicity(docs_df, model), "doc_id", "score"))
    filtered_df = drop_toxic(docs_df, model)

    assert scores[1] == scores[2] == scores[3] == 0 and scores[4] < 0.5 < scores[6] <= 1
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "doc_id", "text", "score") == [
        (*row, "score") for row in clean_rows
    ]
    assert collect_tuples(drop_toxic(docs_df.limit(0), model)) == []


def test_learns_phrases_from_manually_annotated_spans(spark):
    # "rotten egg" is a placeholder for a toxic phrase; "egg" on its own is benign.
    rows = [
        ("you rotten egg you", [{"start": 4, "end": 14}]),
        ("an egg for you", []),
        (None, None),
    ]
    trained_model = fit_toxicity(
        create_df(spark, f"text string, spans {SPANS_SCHEMA}", rows * 20)
    )
    scored_df = score_toxicity(
        documents(spark, [(1, "an egg, you ROTTEN egg")]), trained_model
    )
    assert [tuple(span) for span in scored_df.first().spans] == [(12, 22)]


def test_drops_no_rows_without_training_labels(spark):
    docs_df = documents(spark, [(1, "zork")])
    untrained_model = fit_toxicity(
        build_span_examples(docs_df, create_df(spark, "doc_id long, label int", []))
    )
    assert collect_tuples(drop_toxic(docs_df, untrained_model)) == [(1, "zork")]


def test_example_file_count_is_bounded_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    docs_df = spark.range(400).selectExpr("id AS doc_id", "concat('word', id) AS text")
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS label")
    max_files = max(8, spark.sparkContext.defaultParallelism)
    shuffle_conf = {"spark.sql.shuffle.partitions": str(4 * max_files)}
    with settings(spark, shuffle_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr("gatherlake.scratch._shared_root", lambda spark: str(tmp_path))
        assert build_span_examples(docs_df, labels_df).count() == 400
    assert (
        max(
            len(list(table_dir.glob("*.parquet"))) for table_dir in tmp_path.glob("*/*")
        )
        <= max_files
    )
