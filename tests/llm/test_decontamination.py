"""Test the SVD and similarity search against exact results, and leak detection on synthetic text."""

import random

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from gatherlake.llm.decontamination import (
    LeakSettings,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from gatherlake.llm.lsa import (
    NUM_TERMS,
    CorpusModel,
    Passages,
    TermSpace,
    randomised_svd,
)
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import create_df, collect_tuples

ITEMS_SCHEMA = "item_id long, text string, answer string"


def perturb_text(rng, text, interval):
    """Replace every ``interval``-th word with a random one."""
    return " ".join(
        w if (n + 1) % interval else generate_text(rng, 1)
        for n, w in enumerate(text.split())
    )


def hidden(rng, text):
    return f"{generate_text(rng, rng.randrange(150))} {text} {generate_text(rng, rng.randrange(150))}"


def build_full_vectors(space, terms):
    column_indices, values = space.dense(terms)
    vectors = np.zeros((len(terms), len(space.vocabulary)))
    vectors[:, column_indices] = values
    return vectors


@hypothesis.given(*[st.lists(st.integers(0, 4), max_size=70)] * 2)
@hypothesis.settings(deadline=None, database=None)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        table[i + 1, j + 1] = max(
            table[i, j] + (a[i] == b[j]), table[i, j + 1], table[i + 1, j]
        )
    assert lcs_length(a, b) == table[-1, -1]


def test_randomised_svd_recovers_leading_subspace(spark):
    rng = random.Random(1)
    topics = [generate_text(rng, 30) for _ in range(6)]
    terms = Passages([perturb_text(rng, topics[n % 6], 7) for n in range(300)]).terms
    space = TermSpace((np.arange(NUM_TERMS) > 0).astype(np.float32), terms)
    matrix_df = create_df(
        spark, "terms array<int>, weight double", [(t, 4.0) for t in terms.tolist()]
    )

    values, vectors = randomised_svd(matrix_df, space, rank=6)

    _, exact_values, exact_vectors = np.linalg.svd(
        2 * build_full_vectors(space, terms), False
    )
    assert values == pytest.approx(exact_values[:6], rel=0.01)
    assert np.linalg.norm(exact_vectors[:6] @ vectors, axis=0) == pytest.approx(
        1, abs=0.01
    )


def test_search_has_high_recall_against_exact_cosine_similarity(spark):
    rng = random.Random(2)
    items = [generate_text(rng, rng.randrange(15, 60)) for _ in range(500)]
    texts = [hidden(rng, perturb_text(rng, item, 4)) for item in items[:150]]
    corpus = CorpusModel(documents(spark, enumerate(texts)), sample_size=500)
    item_terms = Passages(items).terms
    doc_terms = Passages(texts).terms
    thresholds = np.full(len(item_terms), LeakSettings.min_cosine)

    index = corpus.index(
        documents(spark, enumerate(items)), item_terms, LeakSettings.rank
    )
    candidate_pairs = {pair[:2] for pair in index.search(doc_terms, thresholds)}

    space = TermSpace(corpus.idf, item_terms)
    similarities = (
        build_full_vectors(space, doc_terms) @ build_full_vectors(space, item_terms).T
    )
    exact_pairs = set(zip(*np.nonzero(similarities >= thresholds)))
    assert len(item_terms) > 3 * LeakSettings.rank
    assert len(candidate_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
    assert len(candidate_pairs) < 0.01 * len(doc_terms) * len(item_terms)


def test_finds_exact_and_near_duplicates_across_batches(spark):
    rng = random.Random(3)
    items = [(n, generate_text(rng, rng.randrange(15, 90)), None) for n in range(60)]
    transforms = [
        str,
        str.upper,
        lambda t: t.replace(" ", ",\n"),
        lambda t: perturb_text(rng, t, 5),
    ]
    texts = [hidden(rng, transforms[n % 4](text)) for n, text, _ in items]
    # Uncontaminated texts, some of which contain an item's words in reverse order.
    texts += [generate_text(rng, 300) for _ in range(100)]
    texts += [hidden(rng, " ".join(text.split()[::-1])) for _, text, _ in items[:20]]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items).drop("answer")

    leaks = find_leaks(
        docs_df, benchmark_df, LeakSettings(batch_bytes=12_000)
    ).collect()

    assert sorted(leak[:2] for leak in leaks) == [(n, n) for n in range(60)]
    for leak in leaks:
        assert (leak.overlap == 1) == (leak.doc_id % 4 != 3)
        passage = (
            texts[leak.doc_id][leak.start : leak.end].lower().replace(",", "").split()
        )
        assert len(set(passage) & set(items[leak.item_id][1].split())) >= 4


def test_low_overlap_paraphrase_is_leak_only_if_answer_is_present(spark):
    rng = random.Random(4)
    words = [f"q{n}" for n in range(30)]
    paraphrase = " ".join(word if n % 5 < 3 else "ba" for n, word in enumerate(words))
    texts = [
        f"{paraphrase} {generate_text(rng, 40)} Forty-two!",
        f"{paraphrase} forty",
        "forty two",
    ]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(7, " ".join(words), "forty two")])
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert collect_tuples(leaks_df, "doc_id", "item_id", "overlap", "answered") == [
        (0, 7, 0.6, True)
    ]


def test_drops_only_contaminated_rows_in_edge_cases(spark):
    rng = random.Random(5)
    item = generate_text(rng, 20)
    long_text = generate_text(rng, 100_000)
    items = [(1, item, None)] * 2 + [
        (None, "yes or no", ""),
        (2, None, "x"),
        (3, "?", ""),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "say yes or no"),
        *[(5, "ba")] * 2,
        (None, "de"),
    ]
    padded_item = f"{'stutter ' * 50}{item}{' stutter' * 50}"
    contaminated_rows = [
        (6, f"{long_text} {item}"),
        (5, item),
        (None, padded_item),
        (7, "Yes or no?"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows * 2)
    )

    clean_df = drop_contaminated(
        docs_df, add_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    )

    assert clean_df.columns == docs_df.columns
    assert collect_tuples(clean_df, "doc_id", "text", "leaks") == [
        (*row, "leaks") for row in clean_rows
    ]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    docs_df = documents(spark, [(1, "ba de")])
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, "ba de", None)])
    assert collect_tuples(drop_contaminated(docs_df, benchmark_df.limit(0))) == [
        (1, "ba de")
    ]
    assert collect_tuples(find_leaks(docs_df.limit(0), benchmark_df)) == []
