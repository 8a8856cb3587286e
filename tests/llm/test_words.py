"""Tests for word arrays and task helpers against pure-Python references."""

import hypothesis
import numpy as np
import pyarrow as pa
import regex
from hypothesis import strategies as st

from gatherlake.llm.tasks import CHUNK_BYTES, tree_sum, text_chunks
from gatherlake.llm.words import Words


@hypothesis.given(st.lists(st.text("aAbé É1_,\n\0𝒳中", max_size=12), max_size=5))
@hypothesis.settings(deadline=None, database=None)
def test_word_offsets_match_regex_and_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        (text_index, *match.span(), match[0].lower())
        for text_index, text in enumerate(texts)
        for match in regex.finditer(r"中|(?:(?!中)[\p{L}\p{M}\p{N}])+", text)
    ]
    words = Words(texts)
    indices = np.arange(len(words))

    assert list(zip(words.owners, *words.offsets(indices, indices))) == [
        row[:3] for row in expected
    ]
    for prefix_length in (None, 3):
        tokens = [row[3][:prefix_length] for row in expected]
        hashes = words.hashes(prefix_length).tolist()
        assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_chunking_keeps_texts_intact_and_in_order():
    texts = ["a" * (CHUNK_BYTES // 3), None, "b" * (3 * CHUNK_BYTES), "", "c"] * 3
    chunks = list(text_chunks(pa.array(texts)))
    assert len(chunks) > 3 and sum(chunks, []) == [text or "" for text in texts]


def test_tree_sum_aggregates_arrays_across_partitions(spark):
    def count_remainders(batches):
        return sum(
            (np.bincount(b["id"].to_numpy() % 3, minlength=3) for b in batches),
            np.zeros(3),
        )

    assert tree_sum(spark.range(0, 10, 1, 20), count_remainders, 3).tolist() == [
        4,
        3,
        3,
    ]


def test_tree_sum_collects_only_final_aggregate_to_driver(spark, monkeypatch):
    def sum_ids(batches):
        return np.array([sum(batch["id"].to_numpy().sum() for batch in batches)])

    input_df = spark.range(0, 12, 1, 6)
    collected_rows = []
    original_collect = type(input_df).collect

    def spy_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(input_df), "collect", spy_collect)
    assert tree_sum(input_df, sum_ids, 1).tolist() == [66]
    assert len(collected_rows) == 1
