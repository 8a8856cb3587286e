"""Test sequence packing against a naive best fit, and a lossless round trip through Parquet."""

import random
from collections import defaultdict
from itertools import pairwise

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from gatherlake.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    read_matrices,
    write_packed,
)
from gatherlake.llm.tokenizer import Tokenizer, read_ranks
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(read_ranks())


@hypothesis.given(st.integers(1, 33), st.lists(st.integers(0, 99), max_size=40))
@hypothesis.settings(deadline=None, database=None)
def test_segment_tree_packing_matches_naive_best_fit(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    free_space = []
    for length in sorted(lengths, reverse=True):
        if (
            best_fit := min(
                (space for space in free_space if space >= length), default=capacity
            )
        ) < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)

    bins = best_fit_decreasing(lengths, capacity)

    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert sorted(
        capacity - sum(lengths[i] for i in items) for items in bins
    ) == sorted(free_space)


@hypothesis.given(
    st.lists(st.text(" \n\r\v\x85\xa0\u2028\x1c'sla1é中.!😀", max_size=20), max_size=5)
)
@hypothesis.example(["it's a test\n it's", " a test", "", "a"])
@hypothesis.settings(deadline=None, database=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]
    assert [
        token_ids.tolist()
        for token_ids in tokenizer.encode(pa.array(texts, pa.string()))
    ] == expected


def test_documents_round_trip_through_packed_files(spark, tokenizer, tmp_path):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randrange(60))) for n in range(400)]
    rows += [
        (400, generate_text(rng, 50_000)),
        (401, None),
        (None, "<|endoftext|> 😀\0"),
        rows[7],
        rows[7],
    ]
    docs_df = add_conflicting_columns(documents(spark, rows)).coalesce(2)
    sequences_df = pack_documents(docs_df, length=128, matrix_tokens=10_000)

    write_packed(sequences_df, str(tmp_path / "packed"))

    table = pq.read_table(tmp_path / "packed")
    chunks_by_doc = defaultdict(dict)
    for row, token_ids, positions in zip(
        table.to_pylist(), *read_matrices(table), strict=True
    ):
        assert len(token_ids) == 128 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert (token_ids[row["n_tokens"] :] == tokenizer.end_id).all()
        chunk_metadata = (
            row[name] for name in ("doc_ids", "doc_numbers", "doc_offsets")
        )
        for (start, end), doc_id, doc_number, offset in zip(
            pairwise(row["cu_seqlens"]), *chunk_metadata
        ):
            assert (
                positions[start:end].tolist() == list(range(end - start))
                and offset % 128 == 0
            )
            chunks_by_doc[doc_id, row["part"], doc_number][offset] = token_ids[
                start:end
            ]
    decoded_rows = [
        (
            doc_id,
            tokenizer.decode(
                np.concatenate([chunks[offset] for offset in sorted(chunks)])
            ),
        )
        for (doc_id, *_), chunks in chunks_by_doc.items()
    ]
    assert_same_rows(decoded_rows, [(doc_id, text or "") for doc_id, text in rows])
    assert table.group_by(["part", "matrix", "row"]).aggregate([]).num_rows == len(
        table
    )
    assert table["n_tokens"].to_numpy().mean() > 0.97 * 128
    assert "Exchange" not in get_physical_plan(sequences_df)


def test_empty_input_returns_no_sequences(spark):
    assert collect_tuples(pack_documents(documents(spark, []))) == []
