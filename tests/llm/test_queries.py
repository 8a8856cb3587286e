"""Tests that run each operator on realistic sample tables with production settings."""

import zlib
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest

from gatherlake.llm import queries
from gatherlake.llm.simhash import simhash
from gatherlake.llm.tokenizer import Tokenizer, read_ranks
from tests.support import assert_matches_sql


def read_column_by_key(data_dir, table_name, column_name):
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def assert_accurate(rows, labels, folds, held_out):
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % folds == held_out
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in class_rows) >= 0.8


def check(spark, query_name, data_dir):
    result_df = getattr(queries, query_name)(spark, data_dir)
    texts = read_column_by_key(data_dir, "documents", "text")
    if query_name == "nearest_vectors":
        assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, data_dir)
    else:
        CHECKS[query_name](result_df.collect(), texts, data_dir)


def check_toxicity(rows, texts, data_dir):
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_accurate(
        rows, read_column_by_key(data_dir, "labels", "toxic"), folds=5, held_out=0
    )


def check_quality(rows, texts, data_dir):
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_accurate(
        rows, read_column_by_key(data_dir, "labels", "quality"), folds=3, held_out=1
    )


def check_duplicates(rows, texts, data_dir):
    assert {row.doc_id: row.fingerprint for row in rows} == {
        doc_id: f"{simhash(text):016x}" for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )


def check_leaks(rows, texts, data_dir):
    items = read_column_by_key(data_dir, "benchmark", "text")
    expected = {
        doc_id: [i for i in sorted(items) if items[i] in text]
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.item_ids for row in rows} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == bool(row.item_ids) for row in rows)


def check_sequences(rows, texts, data_dir):
    encode = Tokenizer(read_ranks()).encoding.encode_ordinary
    assert sum(row.n_tokens for row in rows) == sum(
        len(encode(t)) + 1 for t in texts.values()
    )


def check_articles(rows, texts, data_dir):
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_key(data_dir, "pages", "url")
    )
    assert all(0 < row.n_chars == len(row.text) and "©" not in row.text for row in rows)


def check_mix(rows, texts, data_dir):
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert len(rows) == pytest.approx(len(texts), rel=0.15)


def check_shards(rows, texts, data_dir):
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert all(row.grown_shard in (row.shard, 16) for row in rows)


CHECKS = {
    "toxicity_scores": check_toxicity,
    "quality_scores": check_quality,
    "near_duplicates": check_duplicates,
    "benchmark_leaks": check_leaks,
    "packed_sequences": check_sequences,
    "page_articles": check_articles,
    "mixed_documents": check_mix,
    "document_shards": check_shards,
}


@pytest.mark.parametrize("tables", ["sample_dir"])
@pytest.mark.parametrize("name", [*CHECKS, "nearest_vectors"])
def test_query(checks, name, tables):
    checks[name, tables].result()
