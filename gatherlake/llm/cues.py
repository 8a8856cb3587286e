"""Weak supervision: derive word-level labels from document-level labels.

A cue is a word or prefix that occurs almost exclusively in positive (label 1) documents, at a
statistically significant rate. Words that match a cue in a positive document are labelled inside.
All other words, including every word in negative (label 0) documents, are labelled outside.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.llm.crf import PREFIX_LENGTHS
from gatherlake.llm.tasks import (
    Batches,
    add_text_annotations,
    sanitize_utf8,
    coalesce_to_cores,
    text_chunks,
)
from gatherlake.llm.words import Words, mix_bits
from gatherlake.operators.dedup import top_n_per_key
from gatherlake.operators.frames import spread
from gatherlake.scratch import materialize

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Minimum ratio of a cue's frequency in positive documents to its frequency in negative ones.
_MIN_RATIO = 20
_MIN_DOCUMENTS = 3
# Family-wise error rate: the probability of selecting any cue by chance.
_FALSE_CUE_RATE = 0.05
_DOMINANT_SHARE = 0.8
_SIGNATURES = 3
_CANDIDATE = ["cue", "shorter"]
_COUNTS = ["hits", "misses", "texts"]


def label_cue_spans(examples: DataFrame) -> DataFrame:
    """Return ``text`` and cue ``spans`` for examples with ``text`` and ``label`` columns.

    A second pass over the documents left unmatched by the first finds cues for small subgroups,
    such as a rare language. Cues are collected to the driver, so the input size must be bounded.
    """
    examples = materialize(
        coalesce_to_cores(spread(_downsample_near_duplicates(examples))), "examples"
    )
    cues = np.empty(0, np.int64)
    for _ in range(2):
        cues = np.union1d(cues, _find_cues(examples, cues))

    def find_spans(texts: list[str]) -> list[pa.Array]:
        words = Words(texts)
        return [word_spans(words, _matches_cues(words, cues))]

    annotated = add_text_annotations(
        examples, "text", find_spans, f"spans {SPANS_SCHEMA}"
    )
    # Materialize, since a task running both this UDF and the next would need a Python worker for each.
    return materialize(
        annotated.selectExpr("text", "IF(label = 1, spans, NULL) AS spans"), "spans"
    )


def word_spans(words: Words, is_inside: np.ndarray) -> pa.ListArray:
    """Return the ``start`` and ``end`` offsets of each run of ``is_inside`` words, per text."""
    inside_idx = np.flatnonzero(is_inside)
    # Offset by the text index so that runs never cross a text boundary.
    positions = inside_idx + words.owners[inside_idx]
    first = inside_idx[np.diff(positions, prepend=-2) > 1]
    last = inside_idx[np.diff(positions, append=len(words.points) + 1) > 1]
    spans = pa.StructArray.from_arrays(words.offsets(first, last), ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(first, words.bounds).astype(np.int32), spans
    )


def _downsample_near_duplicates(examples: DataFrame) -> DataFrame:
    """Cap near-duplicates using MinHash, so that their incidental words cannot qualify as cues."""

    def compute_minhashes(texts: list[str]) -> list[np.ndarray]:
        words = Words(texts)
        hashes = words.hashes()
        trigrams = mix_bits(mix_bits(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        same_text = words.owners[:-2] == words.owners[2:]
        minhashes = np.full((_SIGNATURES, len(texts)), np.iinfo(np.uint64).max)
        for seed, row in enumerate(minhashes):
            np.minimum.at(
                row, words.owners[2:][same_text], mix_bits(trigrams[same_text] + seed)
            )
        return [
            pa.array(row.view(np.int64), mask=words.counts < 3) for row in minhashes
        ]

    signature_cols = [f"signature_{i}" for i in range(_SIGNATURES)]
    repartitioned = coalesce_to_cores(spread(examples))
    hashed = add_text_annotations(
        repartitioned,
        "text",
        compute_minhashes,
        ", ".join(f"{c} long" for c in signature_cols),
    )
    for column in signature_cols:
        hashed = hashed.withColumn(column, F.coalesce(column, F.xxhash64("text")))
        order = [F.xxhash64("text")]
        hashed = top_n_per_key(
            hashed, ["label", column], order, _MIN_DOCUMENTS - 1, "place"
        )
        hashed = coalesce_to_cores(hashed)
    return hashed.select(sanitize_utf8("text"), "label")


def _find_cues(examples: DataFrame, known_cues: np.ndarray) -> np.ndarray:
    """Find cues that distinguish positives not matched by ``known_cues`` from the negatives."""

    def annotate(texts: list[str]) -> list[np.ndarray]:
        words = Words(texts)
        match_counts = np.bincount(
            words.owners[_matches_cues(words, known_cues)], minlength=len(texts)
        )
        return [
            match_counts > 0,
            np.bincount(words.owners[_first_occurrences(words)], minlength=len(texts)),
        ]

    annotated = add_text_annotations(
        examples, "text", annotate, "explained boolean, uses long"
    )
    remaining = materialize(
        annotated.filter("label = 0 OR NOT explained"), "unexplained"
    )
    word_totals = dict(
        coalesce_to_cores(remaining.groupBy("label").sum("uses")).collect()
    )
    if not (word_totals.get(0) and word_totals.get(1)):
        return np.empty(0, np.int64)
    base_rate = word_totals[1] / (word_totals[0] + word_totals[1])
    partial_counts = remaining.mapInArrow(
        _count_occurrences, ", ".join(f"{c} long" for c in _CANDIDATE + _COUNTS)
    )
    counts = partial_counts.groupBy(*_CANDIDATE).agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    # By the Chernoff bound, a split this skewed has probability at most exp(-log_likelihood_ratio).
    log_likelihood_ratio = F.expr(
        f"hits * ln(hits / ((hits + misses) * {base_rate}D))"
        f" + coalesce(misses * ln(misses / ((hits + misses) * {1 - base_rate}D)), 0)"
    )
    cues = counts.filter(
        (F.col("texts") >= _MIN_DOCUMENTS)
        & (F.col("hits") > F.col("misses"))
        & (
            F.col("hits") / word_totals[1]
            >= _MIN_RATIO * F.col("misses") / word_totals[0]
        )
        & (log_likelihood_ratio >= math.log(word_totals[1] / _FALSE_CUE_RATE))
    )
    cue_rows = coalesce_to_cores(cues).collect()
    # Drop a prefix ("los") if a longer one ("lose") accounts for nearly all of its hits, since it
    # would also match unrelated words.
    extension_hits = {
        row.shorter: row.hits for row in sorted(cue_rows, key=lambda row: row.hits)
    }
    selected = [
        row.cue
        for row in cue_rows
        if extension_hits.get(row.cue, 0) < _DOMINANT_SHARE * row.hits
    ]
    return np.array(selected, np.int64)


def _count_occurrences(batches: Batches) -> Batches:
    """Count each candidate's positive and negative occurrences and its distinct positive texts."""
    for batch in batches:
        labels = batch["label"].to_numpy() == 1
        for texts in text_chunks(batch["text"]):
            words = Words(texts)
            is_positive = labels[: len(texts)]
            labels = labels[len(texts) :]
            distinct_idx = _first_occurrences(words)
            for prefix_len in PREFIX_LENGTHS:
                eligible_idx = distinct_idx[
                    (words.ends - words.starts)[distinct_idx] >= (prefix_len or 0)
                ]
                cues, first_idx, inverse = np.unique(
                    words.hashes(prefix_len)[eligible_idx], True, True
                )
                shorter_hashes = (
                    words.hashes(prefix_len - 1)[eligible_idx[first_idx]]
                    if prefix_len
                    else 0 * cues
                )
                text_idx = words.owners[eligible_idx]
                is_hit = is_positive[text_idx]
                distinct_hits = np.unique(
                    inverse[is_hit] * len(texts) + text_idx[is_hit]
                ) // len(texts)
                cue_indices = (inverse[is_hit], inverse[~is_hit], distinct_hits)
                counts = [
                    np.bincount(indices, minlength=len(cues)) for indices in cue_indices
                ]
                columns = [cues.view(np.int64), shorter_hashes.view(np.int64), *counts]
                yield pa.record_batch(columns, names=_CANDIDATE + _COUNTS)


def _first_occurrences(words: Words) -> np.ndarray:
    """Return the index of each word's first occurrence per text, since repeats add no evidence."""
    return np.unique(
        words.hashes() + words.owners.astype(np.uint64), return_index=True
    )[1]


def _matches_cues(words: Words, cues: np.ndarray) -> np.ndarray:
    return np.any(
        [np.isin(words.hashes(p).view(np.int64), cues) for p in PREFIX_LENGTHS], axis=0
    )
