"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF gives each word a marginal probability of being toxic. A logistic regression pools the top
three into a document score, so the training labels determine whether one borderline word is enough,
and length alone neither raises nor dilutes a score. Scoring is a single pass with no shuffle and
uses a 1 MB model.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherlake.llm.crf import fit_crf, word_marginals
from gatherlake.llm.cues import SPANS_SCHEMA, label_cue_spans, word_spans
from gatherlake.llm.tasks import add_text_annotations, flatten_lists, coalesce_to_cores
from gatherlake.llm.training import Evaluation, sample_per_class, minimise
from gatherlake.llm.words import Words
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.scratch import materialize

_NUM_TOP_MARGINALS = 3
# Prior: a document is toxic if its highest word marginal exceeds 0.5.
_PRIOR_POOLING_WEIGHTS = np.array([8.0, 0.0, 0.0, -4.0])
_POOLING_PENALTY = 0.05


class ToxicityModel(NamedTuple):
    """CRF weights (``tagger``) and top-marginal pooling weights followed by a bias (``vote``)."""

    tagger: np.ndarray
    vote: np.ndarray


def build_span_examples(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 3000,
    chars_per_class: int = 6_000_000,
) -> DataFrame:
    """Build span-labelled examples from ``labels``, where ``label`` 1 marks a toxic ``doc_id``.

    Whole texts are sampled by hash, up to ``per_class`` per label, stopping once a class reaches
    ``chars_per_class`` characters. Null labels, labels without a document and empty texts are
    ignored, and rows are deduplicated by ``doc_id``.
    """
    sample = sample_per_class(
        docs.select("doc_id", "text").filter("text != ''"), labels, per_class
    )
    sample = coalesce_to_cores(keep_first_per_key(sample, ["doc_id"], [F.col("text")]))
    sample = materialize(sample, "toxicity-sample")
    window = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    lengths = sample.select("doc_id", "label", F.length("text").alias("chars"))
    running_totals = lengths.withColumn(
        "before", F.sum("chars").over(window) - F.col("chars")
    )
    within_budget = coalesce_to_cores(
        running_totals.filter(F.col("before") < chars_per_class)
    )
    return label_cue_spans(
        coalesce_to_cores(sample.join(within_budget, "doc_id", "left_semi"))
    )


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Fit a model on ``text`` and its toxic ``spans``. Without spans, nothing counts as toxic."""
    crf_weights = fit_crf(examples)

    def extract_features(texts: list[str]) -> list[list]:
        words = Words(texts)
        return [
            list(_top_marginals(words, word_marginals(crf_weights, words)).round(2))
        ]

    # Rounding bounds the number of distinct feature vectors, regardless of the number of examples.
    annotated = add_text_annotations(
        examples, "text", extract_features, "highest array<double>"
    )
    count_exprs = [F.count("*"), F.count_if(F.size("spans") > 0)]
    grouped = coalesce_to_cores(
        annotated.groupBy("highest").agg(*count_exprs)
    ).toArrow()
    top_probs = flatten_lists(grouped[0])[0].reshape(-1, _NUM_TOP_MARGINALS)
    return ToxicityModel(
        crf_weights,
        _fit_pooling_weights(top_probs, grouped[1].to_numpy(), grouped[2].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's toxicity ``score`` from 0 to 1 and its toxic ``spans``.

    A span covers consecutive words with a toxicity probability of at least 0.5. Its ``start`` and
    ``end`` are zero-based code point offsets.

    Texts are never truncated, and scores depend only on the text, so identical texts score the
    same. All rows are preserved, and empty input gives empty output. A null or wordless text scores
    0 and has no spans. Existing ``score`` and ``spans`` columns are replaced.
    """

    def score_texts(texts: list[str]) -> tuple:
        words = Words(texts)
        marginals = word_marginals(model.tagger, words)
        scores = _sigmoid(
            _top_marginals(words, marginals) @ model.vote[:-1] + model.vote[-1]
        )
        return scores * (words.counts > 0), word_spans(words, marginals >= 0.5)

    return add_text_annotations(
        docs, "text", score_texts, f"score double, spans {SPANS_SCHEMA}"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the input columns unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _top_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return each text's top marginals in descending order; negligible or missing values are 0."""
    indices = np.flatnonzero(marginals > 1e-3)
    indices = indices[np.lexsort((-marginals[indices], words.owners[indices]))]
    text_indices = words.owners[indices]
    ranks = np.arange(len(indices)) - np.searchsorted(text_indices, text_indices)
    top_probs = np.zeros((len(words.counts), _NUM_TOP_MARGINALS))
    in_top_k = ranks < _NUM_TOP_MARGINALS
    top_probs[text_indices[in_top_k], ranks[in_top_k]] = marginals[indices[in_top_k]]
    return top_probs


def _fit_pooling_weights(
    top_probs: np.ndarray, doc_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    features = np.column_stack([top_probs, np.ones(len(top_probs))])

    def objective(weights: np.ndarray) -> Evaluation:
        logits = features @ weights
        deviation = weights - _PRIOR_POOLING_WEIGHTS
        probs = _sigmoid(logits)
        return Evaluation(
            doc_counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + _POOLING_PENALTY / 2 * (deviation @ deviation),
            (doc_counts * probs - toxic_counts) @ features
            + _POOLING_PENALTY * deviation,
            (doc_counts * probs * (1 - probs)) @ features**2 + _POOLING_PENALTY,
        )

    return minimise(objective, _PRIOR_POOLING_WEIGHTS, steps=100, tolerance=1e-6)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
