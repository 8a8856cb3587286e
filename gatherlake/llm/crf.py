"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span.

A tag sequence's score is the sum of the hashed feature weights of its inside words, plus transition
weights for entering, leaving or staying in a span. Training is by maximum likelihood: each task runs
forward-backward on its partition, and only the aggregated gradient is sent to the optimiser.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatherlake.llm.tasks import FAN_IN, Batches, sanitize_utf8, tree_sum, text_chunks
from gatherlake.llm.training import Evaluation, minimise
from gatherlake.llm.words import Words

# Features are the full word (None) and its prefixes, which generalize to unseen inflections.
PREFIX_LENGTHS = (None, 3, 4, 5, 6, 7, 8)
NUM_FEATURES = 2**17

# Model vector layout: feature weights, bias, then the enter, leave and stay transition weights.
BIAS = NUM_FEATURES
TRANSITIONS = slice(NUM_FEATURES + 1, NUM_FEATURES + 4)
MODEL_SIZE = TRANSITIONS.stop

_MAX_LOG_ODDS = 100.0
_CONVERGENCE_TOLERANCE = 1e-10


def word_features(words: Words) -> np.ndarray:
    """Return each word's hashed feature indices into the model, one row per feature type."""
    return np.stack(
        [
            (words.hashes(prefix_len) & (NUM_FEATURES - 1)).view(np.int64)
            for prefix_len in PREFIX_LENGTHS
        ]
    )


class ForwardBackward:
    """Forward-backward inference over the concatenated words of a batch of texts.

    With two tags, each message is a scalar: the odds of inside versus outside. ``has_prev`` marks
    the words that belong to the same text as the previous word.
    """

    def __init__(self, model: np.ndarray, features: np.ndarray, has_prev: np.ndarray):
        self._model = model
        self._features = features
        self._follows = has_prev
        scores = model[features].sum(axis=0) + model[BIAS]
        self._scores = np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        odds = np.exp(self._scores)
        enter, leave, stay = np.exp(model[TRANSITIONS])
        self._precedes = np.roll(has_prev, -1)
        backward_messages = _compute_messages(
            odds[::-1], self._precedes[::-1], leave, enter, stay
        )[::-1]
        self._forward = odds * _compute_messages(odds, has_prev, enter, leave, stay)
        self._backward = odds * backward_messages
        posterior_odds = self._forward * backward_messages
        self.marginals = posterior_odds / (1 + posterior_odds)

    def evaluate(self, tags: np.ndarray) -> Evaluation:
        """Return the negative log-likelihood of ``tags``, its gradient and a curvature estimate."""
        enter, leave, stay = np.exp(self._model[TRANSITIONS])
        transition_idx = np.flatnonzero(self._follows)
        forward = self._forward[transition_idx - 1]
        backward = self._backward[transition_idx]
        transition_odds = np.stack(
            [enter * backward, leave * forward, stay * forward * backward]
        )
        expected = transition_odds @ (1 / (1 + transition_odds.sum(axis=0)))
        observed = np.bincount(
            2 * tags[transition_idx - 1] + tags[transition_idx], minlength=4
        )[1:]
        log_partition = np.log1p(
            self._forward * np.where(self._precedes, leave, 1)
        ).sum()
        loss = (
            log_partition
            - self._scores[tags].sum()
            - observed @ self._model[TRANSITIONS]
        )
        errors = self.marginals - tags
        gradient = np.r_[self._by_feature(errors), expected - observed]
        curvature = np.r_[
            self._by_feature(np.abs(errors)), np.full(3, np.abs(errors).sum())
        ]
        # All of a word's features are updated together, so scale the curvature to avoid overshooting.
        return Evaluation(loss, gradient, curvature * len(PREFIX_LENGTHS) / 2)

    def _by_feature(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by feature and append the overall total for the bias."""
        totals = np.bincount(
            self._features.ravel(), np.tile(values, len(PREFIX_LENGTHS)), NUM_FEATURES
        )
        return np.append(totals, values.sum())


def word_marginals(model: np.ndarray, words: Words) -> np.ndarray:
    """Return each word's marginal probability of being inside a span, given its full text."""
    return ForwardBackward(model, word_features(words), _follows(words)).marginals


def fit_crf(
    examples: DataFrame, l2_penalty: float = 0.1, max_steps: int = 15
) -> np.ndarray:
    """Fit a CRF on ``text`` and its ``spans``, given as ``start`` and ``end`` code point offsets.

    A word is tagged inside if it starts in a span. Null texts and spans are treated as empty. If
    there are no spans, the model tags nothing. ``l2_penalty`` is the regularization strength, and
    ``max_steps`` limits the optimiser's iterations.
    """
    chunks = (
        examples.select(sanitize_utf8("text"), "spans")
        .repartition(min(FAN_IN, examples.sparkSession.sparkContext.defaultParallelism))
        .mapInArrow(
            _labelled_chunks,
            "features binary, follows binary, tags binary, inside long",
        )
        .persist()
    )
    initial_model = np.zeros(MODEL_SIZE)

    def objective(model: np.ndarray) -> Evaluation:
        total = tree_sum(
            chunks,
            partial(_compute_loss_and_derivatives, model),
            1 + 2 * MODEL_SIZE,
            np.float32,
        )
        (gradient, curvature), delta = total[1:].reshape(2, -1), model - initial_model
        loss = total[0] + l2_penalty / 2 * (delta @ delta)
        return Evaluation(loss, gradient + l2_penalty * delta, curvature + l2_penalty)

    try:
        num_inside, num_words = chunks.selectExpr(
            "sum(inside)", "sum(length(tags))"
        ).first()
        initial_model[BIAS] = (
            np.log(num_inside / (num_words - num_inside + 1))
            if num_inside
            else -_MAX_LOG_ODDS
        )
        return (
            minimise(objective, initial_model, max_steps, tolerance=0.05)
            if num_inside
            else initial_model
        )
    finally:
        chunks.unpersist()


def _compute_messages(
    odds: np.ndarray, has_prev: np.ndarray, enter: float, leave: float, stay: float
) -> np.ndarray:
    """Compute the message that each word receives from the preceding words.

    The recurrence is evaluated at all positions at once, then re-evaluated wherever the previous
    message changed. Influence decays quickly along the chain, so a few vectorized passes converge
    to the result of a sequential loop.
    """

    def propagate(belief: np.ndarray) -> np.ndarray:
        return (enter + stay * belief) / (1 + leave * belief)

    messages = np.where(has_prev, propagate(np.roll(odds, 1)), 1.0)
    has_next = np.roll(has_prev, -1)
    active_idx = np.flatnonzero(has_prev & has_next)
    while len(active_idx):
        updated = propagate(odds[active_idx] * messages[active_idx])
        next_idx = active_idx + 1
        changed_idx = next_idx[
            np.abs(updated - messages[next_idx]) > _CONVERGENCE_TOLERANCE * updated
        ]
        messages[next_idx] = updated
        active_idx = changed_idx[has_next[changed_idx]]
    return messages


def _follows(words: Words) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) == 0


def _labelled_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = iter(batch["spans"].to_pylist())
        for texts in text_chunks(batch["text"]):
            words = Words(texts)
            span_mask = np.zeros(len(words.points), bool)
            text_masks = np.split(span_mask, words.text_starts[1:-1])
            for text_mask, text_spans in zip(text_masks, islice(spans, len(texts))):
                for span in filter(None, text_spans or ()):
                    text_mask[span["start"] : span["end"]] = True
            tags = span_mask[words.starts]
            arrays = [word_features(words).astype(np.int32), _follows(words), tags]
            row = [*([array.tobytes()] for array in arrays), [int(tags.sum())]]
            yield pa.record_batch(row, names=["features", "follows", "tags", "inside"])


def _compute_loss_and_derivatives(model: np.ndarray, batches: Batches) -> np.ndarray:
    total = np.zeros(1 + 2 * MODEL_SIZE)
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        has_prev, tags = (
            np.frombuffer(chunk[name], bool) for name in ("follows", "tags")
        )
        features = np.frombuffer(chunk["features"], np.int32).reshape(
            len(PREFIX_LENGTHS), len(tags)
        )
        total += np.hstack(
            ForwardBackward(model, features.astype(np.intp), has_prev).evaluate(tags)
        )
    return total
