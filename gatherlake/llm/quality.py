"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its features, and it is preferred over another with
probability ``sigmoid(difference of strengths)``. The weights are therefore fitted by logistic
regression on the feature differences of preference pairs. Pairs only determine a ranking, so the
classification threshold is set afterwards, at a quantile of the strengths of all documents.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.llm.draws import seeded_hash
from gatherlake.llm.tasks import add_text_annotations
from gatherlake.llm.training import sample_per_class
from gatherlake.llm.words import Words, map_characters, mix_bits
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.frames import spread
from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import materialize

# Character classes; each ASCII punctuation mark gets its own class, starting at _MARKS.
_LOWER, _UPPER, _DIGIT, _SPACE, _NEWLINE, _OTHER, _MARKS = range(7)
_NUM_CHAR_CLASSES = _MARKS + len(string.punctuation)
NUM_FEATURES = _NUM_CHAR_CLASSES + 8

# Strengths are rounded and clipped, so their exact histogram has at most 200,001 rows.
_DECIMALS, _MAX_STRENGTH = 3, 100.0
_BUCKET_DOCUMENTS = 4


class _Histogram(NamedTuple):
    strength: np.ndarray
    documents: np.ndarray
    labelled: np.ndarray
    bad: np.ndarray


def text_features(words: Words) -> np.ndarray:
    """Compute character class, all-caps and repetition ratios, plus length features, per text.

    Ratios are square-rooted so that a small amount of noise still registers in a long text. All
    features are language-agnostic.
    """
    num_texts = len(words.counts)
    char_counts = np.diff(words.text_starts)
    word_counts = np.maximum(words.counts, 1)
    classes = map_characters(words.points, _classify_character, np.uint8)
    text_ids = np.repeat(np.arange(num_texts), char_counts)
    run_indices = np.flatnonzero(
        (classes[1:] == classes[:-1]) & (classes[1:] != _LOWER)
    )
    # Each word's hash, with its text index packed into the high bits.
    word_keys = (words.owners.astype(np.uint64) << 40) | (words.hashes() >> 24)
    same_text = words.owners[1:] == words.owners[:-1]
    bigram_keys = (word_keys[1:] ^ (mix_bits(word_keys[:-1] << 24) >> 24))[same_text]
    same_word = word_keys[1:] == word_keys[:-1]

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices.astype(np.intp), minlength=num_texts)

    def count_duplicates(keys: np.ndarray) -> np.ndarray:
        keys = np.sort(keys)
        return count_per_text(keys[1:][keys[1:] == keys[:-1]] >> 40)

    class_counts = np.bincount(
        text_ids * _NUM_CHAR_CLASSES + classes, minlength=num_texts * _NUM_CHAR_CLASSES
    ).reshape(num_texts, -1)
    ratios = [
        class_counts / char_counts[:, None],
        count_per_text(text_ids[run_indices[classes[run_indices] == _UPPER]])
        / char_counts,
        count_per_text(text_ids[run_indices[classes[run_indices] >= _OTHER]])
        / char_counts,
        count_per_text(words.owners[1:][same_word]) / word_counts,
        count_per_text(words.owners[2:][same_word[1:] & same_word[:-1]]) / word_counts,
        count_duplicates(word_keys) / word_counts,
        count_duplicates(bigram_keys) / word_counts,
    ]
    return np.column_stack(
        [*map(np.sqrt, ratios), np.log(word_counts), np.log(char_counts / word_counts)]
    )


def build_preference_pairs(
    docs: DataFrame, labels: DataFrame, per_class: int = 5000, num_rounds: int = 2
) -> DataFrame:
    """Build ``winner`` and ``loser`` text pairs from a ``label`` of 1 or 0 per ``doc_id``.

    At most ``per_class`` documents are sampled per label. In each of ``num_rounds`` rounds they are
    hashed into small buckets, where each is paired with the first document of the opposite label.
    The pair count is therefore linear, not quadratic, in the number of labelled documents. Rows
    are deduplicated by id.
    """
    sample = sample_per_class(docs.select("doc_id", "text"), labels, per_class)
    sample = materialize(
        keep_first_per_key(sample, ["doc_id"], [F.col("text")]), "quality-sample"
    )
    minority_count = min(
        sample.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    hashes = F.array(*(seeded_hash(i + 1, "doc_id") for i in range(num_rounds)))
    bucketed = sample.select(
        "label", "text", F.posexplode(hashes).alias("deal", "draw")
    ).withColumn(
        "bucket", F.pmod("draw", F.lit(max(minority_count // _BUCKET_DOCUMENTS, 1)))
    )
    counterparts = keep_first_per_key(
        bucketed, ["deal", "bucket", "label"], [F.col("draw")]
    ).selectExpr("deal", "bucket", "1 - label AS label", "text AS rival")
    return skew_safe_join(
        bucketed, counterparts, ["deal", "bucket", "label"]
    ).selectExpr(
        "IF(label = 1, text, rival) AS winner", "IF(label = 1, rival, text) AS loser"
    )


def fit_ranking(pairs: DataFrame, reg_param: float = 1e-5) -> np.ndarray:
    """Fit feature weights that maximize the likelihood of each ``winner`` outranking its ``loser``.

    Pairs in which either text is null or has no words are ignored. If no pairs remain, all weights
    are 0.
    """

    def extract_features(texts: list[str]) -> list[list]:
        words = Words(texts)
        return [
            [
                row if count else None
                for row, count in zip(text_features(words), words.counts)
            ]
        ]

    featurized = spread(pairs.select("winner", "loser"))
    for side in ("winner", "loser"):
        featurized = add_text_annotations(
            featurized, side, extract_features, f"of_{side} array<double>"
        )
        featurized = materialize(
            featurized.drop(side).dropna(subset=f"of_{side}"), "preferences"
        )
    if featurized.isEmpty():
        return np.zeros(NUM_FEATURES)
    # Logistic regression needs both classes, so each pair is also emitted in reverse order.
    symmetric_pairs = featurized.selectExpr("*", "explode(array(0D, 1D)) AS label")
    difference = F.expr(
        "zip_with(of_winner, of_loser, (a, b) -> (2 * label - 1) * (a - b))"
    )
    training_df = symmetric_pairs.select(
        "label", array_to_vector(difference).alias("features")
    )
    regression = LogisticRegression(fitIntercept=False, regParam=reg_param, maxIter=40)
    return regression.fit(training_df).coefficients.toArray()


def score_quality(
    docs: DataFrame, weights: np.ndarray, reject: float | DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``strength`` and ``score`` for every row; scores of 0.5 or more pass.

    The score is the probability of outranking the document at the ``reject`` quantile of all
    strengths. If ``reject`` is a DataFrame of labels, the quantile is calibrated so that the number
    of labelled documents below it equals the number with ``label`` 0.

    Scores depend only on the text, which is never truncated, so identical texts tie. Ties at the
    threshold pass. Texts that are null or have no words get a null strength and a score of 0, and
    do not affect the quantile. Duplicate rows and null ids are kept, other columns are ignored,
    and empty input produces empty output.
    """

    def compute_strengths(texts: list[str]) -> list[pa.Array]:
        words = Words(texts)
        strengths = np.clip(
            text_features(words) @ weights, -_MAX_STRENGTH, _MAX_STRENGTH
        )
        return [pa.array(strengths.round(_DECIMALS), mask=words.counts == 0)]

    if not isinstance(reject, DataFrame) and not 0 <= reject <= 1:
        raise ValueError("The share to reject must lie between 0 and 1")
    scored = add_text_annotations(
        docs.select("doc_id", "text"), "text", compute_strengths, "strength double"
    )
    scored = materialize(scored.drop("text"), "strengths")
    probability = 1 / (
        1 + F.exp(_compute_threshold(scored, reject) - F.col("strength"))
    )
    return scored.withColumn("score", F.coalesce(probability, F.lit(0.0)))


def _compute_threshold(scored: DataFrame, reject: float | DataFrame) -> float:
    scored = scored.filter("strength IS NOT NULL")
    if isinstance(reject, DataFrame):
        labels = reject.groupBy("doc_id").agg(F.max("label").alias("label"))
        histogram = _build_histogram(skew_safe_join(scored, labels, ["doc_id"], "left"))
        reject = _calibrate_reject_fraction(histogram)
    else:
        histogram = _build_histogram(scored.withColumn("label", F.lit(None)))
    cumulative_counts = np.cumsum(histogram.documents)
    index = np.searchsorted(
        cumulative_counts, round(reject * histogram.documents.sum()), "right"
    )
    return float(np.append(histogram.strength, _MAX_STRENGTH + 1)[index])


def _build_histogram(scored: DataFrame) -> _Histogram:
    counts = [F.count("*"), F.count("label"), F.count_if(F.col("label") == 0)]
    table = scored.groupBy("strength").agg(*counts).toArrow().sort_by("strength")
    return _Histogram(*(column.to_numpy() for column in table.columns))


def _calibrate_reject_fraction(histogram: _Histogram) -> float:
    num_bad = histogram.bad.sum()
    cumulative_counts = np.cumsum(histogram.labelled)
    if num_bad in (0, histogram.labelled.sum()):
        return 0.0
    threshold = histogram.strength[
        np.searchsorted(cumulative_counts, [num_bad, num_bad + 1])
    ].mean()
    return (
        histogram.documents[histogram.strength < threshold].sum()
        / histogram.documents.sum()
    )


def _classify_character(character: str) -> int:
    if character in string.punctuation:
        return _MARKS + string.punctuation.index(character)
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    return _DIGIT if character.isdigit() else _OTHER
