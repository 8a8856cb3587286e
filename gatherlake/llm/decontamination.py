"""Benchmark decontamination: detect verbatim or paraphrased benchmark items in a corpus.

Latent semantic search generates candidate pairs of corpus and benchmark passages that share rare
words. Each pair is then verified using the word-level longest common subsequence (LCS), which
tolerates insertions and substitutions, and by checking whether the item's answer appears nearby.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.llm.lsa import PASSAGE_WORDS, CorpusModel, LatentIndex, Passages
from gatherlake.llm.sized import materialize_with_size
from gatherlake.llm.tables import identity
from gatherlake.llm.tasks import add_text_annotations
from gatherlake.llm.words import Words
from gatherlake.operators.frames import union_all
from gatherlake.operators.key_filter import anti_join_keys
from gatherlake.scratch import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, cosine: double, overlap: double,"
    " answered: boolean>>"
)
# Number of context words on each side of a candidate passage to search for the item and its answer.
_ITEM_REACH, _ANSWER_REACH = 24, 100
# Number of trailing words of an item to use as its answer when it has none.
_FALLBACK_ANSWER_WORDS = 5


@dataclass(frozen=True)
class LeakSettings:
    """Configuration for leak detection.

    A pair is a candidate if its cosine similarity is at least ``min_cosine``, scaled down for items
    shorter than a passage. A candidate is a leak if its LCS has at least ``min_words`` words and
    covers ``min_overlap`` of the benchmark passage, or ``min_overlap_answered`` when the answer is
    also present. The latent space has ``rank`` dimensions and is fitted on about ``sample_size``
    corpus passages, but all passages are searched. The benchmark is indexed and broadcast in
    batches of about ``batch_bytes``, with one pass over the corpus per batch.
    """

    min_cosine: float = 0.35
    min_overlap: float = 0.7
    min_overlap_answered: float = 0.45
    min_words: int = 8
    rank: int = 256
    sample_size: int = 20_000
    batch_bytes: int = 2**19


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per (document, leaked benchmark item) pair.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's
    last words. Each output row has ``doc_id``, ``item_id`` and the best match's ``start`` and
    ``end`` (code point offsets in the document), ``cosine``, ``overlap`` and ``answered`` flag.
    Ties go to the earliest match. Case and punctuation are ignored.

    Texts are searched without truncation. Null texts and texts with no words never match. An item
    shorter than ``min_words`` only matches a document consisting of exactly those words. Duplicate
    documents are each reported, duplicate items are deduplicated, and null ids are preserved. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    return (
        _detect_leaks(docs, benchmark, settings)
        .select("identity.doc_id", "*")
        .drop("identity")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving the input columns."""
    leaked_keys = _detect_leaks(docs, benchmark, settings).select("identity")
    keyed_docs = docs.select(F.struct("*").alias("row"), identity())
    return anti_join_keys(keyed_docs, leaked_keys, ["identity"]).select("row.*")


def lcs_length(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the longest common subsequence length using a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(match_masks.get, words)):
        row = (row + (row & mask) | row & ~mask) & full_mask
    return len(pattern) - row.bit_count()


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    answer_expr = (
        "make_valid_utf8(string(answer))" if "answer" in benchmark.columns else "NULL"
    )
    items = benchmark.filter(r"text RLIKE '[\\p{L}\\p{N}]'").selectExpr(
        "bigint(item_id) AS item_id",
        "make_valid_utf8(text) AS text",
        f"coalesce({answer_expr}, '') AS answer",
    )
    items = materialize_with_size(
        items.distinct(), "benchmark", F.expr("64 + octet_length(text || answer)")
    )
    texts = docs.select(identity(), "text")
    results = [
        texts.limit(0).select("identity", F.inline(F.lit(None).cast(_LEAKS_SCHEMA)))
    ]
    num_batches = math.ceil(items.size / settings.batch_bytes)
    corpus_model = CorpusModel(docs, settings.sample_size) if num_batches else None
    for batch_idx in range(num_batches):
        batch = items.rows.filter(
            F.pmod(F.xxhash64(*items.rows.columns), F.lit(num_batches)) == batch_idx
        )
        table = (
            batch.toArrow()
            .sort_by([(name, "ascending") for name in batch.columns])
            .to_pydict()
        )
        item_passages = Passages(table["text"])
        if len(item_passages.terms):
            index = corpus_model.index(batch, item_passages.terms, settings.rank)
            finder = _LeakFinder(
                index, item_passages, table["item_id"], table["answer"], settings
            )
            leaks = add_text_annotations(
                texts, "text", finder.describe, f"leaks {_LEAKS_SCHEMA}"
            )
            results.append(
                materialize(leaks.select("identity", F.inline("leaks")), "leaks")
            )
    return union_all(results)


class _LeakFinder:
    """Executor-side matcher that checks documents against one batch of benchmark items."""

    def __init__(
        self,
        index: LatentIndex,
        item_passages: Passages,
        item_ids: list[int | None],
        answers: list[str],
        settings: LeakSettings,
    ):
        self._index, self._settings = index, settings
        self._words = [
            item_passages.hashes[a:b].tolist()
            for a, b in zip(item_passages.starts, item_passages.ends)
        ]
        length_ratios = (item_passages.ends - item_passages.starts) / PASSAGE_WORDS
        self._least = (settings.min_cosine * np.sqrt(length_ratios)).astype(np.float32)
        answer_words = Words(answers)
        answer_hashes = np.split(answer_words.hashes(), answer_words.bounds[1:-1])
        item_hashes = np.split(item_passages.hashes, item_passages.words.bounds[1:-1])
        self._answers = [
            a if len(a) else item[-_FALLBACK_ANSWER_WORDS:]
            for a, item in zip(answer_hashes, item_hashes)
        ]
        self._items = item_passages.owners.tolist()
        self._item_ids = item_ids

    def describe(self, texts: list[str]) -> list[list]:
        """Return each text's best match for every benchmark item it leaks."""
        passages = Passages(texts)
        best_matches = [{} for _ in texts]
        for passage_idx, item_passage_idx, cosine in self._index.search(
            passages.terms, self._least
        ):
            if evidence := self._check(passages, passage_idx, item_passage_idx):
                match, item_idx = (
                    *evidence,
                    min(cosine, 1.0),
                    -passage_idx,
                ), self._items[item_passage_idx]
                matches = best_matches[passages.owners[passage_idx]]
                matches[item_idx] = max(match, matches.get(item_idx, match))

        def to_record(
            item_idx: int,
            overlap: float,
            answered: bool,
            cosine: float,
            negated_idx: int,
        ) -> tuple:
            start, end = passages.words.offsets(
                passages.starts[-negated_idx], passages.ends[-negated_idx] - 1
            )
            return (
                self._item_ids[item_idx],
                int(start),
                int(end),
                cosine,
                overlap,
                answered,
            )

        return [
            [
                [to_record(item_idx, *match) for item_idx, match in matches.items()]
                for matches in best_matches
            ]
        ]

    def _check(
        self, passages: Passages, passage_idx: int, item_passage_idx: int
    ) -> tuple[float, bool] | None:
        """Verify a candidate pair, returning ``(overlap, answered)`` or None if it is not a leak."""
        settings = self._settings
        item_words = self._words[item_passage_idx]
        doc_start, doc_end = passages.words.bounds[passages.owners[passage_idx] :][
            :2
        ].tolist()
        start = int(passages.starts[passage_idx])
        end = int(passages.ends[passage_idx])

        def get_context(margin: int) -> np.ndarray:
            return passages.hashes[
                max(start - margin, doc_start) : min(end + margin, doc_end)
            ]

        lcs_len = lcs_length(item_words, get_context(_ITEM_REACH).tolist())
        if (
            lcs_len < settings.min_words
            and not lcs_len == len(item_words) == doc_end - doc_start
        ):
            return None
        answered = (
            self._answers[self._items[item_passage_idx]].tobytes()
            in get_context(_ANSWER_REACH).tobytes()
        )
        threshold = settings.min_overlap_answered if answered else settings.min_overlap
        return (
            (lcs_len / len(item_words), answered)
            if lcs_len / len(item_words) >= threshold
            else None
        )
