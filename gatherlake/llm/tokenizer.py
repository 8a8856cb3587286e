"""A lossless byte-level BPE tokenizer loaded from a merge rank file."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from gatherlake.llm.tasks import concat_ranges

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern that the published byte-level vocabularies were trained with.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# That pattern starts a new match at every space, unless whitespace or the end of the text follows.
_LOOSE_SPACE = r" ([\s\v\x85\p{Z}]|$)"


def read_ranks(path: str | None = None) -> bytes:
    """Read a local rank file, defaulting to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)).read_bytes()


class Tokenizer:
    """A BPE tokenizer that reserves ``end_id``, the first ID after the ranks, for end-of-text."""

    def __init__(self, ranks: bytes):
        lines = map(bytes.split, ranks.splitlines())
        vocab = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_id = max(vocab.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 2**16 else "<u4")
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=vocab,
            special_tokens={},
        )
        self._token_bytes = np.zeros(self.end_id, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Encode each text as token IDs followed by ``end_id``. Nulls are treated as empty.

        Most words repeat, so each distinct word is encoded once. A text's first word has no leading
        space and is encoded separately. Texts matching ``_LOOSE_SPACE`` are encoded whole instead.
        """
        texts = texts.fill_null("")
        needs_fallback = pc.match_substring_regex(texts, _LOOSE_SPACE)
        words = pc.split_pattern(pc.if_else(needs_fallback, "", texts), " ")
        heads = pc.if_else(needs_fallback, texts, pc.list_element(words, 0)).to_pylist()
        tail_words = pc.list_slice(words, 1)
        ids, offsets = self._encode_words(tail_words.flatten().dictionary_encode())
        tails = np.split(ids, offsets[tail_words.offsets.to_numpy()[1:-1]])
        eos = np.array([self.end_id], self.dtype)
        return [
            np.concatenate([self._ids(head), tail, eos])
            for head, tail in zip(heads, tails)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs from :meth:`encode` back into the original text."""
        return self.encoding.decode(ids[ids != self.end_id].tolist(), errors="strict")

    def _encode_words(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word with a leading space; return the flattened IDs and per-word offsets."""
        unique_words = words.dictionary
        indices = words.indices.to_numpy()
        ids = self._ids(" ".join(["", *unique_words.to_numpy(zero_copy_only=False)]))
        byte_offsets = np.cumsum(
            np.r_[0, pc.binary_length(unique_words).to_numpy() + 1]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, "right"
        )
        counts = np.diff(token_offsets)[indices]
        return ids[concat_ranges(token_offsets[indices], counts)], np.cumsum(
            np.r_[0, counts]
        )

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(
            self.dtype
        )
