"""Vectorized word tokenization and hashing with NumPy, avoiding a Python object per word."""

import unicodedata
from collections.abc import Callable

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# Kana and Chinese characters are written without spaces, so each is treated as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class Words:
    """The words in a chunk of texts: case-insensitive sequences of letters, marks and digits.

    ``points`` holds the concatenated code points, with a space after each text, and ``text_starts``
    holds each text's offset. ``starts`` and ``ends`` are word offsets into ``points``, and
    ``owners`` maps each word to its text index. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: list[str]):
        self.points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        normalized = map_characters(self.points, _fold_case, np.uint64)
        is_word_char = normalized != 0
        is_joinable = is_word_char & (
            (self.points < _CJK_CODE_POINTS.start)
            | (self.points >= _CJK_CODE_POINTS.stop)
        )
        self.starts = np.flatnonzero(
            is_word_char & ~(is_joinable & np.roll(is_joinable, 1))
        )
        self.ends = (
            np.flatnonzero(is_word_char & ~(is_joinable & np.roll(is_joinable, -1))) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        # Precompute polynomial prefix hashes so any substring hash can be derived by subtraction.
        self._sums = np.zeros(len(normalized) + 1, np.uint64)
        np.cumsum(normalized * _powers(_HASH_BASE, len(normalized)), out=self._sums[1:])
        self._before = self._sums[self.starts]
        self._unshift = _powers(_HASH_BASE_INVERSE, len(normalized))[self.starts]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its prefix, salted with ``prefix_len``."""
        ends = (
            self.ends
            if prefix_len is None
            else np.minimum(self.ends, self.starts + prefix_len)
        )
        return mix_bits(
            (self._sums[ends] - self._before) * self._unshift
            + ((prefix_len or 0) << 32)
        )

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of word spans, relative to their texts."""
        text_offsets = self.text_starts[self.owners[first]]
        return self.starts[first] - text_offsets, self.ends[last] - text_offsets


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over code points with a lookup table, calling it once per distinct character."""
    code_points = code_points.astype(np.intp)
    lookup = np.zeros(code_points.max(initial=0) + 1, dtype)
    lookup[code_points] = 1
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        func(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an xorshift-multiply hash finalizer to 64-bit values."""
    values = (values ^ (values >> 32)) * _HASH_BASE
    return values ^ (values >> 29)


def _fold_case(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
