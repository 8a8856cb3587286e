"""Prefilter a large table by a batch's keys to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.sources.files import estimate_size_bytes

MIN_WORDS, MAX_WORDS = 2**14, 2**21
_KEYS_PER_WORD = 8

# Below this size, shuffling the table is faster than building a Bloom filter.
MIN_BYTES_CONF = "spark.gatherlake.keyFilter.minBytes"
_DEFAULT_MIN_BYTES = 128 * 2**20


class KeyBloomFilter:
    """A blocked Bloom filter over the keys in ``keys_df``.

    There are no false negatives. The false positive rate is under 4%, rising to about 5% at twenty
    million keys, and the same keys pass in every table the filter is applied to. The filter is a
    table of at most ``num_words`` pairs of longs, which is collected and broadcast. By default,
    ``num_words`` is sized from the key count, at several keys per word, up to ``MAX_WORDS``.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], num_words: int | None = None
    ):
        key_hash = f"xxhash64({', '.join(keys)})"
        if num_words is None:
            (key_count,) = keys_df.selectExpr(
                f"approx_count_distinct({key_hash})"
            ).first()
            num_words = min(max(key_count // _KEYS_PER_WORD, MIN_WORDS), MAX_WORDS)
        word_index = f"pmod({key_hash}, {num_words:d})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (40, 46, 52)
        )
        table = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        self._table = F.broadcast(table)
        self._may_match = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set."""
        return df.join(self._table, self._may_match, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the key set."""
        return df.join(self._table, self._may_match, "left_anti")


def should_prefilter(df: DataFrame) -> bool:
    """Return whether the planner's size estimate justifies a filter. Affects performance only."""
    min_bytes = int(df.sparkSession.conf.get(MIN_BYTES_CONF, str(_DEFAULT_MIN_BYTES)))
    return estimate_size_bytes(df) >= min_bytes


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep every row whose key is in ``keys_df``. Any other key keeps all of its rows or none."""
    return KeyBloomFilter(keys_df, keys).passed(df) if should_prefilter(df) else df


def anti_join_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an exact anti join, shuffling only the rows of a large table that may have a match."""
    if not should_prefilter(df):
        return df.join(excluded_df, list(keys), "left_anti")
    bloom_filter = KeyBloomFilter(excluded_df, keys)
    false_positives = bloom_filter.passed(df).join(excluded_df, list(keys), "left_anti")
    return false_positives.unionByName(bloom_filter.stopped(df))
