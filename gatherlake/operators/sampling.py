"""Reproducible Bernoulli sampling by key.

``DataFrame.sample`` depends on row position, so its result changes with the partitioning and even
on task retries. Hashing the key with the seed is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 10**9


def is_sampled(keys: Sequence[str], percent: float, seed: int | str) -> Column:
    """Return a predicate that selects ``percent``% of keys, independently per key and seed."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be between 0 and 100, got {percent}")
    # The hash skips nulls, so without the markers (1, null) and (null, 1) would collide.
    null_markers = [F.isnull(key) for key in keys]
    bucket = F.pmod(
        F.xxhash64(F.lit(str(seed)), *keys, *null_markers), F.lit(_HASH_BUCKETS)
    )
    return bucket < round(percent / 100 * _HASH_BUCKETS)


def sample_by_key(
    df: DataFrame, keys: Sequence[str], percent: float, seed: int | str
) -> DataFrame:
    """Return all rows for the sampled keys."""
    return df.filter(is_sampled(keys, percent, seed))
