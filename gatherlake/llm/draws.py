"""Deterministic, hash-based random values, so that task retries produce identical results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a 64-bit hash of ``columns``. Different seeds give uncorrelated hashes."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(seeded_hash(seed, *columns), 12) + 0.5) / float(2**52)
