"""Sort expressions with explicit null ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def desc_nulls_last(*columns: str) -> list[Column]:
    """Sort descending with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]


def asc_nulls_last(*columns: str) -> list[Column]:
    """Sort ascending with nulls last. Strings sort by code point, and false sorts before true."""
    return [F.asc_nulls_last(column) for column in columns]


def latest_membership_order() -> list[Column]:
    """Sort by ``joined``, then ``loaded_at``, descending. A null ``joined`` counts as the latest."""
    return [F.desc_nulls_first("joined"), *desc_nulls_last("loaded_at")]
