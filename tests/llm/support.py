"""Test helpers, including synthetic text with Zipf-distributed words built from syllables."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñe schö".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(WORDS) + 3)))

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row identity label score spans strength fingerprint count leader leaks draw copies start least"
    " source_key copy_no shuffle_key shard slot run position place at part rank weight a.b"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with ``num_words`` words."""
    return " ".join(rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs or cross joins."""
    plan = get_physical_plan(df)
    for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop"):
        assert node not in plan
