"""Joins for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.operators.frames import spread


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join (inner, left, semi or anti) in which Spark can always split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to a table that
    was just deduplicated or aggregated on the key does not qualify, so a hot key goes to a single
    task. ``greatest(k, k)`` equals ``k`` but is a new expression to the planner, so the join gets
    its own shuffles. Spark still broadcasts either side if it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1000
) -> DataFrame:
    """Run a salted inner join on a key that may be skewed on both sides.

    Such a key has a small input but a large output, which AQE does not detect as skew. Its matches
    are split into tiles of about ``tile_rows`` rows per side, and each tile is joined separately.
    """

    def count_tiles(df: DataFrame, tile_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.ceil(F.count("*") / tile_rows).alias(f"{tile_col}s")
        )

    tile_cols = ["_left_tile", "_right_tile"]
    tile_counts = count_tiles(left, tile_cols[0]).join(
        count_tiles(right, tile_cols[1]), key
    )

    def assign_tiles(df: DataFrame, tile_col: str, other_tile_col: str) -> DataFrame:
        replicated = skew_safe_join(df, tile_counts, [key]).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{tile_col}s")).alias(tile_col),
            F.explode(F.expr(f"sequence(0, {other_tile_col}s - 1)")).alias(
                other_tile_col
            ),
        )
        return spread(replicated, key, *tile_cols)

    return (
        assign_tiles(left, *tile_cols)
        .join(assign_tiles(right, *reversed(tile_cols)), [key, *tile_cols])
        .drop(*tile_cols)
    )
