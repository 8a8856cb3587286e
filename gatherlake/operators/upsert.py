"""Upsert a batch into a table by key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gatherlake.functions.times import timestamp
from gatherlake.operators.dedup import deduplicate_with_count
from gatherlake.operators.frames import drop_nulls

PROCESSED_AT_COL = "processed_at"


def build_upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    processed_at: datetime,
) -> DataFrame:
    """Build the row to store for each source row, including its ``processed_at`` timestamp.

    A matched row takes ``update_columns`` from the source, including nulls, and keeps the target's
    other values. Both sides must have unique keys. Only the target's keys and insert-only columns
    are read, and source columns missing from the target pass through.
    """
    missing_columns = set(update_columns) - set(target.columns)
    if missing_columns:
        raise ValueError(f"The target has no columns {sorted(missing_columns)}")
    insert_only = [
        c for c in target.columns if c not in {*keys, *update_columns, PROCESSED_AT_COL}
    ]
    existing = target.selectExpr(
        *keys, *(f"{c} AS _stored_{c}" for c in insert_only), "true AS _stored"
    )
    projections = [
        f"IF(_stored, _stored_{c}, {c}) AS {c}" if c in insert_only else c
        for c in source.columns
    ]
    return (
        source.join(existing, list(keys), "left")
        .selectExpr(*projections)
        .withColumn(PROCESSED_AT_COL, timestamp(processed_at))
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    processed_at: datetime,
) -> DataFrame:
    """Return the full table with new keys inserted, matched rows updated and the rest unchanged.

    Source rows with a null key are dropped because they could never be matched again. A duplicate
    source key fails the job, since it is ambiguous which row to apply.
    """
    deduplicated = deduplicate_with_count(drop_nulls(source, *keys), keys, "_copies")
    message_sql = f"concat('Duplicate source key ', to_json(struct({', '.join(keys)})))"
    validated = deduplicated.filter(
        f"assert_true(_copies = 1, {message_sql}) IS NULL"
    ).drop("_copies")
    merged = build_upsert_rows(
        target, validated, keys, update_columns, processed_at
    ).select(*target.columns)
    return merged.unionByName(target.join(validated, list(keys), "left_anti"))
