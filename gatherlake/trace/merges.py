"""Simulate upserting into a mart only the rows loaded after a given run.

Unlike a refresh, the batch excludes earlier row versions. Nothing is written to storage.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.marts import BRIDGE, EVENTS, GROUPS, MEMBERS, MEMBERSHIPS, Mart
from gatherlake.operators.conform import CAST_ERROR_COLUMN
from gatherlake.operators.upsert import PROCESSED_AT_COL, upsert
from gatherlake.periods import AS_OF, QUARTER_START
from gatherlake.quality.marts import compare_marts
from gatherlake.sources.raw import RawTables


def _build_merge_inputs(
    spark: SparkSession, raw_dir: str, mart: Mart, last_run: datetime
) -> tuple[DataFrame, DataFrame]:
    target_df = mart.rebuilt(
        RawTables(spark, raw_dir, loaded_through=last_run), last_run
    )
    raw = RawTables(spark, raw_dir)
    incremental_raw = RawTables(spark, raw_dir, loaded_after=last_run)
    batch_df = mart.stage(raw, AS_OF, incremental_raw[mart.source])
    return target_df, batch_df.filter(F.isnull(CAST_ERROR_COLUMN)).drop(
        CAST_ERROR_COLUMN
    )


def simulate_merge(
    mart: Mart, spark: SparkSession, raw_dir: str, last_run: datetime = QUARTER_START
) -> DataFrame:
    """Rebuild the mart as of ``last_run`` and upsert the rows loaded since."""
    return upsert(
        *_build_merge_inputs(spark, raw_dir, mart, last_run),
        mart.keys,
        mart.updated,
        AS_OF
    )


def membership_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Classify each membership's merge outcome as ``matched``, ``new`` or ``untouched``."""
    comparison_df = compare_marts(
        MEMBERSHIPS, *_build_merge_inputs(spark, raw_dir, MEMBERSHIPS, QUARTER_START)
    )
    outcome = F.when(F.isnull("stored"), "new").when(F.isnull("staged"), "untouched")
    return comparison_df.select(
        *MEMBERSHIPS.keys, outcome.otherwise("matched").alias("outcome")
    )


def merged_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the groups after a merge that updates a subset of columns."""
    return simulate_merge(GROUPS, spark, raw_dir)


def merged_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the events after a merge that updates every column."""
    return simulate_merge(EVENTS, spark, raw_dir)


def merged_memberships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the memberships after a merge on a two-column composite key."""
    return simulate_merge(MEMBERSHIPS, spark, raw_dir)


def merged_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the bridge table after a merge that updates only the processing timestamp."""
    return simulate_merge(BRIDGE, spark, raw_dir)


def member_stamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each member's post-merge processing timestamp; even an unchanged match updates it."""
    return simulate_merge(MEMBERS, spark, raw_dir).select(
        *MEMBERS.keys, PROCESSED_AT_COL
    )
