"""Run full mart builds in isolation from production and return the stored results.

Each function needs only the raw directory and writes to a new directory in the shared scratch
space. Use them to rebuild a mart for comparison, or to test a change on real data.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatherlake.marts import (
    ALL_MARTS,
    BRIDGE,
    EVENTS,
    GROUPS,
    MEMBERS,
    MEMBERSHIPS,
    VENUES,
    Mart,
)
from gatherlake.marts.base import with_run_timestamp
from gatherlake.operators.conform import CAST_ERROR_COLUMN
from gatherlake.periods import AS_OF
from gatherlake.plans.concurrency import run_jobs
from gatherlake.plans.export import summarize_exports, read_exported_mart
from gatherlake.plans.refresh import refresh
from gatherlake.scratch import new_scratch_path
from gatherlake.sources.exports import export_csv
from gatherlake.sources.raw import RawTables

log = logging.getLogger(__name__)


def build_mart(
    spark: SparkSession, raw_dir: str, mart: Mart, run_at: datetime
) -> DataFrame:
    """Build ``mart`` from all raw rows and return it."""
    marts_dir = new_scratch_path(spark, "marts")
    refresh(RawTables(spark, raw_dir), marts_dir, run_at, marts=[mart])
    return mart.table(spark, marts_dir).read()


def build_exports(
    spark: SparkSession,
    raw_dir: str,
    marts: Sequence[Mart],
    run_at: datetime,
    export_dir: str | None = None,
) -> str:
    """Stage ``marts`` from all raw rows directly to CSV and return the export directory."""
    raw = RawTables(spark, raw_dir)
    output_dir = export_dir or new_scratch_path(spark, "exports")

    def export_mart(mart: Mart) -> None:
        observation = Observation()
        staged_df = mart.stage(raw, run_at).observe(
            observation, F.count(CAST_ERROR_COLUMN).alias("misfits")
        )
        export_csv(with_run_timestamp(staged_df, run_at), f"{output_dir}/{mart.name}")
        if cast_error_count := observation.get["misfits"]:
            log.warning(
                "%s: %d rows do not fit and were left out", mart.name, cast_error_count
            )

    run_jobs(spark, export_mart, marts)
    return output_dir


def dim_groups(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Build the group dimension, with one current row per group."""
    return build_mart(spark, raw_dir, GROUPS, run_at)


def dim_members(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Build the member dimension: each member's cleaned profile from their latest membership."""
    return build_mart(spark, raw_dir, MEMBERS, run_at)


def events_analytics(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Build the event mart: group, venue, potential revenue, engagement and occupancy per event."""
    return build_mart(spark, raw_dir, EVENTS, run_at)


def fact_membership_engagement(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Build the membership fact table: tenure and activity per member and group."""
    return build_mart(spark, raw_dir, MEMBERSHIPS, run_at)


def dim_topics_bridge(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Build the group-topic bridge table, with current group and topic names."""
    return build_mart(spark, raw_dir, BRIDGE, run_at)


def agg_venue_geomarketing(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Build the venue aggregate for maps: event count, mean rating and RSVPs per venue."""
    return build_mart(spark, raw_dir, VENUES, run_at)


def export_marts(
    spark: SparkSession,
    raw_dir: str,
    *,
    export_dir: str | None = None,
    run_at: datetime = AS_OF,
) -> DataFrame:
    """Export all six marts as CSV and return the row, file and byte counts of the output."""
    return summarize_exports(
        spark, build_exports(spark, raw_dir, ALL_MARTS, run_at, export_dir)
    )


def export_topics_bridge(
    spark: SparkSession,
    raw_dir: str,
    *,
    export_dir: str | None = None,
    run_at: datetime = AS_OF,
) -> DataFrame:
    """Export the bridge table as CSV and return the rows read back from the exported files."""
    return read_exported_mart(
        spark, build_exports(spark, raw_dir, [BRIDGE], run_at, export_dir), BRIDGE
    )
