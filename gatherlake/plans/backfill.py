"""Backfill the marts by replaying refreshes over the raw history.

Insert-only columns keep their initial value, so a mart's contents depend on when it was refreshed.
A backfill reproduces this: each run reads the raw tables as of its run time, and the last run reads
all data. By default, output goes to a new directory in the shared scratch space.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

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
from gatherlake.periods import AS_OF, QUARTER_START
from gatherlake.plans.monitor import freshness
from gatherlake.plans.refresh import (
    SAMPLE_PERCENTS,
    MergeReport,
    refresh,
    reports_to_df,
)
from gatherlake.scratch import new_scratch_path
from gatherlake.sources.raw import RawTables

RunTimes = Sequence[datetime]

QUARTERLY = (QUARTER_START, AS_OF)
QUARTER_HOURLY = tuple(AS_OF + timedelta(minutes=minutes) for minutes in (0, 15, 30))


def read_raw_as_of(
    spark: SparkSession, raw_dir: str, run_at: datetime, runs: RunTimes
) -> RawTables:
    """Return the raw tables as of ``run_at``, with no cutoff for the last of ``runs``."""
    return RawTables(
        spark, raw_dir, loaded_through=None if run_at == runs[-1] else run_at
    )


def backfill(
    spark: SparkSession,
    raw_dir: str,
    marts_dir: str,
    runs: RunTimes,
    *,
    marts: Sequence[Mart] = ALL_MARTS,
    export_dir: str | None = None,
) -> list[MergeReport]:
    """Refresh ``marts`` once per timestamp in ``runs``, which must be in ascending order."""
    reports = []
    for run_at in runs:
        raw = read_raw_as_of(spark, raw_dir, run_at, runs)
        reports += refresh(raw, marts_dir, run_at, marts=marts, export_dir=export_dir)
    return reports


def _replay_refreshes(
    spark: SparkSession, raw_dir: str, mart: Mart, runs: RunTimes
) -> DataFrame:
    marts_dir = new_scratch_path(spark, "marts")
    backfill(spark, raw_dir, marts_dir, runs, marts=[mart])
    return mart.table(spark, marts_dir).read()


def refresh_dim_groups(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Backfill the group dimension, updating only name, size and rating on matched rows."""
    return _replay_refreshes(spark, raw_dir, GROUPS, runs)


def refresh_dim_members(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Backfill the member dimension, updating only name, city and status on matched rows."""
    return _replay_refreshes(spark, raw_dir, MEMBERS, runs)


def refresh_events_analytics(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Backfill the event mart, updating every column on matched rows."""
    return _replay_refreshes(spark, raw_dir, EVENTS, runs)


def refresh_fact_membership_engagement(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Backfill the membership fact table, updating every column except city on matched rows."""
    return _replay_refreshes(spark, raw_dir, MEMBERSHIPS, runs)


def refresh_dim_topics_bridge(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Backfill the bridge table: insert new pairs and update only the timestamp on matched rows."""
    return _replay_refreshes(spark, raw_dir, BRIDGE, runs)


def refresh_agg_venue_geomarketing(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Backfill the venue aggregate, overwriting totals and preserving names and locations."""
    return _replay_refreshes(spark, raw_dir, VENUES, runs)


def refresh_all(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Refresh and export all marts, and return merge metrics per run and mart."""
    work_dir = new_scratch_path(spark, "backfill")
    reports = backfill(
        spark, raw_dir, f"{work_dir}/marts", runs, export_dir=f"{work_dir}/exports"
    )
    return reports_to_df(spark, reports).drop("staged", "rejected")


def freshness_report(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Return the run timestamps remaining in each mart after ``runs``, newest first."""
    marts_dir = new_scratch_path(spark, "marts")
    backfill(spark, raw_dir, marts_dir, runs)
    return freshness(spark, marts_dir)


def refresh_sampled(
    spark: SparkSession,
    raw_dir: str,
    *,
    runs: RunTimes = QUARTER_HOURLY,
    percents: Mapping[str, float] = SAMPLE_PERCENTS,
) -> DataFrame:
    """Report mart growth when each run merges a new random sample of all raw rows."""
    work_dir = new_scratch_path(spark, "sampled")
    raw = RawTables(spark, raw_dir)
    reports = []
    for run_at in runs:
        reports += refresh(
            raw,
            f"{work_dir}/marts",
            run_at,
            export_dir=f"{work_dir}/exports",
            percents=percents,
        )
    return reports_to_df(spark, reports).selectExpr(
        "run_at",
        "mart",
        "staged",
        "inserted + matched AS merged",
        "inserted",
        "row_count",
    )
