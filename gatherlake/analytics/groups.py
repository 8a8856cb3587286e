"""Reports on group growth, change history, event cadence and organizers.

Every window runs over one row per group and month, day or load, so window partition size is bounded
by the time range regardless of group size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatherlake.entities import (
    get_current_events,
    get_current_groups,
    get_membership_intervals,
    memberships,
)
from gatherlake.functions.ordering import asc_nulls_last
from gatherlake.functions.times import month_index, month_start
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sets import compute_set_sizes
from gatherlake.sources.raw import RawTables

TRACKED_COLUMNS = ("category_name", "city", "group_name", "organizer_name")


def group_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute new members, cumulative members and growth rate per group and month."""
    monthly_signups = (
        get_membership_intervals(RawTables(spark, raw_dir))
        .groupBy("group_id", month_start("started").alias("join_month"))
        .agg(F.count("*").alias("new_members"))
    )
    window = Window.partitionBy("group_id").orderBy("join_month")
    new_members = F.col("new_members")
    total_members = F.sum("new_members").over(window)
    is_consecutive = F.lag("join_month").over(window) == F.add_months("join_month", -1)
    return monthly_signups.select(
        "*",
        total_members.alias("total_members"),
        F.when(is_consecutive, F.lag(new_members).over(window))
        .otherwise(0)
        .alias("new_previous_month"),
        F.try_divide(new_members, total_members - new_members).alias("growth"),
    )


def group_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of tracked attributes that the group dimension overwrites."""
    groups = RawTables(spark, raw_dir)["groups"].filter("group_id IS NOT NULL")
    snapshots = keep_first_per_key(
        groups, ["group_id", "loaded_at"], asc_nulls_last(*TRACKED_COLUMNS)
    )
    window = Window.partitionBy("group_id").orderBy("loaded_at")
    state = F.struct(*TRACKED_COLUMNS)
    flagged_snapshots = snapshots.withColumn(
        "same", state.eqNullSafe(F.lag(state).over(window))
    )
    valid_to = F.lead("loaded_at").over(window)
    return flagged_snapshots.filter("NOT same").select(
        "group_id",
        F.row_number().over(window).alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def group_event_cadence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the gaps between past event days and the longest monthly streak for each group."""
    event_days = (
        get_current_events(
            RawTables(spark, raw_dir), "group_id", "event_status", "event_time"
        )
        .filter(
            "group_id IS NOT NULL AND event_time IS NOT NULL AND lower(event_status) = 'past'"
        )
        .groupBy("group_id", F.to_date("event_time").alias("day"))
        .agg(F.count("*").alias("events"))
    )
    window = Window.partitionBy("group_id").orderBy("day")
    month = month_index("day")
    is_streak_start = F.isnull("day_before") | (month - month_index("day_before") > 1)
    gaps = event_days.withColumn("day_before", F.lag("day").over(window)).withColumns(
        {
            "gap": F.datediff("day", "day_before"),
            "streak": month - F.max(F.when(is_streak_start, month)).over(window) + 1,
        }
    )
    return gaps.groupBy("group_id").agg(
        F.sum("events").alias("event_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.max("streak").alias("longest_streak_months"),
    )


def organizer_audiences(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count groups, memberships and distinct members for each current organizer."""
    raw = RawTables(spark, raw_dir)
    organizer_col = "organizer_member_id"
    groups = get_current_groups(raw, organizer_col).filter(F.isnotnull(organizer_col))
    audiences = (
        skew_safe_join(memberships(raw), groups, ["group_id"])
        .groupBy(organizer_col)
        .agg(
            F.count("*").alias("memberships"),
            F.count_distinct("member_id").alias("people"),
        )
    )
    return (
        compute_set_sizes(groups, organizer_col, "group_count")
        .join(audiences, organizer_col, "left")
        .fillna(0)
    )
