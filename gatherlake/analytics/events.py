"""Event revenue, attendance and timing reports, based on the current version of each event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import get_current_events, get_current_groups
from gatherlake.functions.numbers import coalesce_false, if_positive
from gatherlake.functions.times import DAY, HOUR, WEEK, epoch_seconds, month_start
from gatherlake.operators.frames import drop_nulls, add_label_rows
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.quantiles import build_cumulative_histogram, quantile
from gatherlake.operators.running import as_of_join
from gatherlake.sources.raw import RawTables

# Weeks start on Monday, but the Unix epoch (1970-01-01) was a Thursday.
_WEEK_START_OFFSET_SECONDS = 3 * DAY


def revenue_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sum potential revenue from paid events by currency, category and month, with subtotals."""
    raw = RawTables(spark, raw_dir)
    paid_events = get_current_events(
        raw,
        "fee_amount",
        "fee_currency",
        "group_id",
        "maybe_rsvp_count",
        "event_time",
        "yes_rsvp_count",
    ).filter("fee_amount > 0")
    events = skew_safe_join(
        paid_events, get_current_groups(raw, "category_name"), ["group_id"]
    )
    rollup_cols = ["fee_currency", "category_name", "event_month"]
    revenue_exprs = {
        f"{rsvp_type}_revenue": f"coalesce(sum(fee_amount * {rsvp_type}_rsvp_count), 0)"
        for rsvp_type in ("maybe", "yes")
    }
    totals = (
        events.withColumn("event_month", month_start("event_time"))
        .groupingSets([rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols)
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'month', 1, 'category', 'currency') AS grain"
            ),
            F.count("*").alias("event_count"),
            *(
                F.expr(expr).cast("decimal(38,2)").alias(name)
                for name, expr in revenue_exprs.items()
            ),
        )
    )
    return totals.select("grain", *rollup_cols, "event_count", *revenue_exprs)


def occupancy_by_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute exact occupancy percentiles for free and paid events by category."""
    raw = RawTables(spark, raw_dir)
    events = get_current_events(
        raw, "fee_amount", "group_id", "rsvp_limit", "yes_rsvp_count"
    )
    capped_events = events.filter("rsvp_limit > 0 AND yes_rsvp_count IS NOT NULL")
    histogram = (
        skew_safe_join(
            capped_events, get_current_groups(raw, "category_id"), ["group_id"]
        )
        .groupBy(
            "category_id",
            coalesce_false(F.col("fee_amount") > 0).alias("is_premium_event"),
            F.expr("yes_rsvp_count / rsvp_limit AS occupancy"),
        )
        .agg(F.count("*").alias("events"))
    )
    keys = ["category_id", "is_premium_event"]
    return (
        build_cumulative_histogram(histogram, keys, "occupancy", "events")
        .groupBy(*keys)
        .agg(
            F.sum("events").alias("event_count"),
            F.expr("sum(IF(occupancy >= 1, events, 0)) AS full_events"),
            quantile("occupancy", 50).alias("median_occupancy"),
            quantile("occupancy", 90).alias("p90_occupancy"),
        )
    )


def attendance_by_rsvp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly attendees per "yes" and per "maybe" RSVP for free and paid events.

    Use these ratios to interpret the event mart's revenue and occupancy, which assume one attendee
    per "maybe". Only past events with a positive headcount and both RSVP counts are included.
    """
    events = get_current_events(
        RawTables(spark, raw_dir),
        "fee_amount",
        "headcount",
        "maybe_rsvp_count",
        "event_status",
        "event_time",
        "yes_rsvp_count",
    )
    attendees = F.sum("headcount")
    return (
        drop_nulls(events, "maybe_rsvp_count", "yes_rsvp_count")
        .filter("lower(event_status) = 'past' AND headcount > 0")
        .groupBy(
            month_start("event_time").alias("event_month"),
            coalesce_false(F.col("fee_amount") > 0).alias("is_premium_event"),
        )
        .agg(
            F.count("*").alias("counted_events"),
            attendees.alias("attendees"),
            F.try_divide(attendees, F.sum("yes_rsvp_count")).alias("attendees_per_yes"),
            F.try_divide(attendees, F.sum("maybe_rsvp_count")).alias(
                "attendees_per_maybe"
            ),
        )
    )


def event_time_slots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute event counts and mean "yes" RSVPs per local hour of week, including empty hours."""
    events = get_current_events(
        RawTables(spark, raw_dir), "event_time", "utc_offset", "yes_rsvp_count"
    )
    offset_seconds = F.col("utc_offset") % WEEK + _WEEK_START_OFFSET_SECONDS
    slots = (
        events.filter("event_time IS NOT NULL AND utc_offset IS NOT NULL")
        .withColumn("second", epoch_seconds("event_time") + offset_seconds)
        .selectExpr(f"int(pmod(second, {WEEK}) DIV {HOUR}) AS slot", "yes_rsvp_count")
        .groupBy("slot")
        .agg(F.count("*").alias("events"), F.avg("yes_rsvp_count").alias("mean_yes"))
    )
    return (
        add_label_rows(slots, "slot", range(WEEK // HOUR))
        .groupBy(
            F.expr("int(slot DIV 24) + 1 AS local_weekday"),
            F.expr("slot % 24 AS local_hour"),
        )
        .agg(
            F.expr("coalesce(sum(events), 0) AS event_count"),
            F.max("mean_yes").alias("mean_yes"),
        )
    )


def event_engagement_asof(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each event's engagement rate using the group size known as of its start time."""
    raw = RawTables(spark, raw_dir)
    events = get_current_events(raw, "group_id", "maybe_rsvp_count", "event_time")
    group_sizes = (
        raw["groups"]
        .groupBy("group_id", F.col("loaded_at").alias("size_known_at"))
        .agg(F.min("members").alias("members_then"))
    )
    rate = if_positive(
        F.col("members_then"), F.expr("100D * maybe_rsvp_count / members_then")
    )
    return as_of_join(
        events, group_sizes, ["group_id"], "event_time", "size_known_at"
    ).select(
        "event_id",
        "group_id",
        "size_known_at",
        "members_then",
        rate.alias("engagement_rate"),
    )
