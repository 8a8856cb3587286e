"""Trace column transformations on raw values: one row per distinct input, with its row count."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.functions.numbers import (
    coalesce_false,
    if_positive,
    percentage,
    ratio,
    rounded_quotient,
)
from gatherlake.functions.text import (
    lower_trimmed,
    coalesce_default,
    trimmed_length,
    upper_trimmed,
)
from gatherlake.functions.times import MINUTE, days_until, timestamp
from gatherlake.marts.placeholders import DEFAULT_ORGANIZER_NAME
from gatherlake.periods import AS_OF
from gatherlake.sources.raw import RawTables


def _trace_transform(
    df: DataFrame, *inputs: Column | str, **outputs: Column
) -> DataFrame:
    return df.groupBy(*inputs).agg(F.count("*").alias("raw_rows")).withColumns(outputs)


def organizer_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return organizer names as stored: nulls get the default, empty strings are preserved."""
    name_or_default = coalesce_default("organizer_name", DEFAULT_ORGANIZER_NAME)
    return _trace_transform(
        RawTables(spark, raw_dir)["groups"], "organizer_name", stored=name_or_default
    )


def trimmed_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return member names before and after trimming."""
    members_df = RawTables(spark, raw_dir)["members"]
    return _trace_transform(members_df, "member_name", trimmed=F.trim("member_name"))


def normalized_cities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Uppercase each raw city: trimmed for the member dimension, untrimmed for the fact table."""
    members_df = RawTables(spark, raw_dir)["members"]
    return _trace_transform(
        members_df, "city", in_dimension=upper_trimmed("city"), in_fact=F.upper("city")
    )


def normalized_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lowercase countries and statuses; only the country is trimmed."""
    return _trace_transform(
        RawTables(spark, raw_dir)["members"],
        "country",
        "member_status",
        lower_country=lower_trimmed("country"),
        lower_status=F.lower("member_status"),
    )


def bio_lengths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the trimmed bio lengths and the resulting ``has_bio`` flag."""
    bio_length = trimmed_length("bio").alias("bio_length")
    return _trace_transform(
        RawTables(spark, raw_dir)["members"],
        bio_length,
        has_bio=F.col("bio_length") > 0,
    )


def activity_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the ``is_active_member`` flag for each status; a null status is inactive."""
    is_active = coalesce_false(F.col("member_status") == "active")
    return _trace_transform(
        RawTables(spark, raw_dir)["members"],
        "member_status",
        is_active_member=is_active,
    )


def join_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the distinct dates on which members joined."""
    return _trace_transform(
        RawTables(spark, raw_dir)["members"], F.to_date("joined").alias("joined_date")
    )


def tenures(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Return the tenure in days for each join date as of ``run_at``."""
    tenure_days = days_until("joined_date", run_at)
    return join_dates(spark, raw_dir).withColumn("days_since_joined", tenure_days)


def events_around_run(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Count event rows by status and by whether the event date precedes the run date."""
    run_date = F.to_date(timestamp(run_at))
    is_over = (F.to_date("event_time") < run_date).alias("is_over")
    return _trace_transform(
        RawTables(spark, raw_dir)["events"], "event_status", is_over, run_date=run_date
    )


def group_load_ages(
    spark: SparkSession, raw_dir: str, *, run_at: datetime = AS_OF
) -> DataFrame:
    """Return the age in seconds of each group load at the run's processing timestamp."""
    processed_at = timestamp(run_at)
    age_seconds = (processed_at - F.col("loaded_at")).cast("long")
    groups_df = RawTables(spark, raw_dir)["groups"]
    return _trace_transform(
        groups_df, "loaded_at", processed_at=processed_at, age_seconds=age_seconds
    )


def duration_minutes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return durations in minutes, both fractional and rounded to the stored integer."""
    operands = F.col("duration"), F.lit(MINUTE)
    events_df = RawTables(spark, raw_dir)["events"]
    return _trace_transform(
        events_df,
        "duration",
        minutes=ratio(*operands),
        stored=rounded_quotient(*operands),
    )


def charged_fees(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the fee used to compute revenue; null and non-positive fees count as 0."""
    fee = F.col("fee_amount")
    return _trace_transform(
        RawTables(spark, raw_dir)["events"], fee, charged=if_positive(fee, fee)
    )


def revenue_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return exact revenue (RSVPs times fee) for paid events, before casting to the mart's type."""
    paid_events_df = RawTables(spark, raw_dir)["events"].filter("fee_amount > 0")
    rsvp_count = F.col("maybe_rsvp_count")
    fee = F.col("fee_amount")
    return _trace_transform(paid_events_df, rsvp_count, fee, revenue=rsvp_count * fee)


def occupancy_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return "maybe" RSVPs as a percentage of the RSVP limit, rounded as in the mart."""
    operands = F.col("maybe_rsvp_count"), F.col("rsvp_limit")
    return _trace_transform(
        RawTables(spark, raw_dir)["events"], *operands, rate=percentage(*operands)
    )
