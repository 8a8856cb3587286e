"""Venue usage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import (
    get_current_events,
    get_current_venues,
    aggregate_venue_activity,
)
from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.functions.text import upper_trimmed
from gatherlake.functions.times import epoch_seconds
from gatherlake.operators.dedup import top_n_per_key
from gatherlake.operators.intervals import count_overlaps
from gatherlake.sources.raw import RawTables

# Duration cap in seconds: exceeds any timestamp range, but won't overflow when added to a timestamp.
_FOREVER = 2**62


def top_venues_per_city(
    spark: SparkSession, raw_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each city's top venues by RSVP count, with their share of the city's total."""
    raw = RawTables(spark, raw_dir)
    venues = (
        get_current_venues(raw, "city")
        .select("venue_id", upper_trimmed("city").alias("city_name"))
        .filter("city_name != ''")
        .join(aggregate_venue_activity(raw), "venue_id")
    )
    totals = venues.groupBy("city_name").agg(F.sum("rsvps").alias("city_rsvps"))
    order = desc_nulls_last("rsvps") + asc_nulls_last("venue_id")
    top_venues = top_n_per_key(venues, ["city_name"], order, top, "venue_rank")
    return top_venues.join(totals, "city_name").selectExpr(
        "city_name",
        "venue_rank",
        "venue_id",
        "event_count",
        "rsvps",
        "try_divide(rsvps, city_rsvps) AS city_share",
    )


def venue_double_bookings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find events that overlap in time at the same venue, excluding cancelled events."""
    events = get_current_events(
        RawTables(spark, raw_dir), "duration", "event_status", "event_time", "venue_id"
    )
    start = epoch_seconds("event_time")
    bookings = (
        events.filter(
            "venue_id IS NOT NULL AND event_time IS NOT NULL AND duration > 0"
        )
        .filter("lower(event_status) IS DISTINCT FROM 'cancelled'")
        .select(
            "event_id",
            "venue_id",
            "event_time",
            start.alias("starts"),
            (start + F.least("duration", F.lit(_FOREVER))).alias("ends"),
        )
    )
    overlap_counts = count_overlaps(
        bookings, "venue_id", "starts", "ends", "overlapping_events"
    )
    return overlap_counts.filter("overlapping_events > 0").drop("starts", "ends")
