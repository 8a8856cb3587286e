"""Trace the input, intermediate and output rows of each staging step."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import get_current_groups, get_current_venues, get_distinct_ids
from gatherlake.marts import BRIDGE, EVENTS, GROUPS, MEMBERSHIPS, VENUES
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sampling import sample_by_key
from gatherlake.periods import AS_OF
from gatherlake.sources.raw import RawTables


def group_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all raw group rows with the declared schema."""
    return RawTables(spark, raw_dir)["groups"]


def group_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return all group versions with the dimension's column names, before deduplication."""
    return GROUPS.clean(RawTables(spark, raw_dir)["groups"])


def event_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the event versions that have both an ID and a name."""
    return EVENTS.clean(RawTables(spark, raw_dir)["events"])


def deduplicated_memberships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row per membership, with the timestamps used to rank its versions."""
    raw = RawTables(spark, raw_dir)
    return MEMBERSHIPS.choose(MEMBERSHIPS.clean(raw["members"]), raw)


def unique_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the group-topic links, deduplicated across loads."""
    raw = RawTables(spark, raw_dir)
    return BRIDGE.choose(BRIDGE.clean(raw["groups_topics"]), raw)


def named_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return links whose group and topic exist, even if a name is too long for the bridge table."""
    enriched_df = BRIDGE.enrich(
        unique_links(spark, raw_dir), RawTables(spark, raw_dir), AS_OF
    )
    return enriched_df.filter(BRIDGE.ready).drop("known_group", "known_topic")


def events_with_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inner join event rows to groups, returning the denormalized and current group names."""
    raw = RawTables(spark, raw_dir)
    events_df = raw["events"].selectExpr(
        "event_id", "group_id", "group_name AS copied_name"
    )
    return skew_safe_join(
        events_df, get_current_groups(raw, "group_name"), ["group_id"]
    )


def events_with_venues(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Left join event rows to venues, returning the denormalized and current venue names."""
    raw = RawTables(spark, raw_dir)
    events_df = raw["events"].selectExpr(
        "event_id", "venue_id", "venue_name AS copied_name"
    )
    return skew_safe_join(
        events_df, get_current_venues(raw, "venue_name"), ["venue_id"], "left"
    )


def venues_with_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Left join known venues to their event rows, with nulls for venues that have no events."""
    raw = RawTables(spark, raw_dir)
    venues_df = get_distinct_ids(raw, "venues", "venue_id")
    events_df = raw["events"].select("venue_id", "event_id", "maybe_rsvp_count")
    # Spark cannot split skewed partitions on the right side of a left join, where events would be.
    unmatched_df = venues_df.join(
        events_df.select("venue_id").distinct(), "venue_id", "left_anti"
    )
    return skew_safe_join(events_df, venues_df, ["venue_id"]).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def venue_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each venue's name and location variants, with the row counts that scale its totals."""
    return VENUES.clean(RawTables(spark, raw_dir)["venues"]).drop("avg_venue_rating")


def variant_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the mean rating of each venue variant, or null if it was never rated."""
    return VENUES.clean(RawTables(spark, raw_dir)["venues"]).drop(
        "venue_rows", "loaded_at"
    )


def venue_event_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the event rows with a non-null ID per venue, including duplicates."""
    return _aggregate_per_venue(
        RawTables(spark, raw_dir), "count(event_id) AS event_rows"
    )


def venue_replies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sum the "maybe" RSVPs across all event rows per venue, treating null as 0."""
    return _aggregate_per_venue(
        RawTables(spark, raw_dir), "sum(maybe_rsvp_count) AS replies"
    )


def _aggregate_per_venue(raw: RawTables, agg_expr: str) -> DataFrame:
    totals_df = raw["events"].groupBy("venue_id").agg(F.expr(agg_expr))
    return (
        get_distinct_ids(raw, "venues", "venue_id")
        .join(totals_df, "venue_id", "left")
        .fillna(0)
    )


def conformed_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each staged event's metrics cast to the mart's types, and its first cast error."""
    return EVENTS.stage(RawTables(spark, raw_dir), AS_OF).select(
        "event_id",
        "estimated_potential_revenue",
        "group_engagement_rate",
        "rsvp_occupancy_rate",
        "misfit",
    )


def staged_groups(
    spark: SparkSession,
    raw_dir: str,
    *,
    view: str = "staged_groups",
    run_at: datetime = AS_OF
) -> DataFrame:
    """Create or replace a temp view of the group dimension's next batch and return its rows."""
    GROUPS.rebuilt(RawTables(spark, raw_dir), run_at).createOrReplaceTempView(view)
    return spark.table(view)


def sampled_groups(
    spark: SparkSession,
    raw_dir: str,
    *,
    percent: float = GROUPS.sample_percent,
    seed: int = 42
) -> DataFrame:
    """Sample the deduplicated groups by key, as a sampled refresh does before merging."""
    return sample_by_key(
        GROUPS.rebuilt(RawTables(spark, raw_dir), AS_OF), GROUPS.keys, percent, seed
    )
