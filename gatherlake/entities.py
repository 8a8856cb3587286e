"""Deduplicated entities and relationships, built from raw tables with duplicate and conflicting rows.

Ties between versions are broken by sorting the requested columns ascending, in the order given.
Only those columns are read, and the result is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.functions.geo import is_valid_coordinate
from gatherlake.functions.numbers import coalesce_zero
from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.frames import drop_nulls
from gatherlake.scratch import materialize
from gatherlake.sources.raw import RawTables

MEMBERSHIP_KEY = ["member_id", "group_id"]


def get_latest_loaded(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``key`` and ``columns`` from the most recently loaded row for each non-null key."""
    versions = df.filter(F.isnotnull(key)).select(key, *columns, "loaded_at")
    order = desc_nulls_last("loaded_at") + asc_nulls_last(*columns)
    return keep_first_per_key(versions, [key], order).drop("loaded_at")


def get_latest_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return the latest full row for each event, breaking ties by ``columns``."""
    order = desc_nulls_last("updated", "loaded_at") + asc_nulls_last(*columns)
    return keep_first_per_key(
        events.filter("event_id IS NOT NULL"), ["event_id"], order
    )


def get_current_events(raw: RawTables, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` for the current version of each event."""
    return get_latest_events(raw["events"], *columns).select("event_id", *columns)


def get_current_groups(raw: RawTables, *columns: str) -> DataFrame:
    """Return ``group_id`` and ``columns`` for the current version of each group."""
    return get_latest_loaded(raw["groups"], "group_id", *columns)


def get_current_venues(raw: RawTables, *columns: str) -> DataFrame:
    """Return ``venue_id`` and ``columns`` for the current version of each venue."""
    return get_latest_loaded(raw["venues"], "venue_id", *columns)


def get_distinct_ids(raw: RawTables, dataset: str, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return drop_nulls(raw[dataset].select(key)).distinct()


def get_topic_names(raw: RawTables) -> DataFrame:
    """Return one row per topic in ``topics``, with its lexicographically smallest name."""
    return (
        raw["topics"].groupBy("topic_id").agg(F.min("topic_name").alias("topic_name"))
    )


def get_latest_coordinates(df: DataFrame, key: str) -> DataFrame:
    """Return the latest valid ``lat`` and ``lon`` per key, omitting keys that have none."""
    return get_latest_loaded(df.filter(is_valid_coordinate()), key, "lat", "lon")


def memberships(raw: RawTables) -> DataFrame:
    """Return the distinct (member, group) pairs, regardless of membership status."""
    return drop_nulls(raw["members"].select(*MEMBERSHIP_KEY)).distinct()


def materialize_memberships(raw: RawTables) -> DataFrame:
    """Materialize the memberships for jobs that scan them more than once."""
    return materialize(memberships(raw), "memberships")


def get_membership_intervals(raw: RawTables) -> DataFrame:
    """Return ``started`` (earliest join) and the nullable ``last_visit`` for each membership.

    Memberships without a join time are dropped.
    """
    return (
        drop_nulls(raw["members"], *MEMBERSHIP_KEY)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(F.min("joined").alias("started"), F.max("visited").alias("last_visit"))
        .filter("started IS NOT NULL")
    )


def followed_topics(raw: RawTables) -> DataFrame:
    """Return the distinct (member, topic) pairs."""
    return drop_nulls(raw["members_topics"].select("member_id", "topic_id")).distinct()


def listed_topics(raw: RawTables) -> DataFrame:
    """Return the distinct (group, topic) pairs."""
    return drop_nulls(raw["groups_topics"].select("group_id", "topic_id")).distinct()


def aggregate_venue_activity(raw: RawTables) -> DataFrame:
    """Compute ``event_count`` and ``rsvps`` per venue, counting each event once at its latest venue."""
    return (
        get_current_events(raw, "maybe_rsvp_count", "venue_id")
        .groupBy("venue_id")
        .agg(
            F.count("*").alias("event_count"),
            coalesce_zero(F.sum("maybe_rsvp_count")).alias("rsvps"),
        )
    )
