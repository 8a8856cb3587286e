"""The event mart."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VarcharType

from gatherlake.entities import (
    get_current_groups,
    get_current_venues,
    get_latest_events,
)
from gatherlake.functions.numbers import (
    coalesce_false,
    if_positive,
    percentage,
    rounded_quotient,
)
from gatherlake.functions.times import MINUTE
from gatherlake.marts.base import Mart
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.key_filter import prefilter_by_keys
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import BOOLEAN, LONG, MONEY, PERCENT, build_schema

# Exclude the denormalized group and venue fields on events, because they go stale.
_EVENT_COLUMNS = (
    "duration",
    "fee_amount",
    "group_id",
    "maybe_rsvp_count",
    "event_name",
    "rsvp_limit",
    "event_status",
    "venue_id",
)


def event_metrics(rsvp_col: str) -> dict[str, Column]:
    """Build revenue, engagement and occupancy metrics from an RSVP count, before the final cast."""
    rsvp_count = F.col(rsvp_col)
    fee = F.col("fee_amount")
    return {
        "estimated_potential_revenue": if_positive(fee, rsvp_count * fee),
        "group_engagement_rate": percentage(rsvp_count, F.col("members")),
        "rsvp_occupancy_rate": percentage(rsvp_count, F.col("rsvp_limit")),
    }


class EventMart(Mart):
    """One row per named event of a known group, with its venue and metrics from ``rsvp_col``."""

    name = "events_analytics"
    source = "events"
    lookups = ("groups", "venues")
    columns = build_schema(
        event_id=VarcharType(50),
        event_name=VarcharType(255),
        event_status=VarcharType(255),
        group_name=VarcharType(255),
        category_name=VarcharType(255),
        venue_name=VarcharType(255),
        venue_city=VarcharType(150),
        venue_state=VarcharType(255),
        fee_amount=MONEY,
        maybe_rsvp_count=LONG,
        duration_minutes=LONG,
        estimated_potential_revenue=MONEY,
        group_engagement_rate=PERCENT,
        is_premium_event=BOOLEAN,
        rsvp_occupancy_rate=PERCENT,
    )
    keys = ("event_id",)
    updated = tuple(columns.names[1:])
    sample_percent = 10
    control_total = "sum(maybe_rsvp_count)"

    def __init__(self, rsvp_col: str = "maybe_rsvp_count"):
        self._replies = rsvp_col
        self._used = list(dict.fromkeys([*_EVENT_COLUMNS, rsvp_col]))

    def clean(self, source_df: DataFrame) -> DataFrame:
        valid_events = source_df.filter(
            "event_id IS NOT NULL AND event_name IS NOT NULL"
        )
        return valid_events.select("event_id", *self._used, "updated", "loaded_at")

    def choose(self, candidates: DataFrame, raw: RawTables) -> DataFrame:
        # Join first so a newer version with an unknown group cannot supersede an older, valid one.
        groups = get_current_groups(raw, "category_name", "members", "group_name")
        return get_latest_events(
            skew_safe_join(candidates, groups, ["group_id"]), *self._used
        )

    def enrich(self, deduped: DataFrame, raw: RawTables, as_of: datetime) -> DataFrame:
        venues = get_current_venues(raw, "city", "venue_name", "state")
        venues = venues.withColumnsRenamed(
            {"city": "venue_city", "state": "venue_state"}
        )
        return skew_safe_join(deduped, venues, ["venue_id"], "left").withColumns(
            {
                **event_metrics(self._replies),
                "duration_minutes": rounded_quotient(F.col("duration"), F.lit(MINUTE)),
                "is_premium_event": coalesce_false(F.col("fee_amount") > 0),
            }
        )

    def challengers(
        self, raw: RawTables, new_rows: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return new candidates, including earlier event versions of late-arriving groups.

        Any incoming event row, even an invalid one, flags its event for update.
        """
        new_events = versions = self._arrivals(raw, new_rows)
        if "groups" in new_rows:
            new_counts, total_counts = (
                tables["groups"].groupBy("group_id").count()
                for tables in (new_rows, raw)
            )
            new_groups = new_counts.join(
                total_counts, ["group_id", "count"], "left_semi"
            )
            prefiltered = prefilter_by_keys(raw[self.source], new_groups, ["group_id"])
            versions = new_events.union(
                skew_safe_join(prefiltered, new_groups, ["group_id"], "left_semi")
            )
        update_keys = new_events.selectExpr("event_id", "true AS renews").distinct()
        best_candidates = self._best_of(self.clean(versions), raw)
        return best_candidates.join(update_keys, "event_id", "full").fillna(
            {"renews": False}
        )
