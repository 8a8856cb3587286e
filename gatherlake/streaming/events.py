"""Streams over event versions. Late-arriving versions are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.entities import get_distinct_ids, get_latest_events
from gatherlake.functions.times import week_index
from gatherlake.operators.frames import drop_nulls, union_all
from gatherlake.operators.running import forward_fill
from gatherlake.sources.keyed_table import ACTION_COL, UPDATE, KeyedTable
from gatherlake.sources.schemas import LONG, TEXT, TIMESTAMP, build_schema
from gatherlake.streaming.base import MicroBatch, TableStream


class VenueTotals(TableStream):
    """Maintain event and "maybe" RSVP counts per venue, counting each event once at its latest venue.

    Each batch first upserts the latest version of its events, recording their previous venue and
    RSVP count. The totals are then updated by retracting the old values and adding the new ones.
    """

    _VERSION = ("event_id", "updated", "loaded_at", "maybe_rsvp_count", "venue_id")
    _EVENTS = build_schema(
        event_id=TEXT,
        updated=TIMESTAMP,
        loaded_at=TIMESTAMP,
        maybe_rsvp_count=LONG,
        venue_id=LONG,
        former_rsvps=LONG,
        former_venue_id=LONG,
    )
    _TOTALS = build_schema(venue_id=LONG, event_count=LONG, rsvps=LONG)

    def arrivals(self) -> DataFrame:
        return (
            self._watch("events").filter("event_id IS NOT NULL").select(*self._VERSION)
        )

    def apply(self, batch: MicroBatch) -> None:
        events_table = self._table("events", self._EVENTS, "event_id")
        totals_table = self._totals()
        batch.write_once(
            events_table, lambda: self._revised_events(events_table, batch.rows)
        )
        batch.write_once(
            totals_table,
            lambda: self._revised_totals(totals_table, events_table.last_written()),
        )

    def result(self) -> DataFrame:
        """Return totals per known venue. Unknown venues are also tracked and appear once loaded."""
        venues_df = get_distinct_ids(self.raw, "venues", "venue_id")
        return venues_df.join(self._totals().read(), "venue_id", "left").fillna(0)

    def _totals(self) -> KeyedTable:
        return self._table("totals", self._TOTALS, "venue_id")

    def _revised_events(
        self, events_table: KeyedTable, batch_df: DataFrame
    ) -> DataFrame:
        existing_df = events_table.matching(batch_df).select(*self._VERSION)
        previous_df = existing_df.selectExpr(
            "event_id",
            "maybe_rsvp_count AS former_rsvps",
            "venue_id AS former_venue_id",
        )
        latest_df = get_latest_events(
            existing_df.unionByName(batch_df), "maybe_rsvp_count", "venue_id"
        )
        return latest_df.join(previous_df, "event_id", "left").withColumn(
            ACTION_COL, F.lit(UPDATE)
        )

    def _revised_totals(
        self, totals_table: KeyedTable, updated_events_df: DataFrame
    ) -> DataFrame:
        deltas_df = updated_events_df.selectExpr(
            "stack(2, venue_id, 1L, maybe_rsvp_count, former_venue_id, -1L, -former_rsvps)"
            " AS (venue_id, event_count, rsvps)"
        ).filter("venue_id IS NOT NULL")
        return (
            totals_table.matching(deltas_df)
            .unionByName(deltas_df)
            .groupBy("venue_id")
            .agg(
                F.expr("sum(event_count) AS event_count"),
                F.expr("coalesce(sum(rsvps), 0) AS rsvps"),
            )
            .withColumn(ACTION_COL, F.lit(UPDATE))
        )


class StatusLog(TableStream):
    """Track each event's status transitions, ordered by update time rather than arrival time.

    Versions with an unchanged status are also stored, because a late-arriving version may turn
    them into transitions.
    """

    _KEY = ("event_id", "changed_at")
    _VERSIONS = build_schema(
        event_id=TEXT, changed_at=TIMESTAMP, from_status=TEXT, to_status=TEXT
    )

    def arrivals(self) -> DataFrame:
        columns = (
            "event_id",
            "updated AS changed_at",
            "lower(event_status) AS to_status",
        )
        return drop_nulls(self._watch("events").selectExpr(*columns))

    def apply(self, batch: MicroBatch) -> None:
        versions_table = self._versions()
        batch.write_once(
            versions_table, lambda: self._corrections(versions_table, batch.rows)
        )

    def result(self) -> DataFrame:
        return self._versions().read().filter("from_status IS DISTINCT FROM to_status")

    def _versions(self) -> KeyedTable:
        return self._table("versions", self._VERSIONS, *self._KEY)

    def _corrections(
        self, versions_table: KeyedTable, batch_df: DataFrame
    ) -> DataFrame:
        transition = F.struct("from_status", "to_status")
        existing_df = versions_table.around(batch_df, ["event_id"]).withColumn(
            "stored", transition
        )
        statuses_df = (
            union_all([existing_df, batch_df])
            .groupBy(*self._KEY)
            .agg(F.min("to_status").alias("to_status"), F.max("stored").alias("stored"))
        )
        transitions_df = forward_fill(
            statuses_df,
            ["event_id"],
            "changed_at",
            week_index("changed_at"),
            value="to_status",
            name="from_status",
            inclusive=False,
        )
        changed_df = transitions_df.filter(~transition.eqNullSafe(F.col("stored")))
        return changed_df.select(*self._VERSIONS.names, F.lit(UPDATE).alias(ACTION_COL))
