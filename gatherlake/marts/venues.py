"""Venue summary mart."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VarcharType

from gatherlake.functions.numbers import coalesce_zero, rounded_quotient
from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.functions.text import coalesce_default
from gatherlake.marts.base import Mart
from gatherlake.marts.placeholders import DEFAULT_VENUE_NAME
from gatherlake.marts.stored import WINNER_COLUMN
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import LONG, RATING, build_schema

_VARIANT_COLUMNS = ("venue_name", "city", "state")


class VenueSummary(Mart):
    """Event count, average rating and RSVP total per venue, using its latest name and location.

    RSVPs are summed from ``rsvp_column``. The totals count each raw event row once per raw row of
    the selected venue variant, so multiple versions and duplicates inflate them;
    ``venue_total_reconciliation`` measures by how much. Both sides are pre-aggregated and the
    counts multiplied to avoid a many-to-many join.
    """

    name = "agg_venue_geomarketing"
    source = "venues"
    lookups = ("events",)
    columns = build_schema(
        venue_id=LONG,
        venue_name=VarcharType(255),
        city_name=VarcharType(150),
        state_code=VarcharType(50),
        total_events_held=LONG,
        avg_venue_rating=RATING,
        total_rsvps_hosted=LONG,
    )
    keys = ("venue_id",)
    updated = ("total_events_held", "avg_venue_rating", "total_rsvps_hosted")
    incremental = False
    sample_percent = 100
    control_total = "sum(total_rsvps_hosted)"

    def __init__(self, rsvp_column: str = "maybe_rsvp_count"):
        self._replies = rsvp_column

    def clean(self, df: DataFrame) -> DataFrame:
        # Average in integer hundredths: rounding Spark's six-decimal average would round twice.
        sum_hundredths = F.sum((F.col("rating") * 100).cast("long"))
        rating_count = F.count("rating")
        avg_rating = F.when(
            rating_count > 0,
            rounded_quotient(sum_hundredths, rating_count) * Decimal("0.01"),
        )
        return (
            df.filter("venue_id IS NOT NULL")
            .groupBy("venue_id", *_VARIANT_COLUMNS)
            .agg(
                F.count("*").alias("venue_rows"),
                avg_rating.alias("avg_venue_rating"),
                F.max("loaded_at").alias("loaded_at"),
            )
        )

    def choose(self, candidates: DataFrame, raw: RawTables) -> DataFrame:
        return keep_first_per_key(
            candidates,
            self.keys,
            desc_nulls_last("loaded_at") + asc_nulls_last(*_VARIANT_COLUMNS),
        )

    def enrich(self, df: DataFrame, raw: RawTables, as_of: datetime) -> DataFrame:
        event_totals = (
            raw["events"]
            .groupBy("venue_id")
            .agg(
                F.count("event_id").alias("events"),
                F.sum(self._replies).alias("replies"),
            )
        )
        return df.join(event_totals, "venue_id", "left").select(
            "venue_id",
            coalesce_default("venue_name", DEFAULT_VENUE_NAME).alias("venue_name"),
            F.col("city").alias("city_name"),
            F.col("state").alias("state_code"),
            (coalesce_zero("events") * F.col("venue_rows")).alias("total_events_held"),
            "avg_venue_rating",
            (coalesce_zero("replies") * F.col("venue_rows")).alias(
                "total_rsvps_hosted"
            ),
            WINNER_COLUMN,
        )
