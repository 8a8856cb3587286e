"""The member dimension and the membership fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VarcharType

from gatherlake.entities import get_current_groups
from gatherlake.functions.numbers import coalesce_false
from gatherlake.functions.ordering import latest_membership_order, asc_nulls_last
from gatherlake.functions.text import lower_trimmed, coalesce_default, upper_trimmed
from gatherlake.functions.times import days_until
from gatherlake.marts.base import Mart
from gatherlake.marts.placeholders import (
    DEFAULT_MEMBER_NAME,
    DEFAULT_PARTICIPANT_NAME,
    UNKNOWN_STATUS,
)
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.joins import skew_safe_join
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import BOOLEAN, DATE, LONG, build_schema

# Twice the raw length limit, because uppercasing can expand a character (U+00DF becomes SS).
_UPPER_CASE_CITY_TYPE = VarcharType(300)


class MemberDimension(Mart):
    """One cleaned row per member, from their most recent membership.

    ``ties_first`` lists the columns that take precedence as tiebreakers during deduplication.
    """

    name = "dim_members"
    source = "members"
    columns = build_schema(
        member_id=LONG,
        member_name=VarcharType(255),
        city=_UPPER_CASE_CITY_TYPE,
        country=VarcharType(10),
        member_status=VarcharType(50),
        joined_date=DATE,
        has_bio=BOOLEAN,
    )
    keys = ("member_id",)
    updated = ("member_name", "city", "member_status")
    sample_percent = 15
    control_total = "count_if(has_bio)"

    def __init__(self, ties_first: Sequence[str] = ()):
        self._ties = list(dict.fromkeys([*ties_first, *self.columns.names[1:]]))

    def clean(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter("member_id IS NOT NULL").select(
            "member_id",
            coalesce_default(F.trim("member_name"), DEFAULT_MEMBER_NAME).alias(
                "member_name"
            ),
            upper_trimmed("city").alias("city"),
            lower_trimmed("country").alias("country"),
            coalesce_default(F.lower("member_status"), UNKNOWN_STATUS).alias(
                "member_status"
            ),
            F.to_date("joined").alias("joined_date"),
            coalesce_false(F.trim("bio") != "").alias("has_bio"),
            "joined",
            "loaded_at",
        )

    def choose(self, candidates: DataFrame, raw: RawTables) -> DataFrame:
        return keep_first_per_key(
            candidates,
            self.keys,
            latest_membership_order() + asc_nulls_last(*self._ties),
        )


class MembershipFact(Mart):
    """Tenure and activity per member and known group. String columns are not trimmed."""

    name = "fact_membership_engagement"
    source = "members"
    lookups = ("groups",)
    columns = build_schema(
        member_id=LONG,
        group_id=LONG,
        member_name=VarcharType(255),
        group_name=VarcharType(255),
        city_name=_UPPER_CASE_CITY_TYPE,
        days_since_joined=LONG,
        is_active_member=BOOLEAN,
    )
    keys = ("member_id", "group_id")
    updated = ("member_name", "group_name", "days_since_joined", "is_active_member")
    ready = "known_group IS NOT NULL"
    sample_percent = 10
    control_total = "sum(days_since_joined)"

    def clean(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(
            "member_id IS NOT NULL AND group_id IS NOT NULL"
        ).select(
            *self.keys,
            coalesce_default("member_name", DEFAULT_PARTICIPANT_NAME).alias(
                "member_name"
            ),
            F.upper("city").alias("city_name"),
            coalesce_false(F.col("member_status") == "active").alias(
                "is_active_member"
            ),
            "joined",
            "loaded_at",
        )

    def choose(self, candidates: DataFrame, raw: RawTables) -> DataFrame:
        tiebreakers = asc_nulls_last("member_name", "city_name", "is_active_member")
        return keep_first_per_key(
            candidates, self.keys, latest_membership_order() + tiebreakers
        )

    def enrich(self, deduped: DataFrame, raw: RawTables, as_of: datetime) -> DataFrame:
        groups = get_current_groups(raw, "group_name").selectExpr(
            "*", "true AS known_group"
        )
        with_groups = skew_safe_join(deduped, groups, ["group_id"], "left")
        return with_groups.withColumn("days_since_joined", days_until("joined", as_of))
