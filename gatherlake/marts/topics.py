"""The bridge table between groups and topics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import VarcharType

from gatherlake.entities import get_current_groups, get_topic_names
from gatherlake.marts.base import Mart
from gatherlake.operators.joins import skew_safe_join
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import LONG, build_schema


class TopicBridge(Mart):
    """One row per link between a known group and topic; a match updates only the timestamp."""

    name = "dim_topics_bridge"
    source = "groups_topics"
    lookups = ("groups", "topics")
    columns = build_schema(
        group_id=LONG,
        topic_id=LONG,
        group_name=VarcharType(255),
        topic_name=VarcharType(255),
        category_name=VarcharType(150),
    )
    keys = ("group_id", "topic_id")
    updated = ()
    ready = "known_group IS NOT NULL AND known_topic IS NOT NULL"
    sample_percent = 20
    control_total = "count(DISTINCT topic_id)"

    def clean(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(*self.keys).filter(
            "group_id IS NOT NULL AND topic_id IS NOT NULL"
        )

    def choose(self, candidates: DataFrame, raw: RawTables) -> DataFrame:
        return candidates.distinct()

    def enrich(self, deduped: DataFrame, raw: RawTables, as_of: datetime) -> DataFrame:
        groups = get_current_groups(raw, "group_name", "category_name")
        with_groups = skew_safe_join(
            deduped, groups.selectExpr("*", "true AS known_group"), ["group_id"], "left"
        )
        topics = get_topic_names(raw).selectExpr("*", "true AS known_topic")
        return skew_safe_join(with_groups, topics, ["topic_id"], "left")
