"""The group dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.types import VarcharType

from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.functions.text import coalesce_default
from gatherlake.marts.base import Mart
from gatherlake.marts.placeholders import DEFAULT_ORGANIZER_NAME
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import LONG, RATING, build_schema


class GroupDimension(Mart):
    """One row per group, from its most recently loaded version."""

    name = "dim_groups"
    source = "groups"
    columns = build_schema(
        group_id=LONG,
        group_name=VarcharType(255),
        category_name=VarcharType(150),
        city_name=VarcharType(150),
        country_code=VarcharType(10),
        total_members=LONG,
        group_rating=RATING,
        organizer_name=VarcharType(150),
    )
    keys = ("group_id",)
    updated = ("group_name", "total_members", "group_rating")
    sample_percent = 20
    control_total = "sum(total_members)"

    def clean(self, source_df: DataFrame) -> DataFrame:
        column_mapping = {
            "city": "city_name",
            "country": "country_code",
            "members": "total_members",
            "rating": "group_rating",
        }
        return (
            source_df.filter("group_id IS NOT NULL")
            .withColumnsRenamed(column_mapping)
            .withColumn(
                "organizer_name",
                coalesce_default("organizer_name", DEFAULT_ORGANIZER_NAME),
            )
            .select(*self.columns.names, "loaded_at")
        )

    def choose(self, candidates: DataFrame, raw: RawTables) -> DataFrame:
        order_by = desc_nulls_last("loaded_at") + asc_nulls_last(
            *self.columns.names[1:]
        )
        return keep_first_per_key(candidates, self.keys, order_by)
