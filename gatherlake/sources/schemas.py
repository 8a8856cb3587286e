"""Explicit schemas for the nine datasets. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
BOOLEAN = BooleanType()
MONEY = DecimalType(10, 2)
RATING = DecimalType(3, 2)
PERCENT = DecimalType(5, 2)

_MAX_LENGTH_KEY = "max_length"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema in argument order, mapping ``VarcharType(n)`` to a string with max length metadata."""
    return StructType(
        [
            (
                StructField(name, TEXT, metadata={_MAX_LENGTH_KEY: data_type.length})
                if isinstance(data_type, VarcharType)
                else StructField(name, data_type)
            )
            for name, data_type in columns.items()
        ]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


def get_max_length(field: StructField) -> int | None:
    """Return the column's maximum length in characters, or ``None`` if it is unbounded."""
    return field.metadata.get(_MAX_LENGTH_KEY)


# Column types and length limits for the platform's CSV files. Fields are mapped by position,
# so the names, order and limits must match exactly.
DATASET_SCHEMAS = {
    "categories": build_schema(
        category_id=LONG,
        category_name=TEXT,
        shortname=TEXT,
        sort_name=TEXT,
    ),
    "cities": build_schema(
        city=TEXT,
        city_id=LONG,
        country=TEXT,
        distance=DOUBLE,
        latitude=DOUBLE,
        localized_country_name=TEXT,
        longitude=DOUBLE,
        member_count=LONG,
        ranking=LONG,
        state=TEXT,
        zip=LONG,
    ),
    "events": build_schema(
        event_id=VarcharType(50),
        created=TIMESTAMP,
        description=TEXT,
        duration=LONG,
        event_url=VarcharType(1000),
        fee_accepts=VarcharType(100),
        fee_amount=MONEY,
        fee_currency=VarcharType(10),
        fee_descripti=VarcharType(255),
        fee_label=VarcharType(100),
        fee_required=LONG,
        group_created=TIMESTAMP,
        group_group_lat=DOUBLE,
        group_group_lon=DOUBLE,
        group_id=LONG,
        group_join_mode=VarcharType(50),
        group_name=VarcharType(255),
        group_urlname=VarcharType(255),
        group_who=VarcharType(100),
        headcount=LONG,
        how_to_find_us=TEXT,
        maybe_rsvp_count=LONG,
        event_name=VarcharType(255),
        photo_url=VarcharType(1000),
        rating_average=DOUBLE,
        rating_count=LONG,
        rsvp_limit=LONG,
        event_status=VarcharType(50),
        event_time=TIMESTAMP,
        updated=TIMESTAMP,
        utc_offset=LONG,
        venue_address_1=VarcharType(500),
        venue_address_2=VarcharType(500),
        venue_city=VarcharType(150),
        venue_country=VarcharType(10),
        venue_id=LONG,
        venue_lat=DOUBLE,
        venue_localized_country_name=VarcharType(100),
        venue_lon=DOUBLE,
        venue_name=VarcharType(255),
        venue_phone=VarcharType(50),
        venue_repinned=LONG,
        venue_state=VarcharType(50),
        venue_zip=LONG,
        visibility=TEXT,
        waitlist_count=LONG,
        why=TEXT,
        yes_rsvp_count=LONG,
    ),
    "groups": build_schema(
        group_id=LONG,
        category_id=LONG,
        category_name=VarcharType(150),
        category_shortname=VarcharType(150),
        city_id=LONG,
        city=VarcharType(150),
        country=VarcharType(10),
        created=TIMESTAMP,
        description=TEXT,
        group_photo_base_url=VarcharType(1000),
        group_photo_highres_link=VarcharType(1000),
        group_photo_photo_id=LONG,
        group_photo_photo_link=VarcharType(1000),
        group_photo_thumb_link=VarcharType(1000),
        group_photo_type=VarcharType(50),
        join_mode=VarcharType(50),
        lat=DOUBLE,
        link=VarcharType(1000),
        lon=DOUBLE,
        members=LONG,
        group_name=VarcharType(255),
        organizer_member_id=LONG,
        organizer_name=VarcharType(150),
        organizer_photo_base_url=VarcharType(1000),
        organizer_photo_highres_link=VarcharType(1000),
        organizer_photo_photo_id=LONG,
        organizer_photo_photo_link=VarcharType(1000),
        organizer_photo_thumb_link=VarcharType(1000),
        organizer_photo_type=VarcharType(50),
        rating=RATING,
        state=VarcharType(50),
        timezone=VarcharType(100),
        urlname=VarcharType(255),
        utc_offset=LONG,
        visibility=VarcharType(50),
        who=VarcharType(100),
    ),
    "groups_topics": build_schema(
        topic_id=LONG,
        topic_key=TEXT,
        topic_name=TEXT,
        group_id=LONG,
    ),
    "members": build_schema(
        member_id=LONG,
        bio=TEXT,
        city=VarcharType(150),
        country=VarcharType(10),
        hometown=VarcharType(255),
        joined=TIMESTAMP,
        lat=DOUBLE,
        link=VarcharType(1000),
        lon=DOUBLE,
        member_name=VarcharType(255),
        state=VarcharType(50),
        member_status=VarcharType(50),
        visited=TIMESTAMP,
        group_id=LONG,
    ),
    "members_topics": build_schema(
        topic_id=LONG,
        topic_key=TEXT,
        topic_name=TEXT,
        member_id=LONG,
    ),
    "topics": build_schema(
        topic_id=LONG,
        description=TEXT,
        link=TEXT,
        members=LONG,
        topic_name=TEXT,
        urlkey=TEXT,
        main_topic_id=LONG,
    ),
    "venues": build_schema(
        venue_id=LONG,
        address_1=VarcharType(500),
        city=VarcharType(150),
        country=VarcharType(10),
        distance=DOUBLE,
        lat=DOUBLE,
        localized_country_name=VarcharType(100),
        lon=DOUBLE,
        venue_name=VarcharType(255),
        rating=RATING,
        rating_count=LONG,
        state=VarcharType(50),
        zip=VarcharType(20),
        normalised_rating=DOUBLE,
    ),
}

# Lookup tables have no load timestamp, so every run reads them in full.
REFERENCE_DATASETS = frozenset({"categories", "cities", "topics"})

# CSV files stored as a table with one row per record. Record 0 of each file is the header.
LANDED_RECORDS_SCHEMA = build_schema(
    record_id=LONG,
    dataset=TEXT,
    file_name=TEXT,
    record_no=LONG,
    landed_at=TIMESTAMP,
    record_text=TEXT,
)


def get_raw_schema(dataset: str) -> StructType:
    """Return the raw table schema: the source columns, plus ``loaded_at`` for non-reference datasets."""
    schema = DATASET_SCHEMAS[dataset]
    return (
        schema if dataset in REFERENCE_DATASETS else extend(schema, loaded_at=TIMESTAMP)
    )
