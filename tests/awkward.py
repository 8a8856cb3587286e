"""Synthetic tables with low-cardinality columns, to produce many ties, nulls and edge cases."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from gatherlake.sources.schemas import (
    REFERENCE_DATASETS,
    DATASET_SCHEMAS,
    TEXT,
    TIMESTAMP,
    get_max_length,
)

LOAD_TIMES = [
    datetime(2025, 3, 9, 2, 30),  # nonexistent time in New York (DST gap)
    datetime(2025, 3, 9, 2, 47),
    datetime(2025, 11, 2, 1, 30),  # ambiguous time in New York (DST overlap)
    datetime(2026, 6, 30, 23, 45),
    datetime(2026, 7, 1),
    datetime(2026, 7, 1, 0, 15),
    datetime(2026, 7, 8),
    datetime(2026, 10, 1, 0, 15),
]
_OFFSETS = [
    0,
    1,
    1800,
    1801,
    3600,
    2 * 86400,
    7 * 86400,
    7 * 86400 + 1,
    40 * 86400,
    -86400,
]
_TIMES = [
    load_time - timedelta(seconds=offset)
    for load_time in LOAD_TIMES
    for offset in _OFFSETS
]
_NAMES = [
    "Ana",
    " Ana ",
    "ana",
    "",
    "  ",
    "\t",
    "Zoë",
    'a,"b"',
    "x\ny\r",
    "NA",
    "back\\",
    "\xa0",
]
_CITIES = ["Köln", " köln", "KÖLN ", "Straße", "ÿ", "", " ", "a\t"]
_LATS = [
    0.0,
    35.0,
    35.0004,
    35.0012,
    35.01,
    35.02,
    90.0,
    89.9996,
    -90.0,
    91.0,
    float("nan"),
]
_LONS = [0.0, 180.0, -180.0, 179.9996, -179.9996, 179.99, -179.98, 181.0]
_COUNTS = [0, 1, 2, 10, 12, 107, -3, 10**12]
_FEES = [Decimal(fee) for fee in ("0.00", "-5.00", "0.01", "12.50", "99999999.99")]
_RATINGS = [Decimal(rating) for rating in ("0.00", "4.00", "4.01", "9.99", "-0.01")]

# CSV field values; the second list in each pair is deliberately invalid.
_NUMBER_FIELDS = (
    [
        "1",
        "2",
        "+3",
        "-1",
        "2.0",
        "1.5",
        "-0.5",
        ".5",
        "3.",
        "4.995",
        '"2"',
        "NULL",
        "",
        '"NA"',
    ],
    ["ten", '"1,5"', "1e3", " 1", "NaN", "9.995", "9" * 19, "9" * 400, "-", '"1\n"'],
)
_TIME_FIELDS = (
    ["2025-03-09 02:30:00", "2024-02-29 23:59:59", "null", '""'],
    ["2025-02-29 00:00:00", "2025-01-01", "2025-01-01T00:00:00", "2025-01-01 24:00:00"],
)
_TEXT_FIELDS = [
    "é",
    " a ",
    "Null",
    "na",
    '"a ""q"", b"',
    '"a\nb"',
    '"back\\"',
    "#",
    "NA",
    '5" x',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the nine raw tables and the landed records."""
    rng = random.Random(seed)

    def build_id_domain(count: int) -> list[int]:
        return [*range(-1, count), 2**40] + [1] * (count // 2)

    def generate_rows(dataset: str, count: int, **domains: list) -> list[dict]:
        rows = [
            {
                column: rng.choice(domain) if rng.random() > 0.08 else None
                for column, domain in domains.items()
            }
            | (
                {}
                if dataset in REFERENCE_DATASETS
                else {"loaded_at": rng.choice(LOAD_TIMES)}
            )
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    location_domains = {"lat": _LATS, "lon": _LONS, "city": _CITIES}
    table_specs = {
        "categories": (4, {"category_id": build_id_domain(3), "category_name": _NAMES}),
        "cities": (
            12,
            {
                "city_id": build_id_domain(8),
                "latitude": _LATS,
                "longitude": [5.0, 179.5, -60.0],
            },
        ),
        "topics": (
            40,
            {
                "topic_id": build_id_domain(22),
                "main_topic_id": range(24),
                "topic_name": _NAMES,
            },
        ),
        "groups_topics": (
            200,
            {"group_id": build_id_domain(30), "topic_id": build_id_domain(24)},
        ),
        "members_topics": (
            500,
            {"member_id": build_id_domain(60), "topic_id": build_id_domain(24)},
        ),
        "venues": (
            250,
            location_domains
            | {
                "venue_id": build_id_domain(120),
                "venue_name": _NAMES[:5],
                "rating": _RATINGS,
                "state": "ab",
            },
        ),
        "groups": (
            120,
            {
                "group_id": build_id_domain(26),
                "group_name": _NAMES,
                "category_id": build_id_domain(3),
                "category_name": _NAMES[:3],
                "city_id": build_id_domain(3),
                "city": _CITIES,
                "country": ["us", "US "],
                "created": _TIMES,
                "members": _COUNTS,
                "organizer_member_id": build_id_domain(70),
                "organizer_name": ["Ana", "Zoë"],
                "rating": _RATINGS,
            },
        ),
        "members": (
            1500,
            location_domains
            | {
                "member_id": build_id_domain(60),
                "group_id": build_id_domain(30),
                "member_name": _NAMES[:4],
                "bio": [*_NAMES, "x" * 49, "x" * 50, " " + "x" * 999],
                "country": ["us", " US", "de"],
                "member_status": ["active", "Active", "active ", "blocked"],
                "joined": _TIMES,
                "visited": _TIMES,
            },
        ),
        "events": (
            700,
            {
                "event_id": [str(event_id) for event_id in build_id_domain(200)],
                "event_name": _NAMES,
                "event_status": [
                    "past",
                    "Past",
                    "past ",
                    "cancelled",
                    "Cancelled",
                    "upcoming",
                ],
                "group_id": build_id_domain(30),
                "venue_id": build_id_domain(20),
                "created": _TIMES,
                "updated": _TIMES[::16],
                "event_time": _TIMES,
                "utc_offset": [0, 19800, -43200, 700000],
                "duration": [0, 89, 90, -90, 150, 1800, 3600, 2**63 - 1],
                "fee_amount": _FEES,
                "fee_currency": ["EUR", "eur"],
                "maybe_rsvp_count": _COUNTS,
                "yes_rsvp_count": _COUNTS,
                "rsvp_limit": _COUNTS,
            },
        ),
    }
    tables = {
        name: generate_rows(name, count, **domains)
        for name, (count, domains) in table_specs.items()
    }
    tables["topics"].append({"topic_id": 23, "topic_name": "x" * 256})
    return tables | {"landed_records": _generate_landed_records(rng)}


def _generate_landed_records(rng: random.Random) -> list[dict]:
    def generate_value(field, corrupt: bool) -> str:
        if field.dataType != TEXT:
            valid_values, invalid_values = (
                _TIME_FIELDS if field.dataType == TIMESTAMP else _NUMBER_FIELDS
            )
            return rng.choice(invalid_values if corrupt else valid_values)
        max_length_text = "é" * (get_max_length(field) or 9)
        return (
            f"{max_length_text}x"
            if corrupt
            else rng.choice([*_TEXT_FIELDS, max_length_text])
        )

    records = []
    for dataset, schema in DATASET_SCHEMAS.items():
        for index in range(60):
            fields = [
                generate_value(field, rng.random() < 0.8 / len(schema))
                for field in schema
            ]
            fields = rng.choice([fields] * 18 + [fields[:-1], [*fields, ""]])
            records.append(
                {
                    "record_id": len(records),
                    "dataset": dataset,
                    "file_name": f"{dataset}_{index % 2}.csv.gz",
                    "record_no": index // 2,
                    "landed_at": LOAD_TIMES[index % 2],
                    "record_text": ",".join(fields),
                }
            )
    return records
