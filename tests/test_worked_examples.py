"""Test every audit and report on small datasets with hand-calculated expected results.

Each example targets its job's tie-breaking, null handling and boundary conditions. Unlike the SQL
reference queries, the expected results are derived independently of the job's logic.
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from gatherlake.reports import discover_reports
from gatherlake.sources.schemas import DATASET_SCHEMAS
from tests.support import add_rows, assert_same_rows, collect_tuples

REPORTS = discover_reports()
EXAMPLES = {}

JAN, FEB, MAR, JULY = (datetime(2026, month, 1) for month in (1, 2, 3, 7))
AFTER_JULY = JULY + timedelta(seconds=1)
KM_PER_DEGREE = 6371 * math.pi / 180


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def later(seconds, start=JAN):
    return start + timedelta(seconds=seconds)


def register_example(name, expected, **tables):
    EXAMPLES[name] = (tables, expected)


register_example(
    "raw_key_audit",
    [
        ("groups_raw", 8, 2, 3, 2, 1, 3),
        ("members_raw", 2, 1, 1, 0, 0, 1),
        *(
            (f"{name}_raw", 0, 0, 0, 0, 0, 0)
            for name in set(DATASET_SCHEMAS) - {"groups", "members"}
        ),
    ],
    groups=rows(
        "group_id who loaded_at",
        *[(1, None, JAN), (1, None, JAN), (1, None, FEB)],
        *[
            (2, None, JAN),
            (2, "", JAN),
            (3, "a", JAN),
            (None, "a", JAN),
            (None, "b", JAN),
        ],
    ),
    members=rows("member_id group_id", (1, 1), (1, None)),
)

register_example(
    "raw_orphan_audit",
    [
        ("members_raw.group_id", 4, 1, 2, 1),
        ("groups_raw.organizer_member_id", 2, 0, 1, 1),
        ("groups_raw.city_id", 2, 2, 0, 0),
        ("groups_raw.category_id", 2, 2, 0, 0),
        ("topics_raw.main_topic_id", 2, 0, 1, 1),
        ("events_raw.group_id", 0, 0, 0, 0),
        ("events_raw.venue_id", 0, 0, 0, 0),
        ("groups_topics_raw.group_id", 0, 0, 0, 0),
        ("groups_topics_raw.topic_id", 0, 0, 0, 0),
        ("members_topics_raw.topic_id", 0, 0, 0, 0),
        ("members_topics_raw.member_id", 0, 0, 0, 0),
    ],
    groups=rows("group_id organizer_member_id", (1, 5), (1, 6)),
    members=rows("member_id group_id", (5, 1), (5, None), (None, 9), (None, 9)),
    topics=rows("topic_id main_topic_id", (1, 1), (None, 2)),
)

register_example(
    "members_text_profile",
    [
        ("city", 1, 2, 2, 5, 3, 3),
        *(
            (column, 6, 0, 0, 0, 0, None)
            for column in "bio country hometown link member_name state member_status".split()
        ),
    ],
    members=rows("city", (None,), ("",), ("  ",), ("\t",), ("É",), (" é ",)),
)

register_example(
    "merge_preview",
    [
        (1, "keep", "", ""),
        (2, "insert", "", ""),
        (3, "update", "group_name,total_members", ""),
        (4, "touch", "", "city_name"),
    ],
    groups=rows(
        "group_id group_name members city loaded_at",
        (1, "a", 1, "x", JULY),
        (2, "a", 1, "x", AFTER_JULY),
        *[(3, "a", 1, None, JULY), (3, "A", None, None, AFTER_JULY)],
        *[(4, None, 1, "x", JULY), (4, None, 1, "x ", AFTER_JULY)],
    ),
)

register_example(
    "mart_type_violations",
    [
        ("limit", "maybe", "rsvp_occupancy_rate", Decimal("1000.00")),
        ("rounded", "yes", "group_engagement_rate", Decimal("1000.00")),
        ("refund", "maybe", "estimated_potential_revenue", Decimal("-100000000.00")),
    ],
    events=rows(
        "event_id group_id maybe_rsvp_count yes_rsvp_count rsvp_limit fee_amount",
        ("limit", None, 10, 9, 1, None),
        ("rounded", 1, 999_994, 999_995, -1, Decimal(-500)),
        ("refund", 404, -100, None, 0, Decimal(1_000_000)),
    ),
    groups=rows("group_id members", (1, None), (1, 100_000), (1, 200_000)),
)

register_example(
    "mart_drift",
    [
        (1, "country", "no", None),
        (1, "joined_date", "2026-01-01", None),
        (1, "has_bio", "true", "false"),
    ],
    members=rows(
        "member_id member_name country bio joined loaded_at",
        *[(1, "old", " NO", "hi", JAN, JULY), (1, "new", None, " ", None, AFTER_JULY)],
        *[(2, "a", "se", None, FEB, JULY), (2, "b", "dk", "hi", JAN, AFTER_JULY)],
    ),
)

register_example(
    "group_size_check",
    [
        (1, 1, 1, 0, "match"),
        (2, None, 0, None, "undeclared"),
        (3, -1, 0, -1, "understated"),
        (4, 5, 0, 5, "overstated"),
        (9, None, 0, None, "unknown_group"),
    ],
    groups=rows(
        "group_id members loaded_at",
        *[(1, None, JAN), (1, 2, JAN), (1, 1, JAN), (2, 7, JAN), (2, None, FEB)],
        *[(3, -1, JAN), (4, 5, JAN), (None, 1, JAN)],
    ),
    members=rows("member_id group_id", (1, 1), (1, 1), (None, 1), (None, 9), (2, None)),
)

register_example(
    "venue_total_reconciliation",
    [(1, 4, 10, 1, 0, 3), (2, 1, 7, 1, 7, 0), (3, 0, 0, 0, 0, 0)],
    venues=rows("venue_id", (1,), (1,), (2,), (3,), (None,)),
    events=rows(
        "event_id venue_id maybe_rsvp_count updated",
        *[("moved", 1, 5, None), ("moved", 2, 7, JAN), ("quiet", 1, None, JAN)],
    ),
)

register_example(
    "load_lateness",
    [
        ("events_raw", JAN.date(), 3, 1, 1, 3601, 3601),
        ("members_raw", FEB.date(), 100, 0, 0, -5, 9),
    ],
    events=rows(
        "event_id updated loaded_at",
        *[
            ("a", JAN, later(3600)),
            ("a", JAN, later(3601)),
            ("a", later(1), later(3600)),
        ],
        *[("b", None, JAN), (None, JAN, FEB)],
    ),
    members=rows(
        "member_id group_id visited loaded_at",
        *[(1, 1, later(5, FEB), FEB)] * 99,
        (1, 1, later(-9, FEB), FEB),
    ),
)

register_example(
    "load_gaps",
    [(later(900), later(2700), 1, 3)],
    groups=rows("loaded_at", (later(899),), (later(1799),), (later(2700),)),
    venues=rows("loaded_at", (later(3599),), (later(3599),)),
)

register_example(
    "city_activity_ranking",
    [("OSLO", 2, 2, 1, 1, 1), (None, 1, 1, 1, 1, 1), ("ROME", 2, 0, 2, 0, 3)],
    groups=rows("group_id", (1,), (1,), (2,)),
    members=rows(
        "member_id group_id city member_status joined",
        *[(1, 1, " oslo", "active", JAN), (1, 2, "Oslo", "active", JAN)],
        (1, 9, "of an unknown group", "active", JAN),
        *[(2, 1, None, "active", None), (2, 1, "Oslo", "active", FEB)],
        *[
            (3, 1, "Rome", "active", JAN),
            (3, 1, "Rome", None, JAN),
            (4, 1, "Rome", "Active", JAN),
        ],
    ),
)

register_example(
    "bio_length_vs_groups",
    [
        (0, 2, 0.5, 0.5, 1),
        (1, 1, 1.0, 1.0, 1),
        (50, 1, 2.0, 2.0, 2),
        (1000, 1, 1.0, 1.0, 1),
    ],
    members=rows(
        "member_id group_id bio",
        *[(1, None, None), (2, 1, "  "), (3, 1, f" {'é' * 49} "), (None, 1, "x")],
        *[(4, 1, "x" * 50), (4, 1, "x"), (4, 2, None), (5, 1, "x" * 1000)],
    ),
)

register_example(
    "cohort_retention",
    [
        (JAN.date(), n, 4, retained, retained / 4)
        for n, retained in enumerate([4, 2] + [1] * 11)
    ],
    members=rows(
        "member_id group_id joined visited",
        *[(1, 1, later(-1, FEB), None), (1, 1, MAR, FEB), (2, 1, JAN, None)],
        *[(3, 1, JAN, later(-1)), (4, 1, JAN, datetime(2030, 1, 1)), (5, 1, None, MAR)],
    ),
)

register_example(
    "group_growth",
    [
        (1, JAN.date(), 2, 2, 0, None),
        (1, FEB.date(), 1, 3, 2, 0.5),
        (1, JULY.date(), 1, 4, 0, 1 / 3),
    ],
    members=rows(
        "member_id group_id joined",
        *[(1, 1, JAN), (1, 1, MAR), (2, 1, later(-1, FEB)), (3, 1, FEB), (3, 1, None)],
        *[(4, 1, JULY), (5, 1, None), (None, 1, MAR)],
    ),
)

register_example(
    "group_history",
    [
        (1, 1, None, "a", None, None, JAN, MAR, False),
        (1, 2, None, None, None, None, MAR, JULY, False),
        (1, 3, None, "a", None, None, JULY, None, True),
    ],
    groups=rows(
        "group_id city loaded_at",
        *[(1, "a", JAN), (1, None, FEB), (1, "b", FEB), (1, "a", FEB)],
        *[(1, None, MAR), (1, "a", JULY), (None, "a", JAN)],
    ),
)

register_example(
    "group_event_cadence",
    [
        (1, 4, date(2025, 12, 31), MAR.date(), 30.0, 59, 2),
        (2, 1, FEB.date(), FEB.date(), None, None, 1),
    ],
    events=rows(
        "event_id group_id event_status event_time",
        *[
            ("a", 1, "past", later(-1)),
            ("b", 1, "PAST", JAN),
            ("c", 1, "past", later(60)),
        ],
        *[("d", 1, "past", MAR), ("e", 1, "past", FEB), ("e", 1, "cancelled", FEB)],
        *[("f", 2, "past", FEB), ("f", None, "past", JAN), ("g", 2, "past", None)],
    ),
)

register_example(
    "membership_interest_match",
    [(1, 1, 2, 2, 1, 0.5), (1, 2, 2, 0, 0, None), (2, 1, 0, 2, 0, 0.0)],
    members=rows("member_id group_id", (1, 1), (1, 1), (1, 2), (2, 1), (None, 1)),
    members_topics=rows("member_id topic_id", (1, 7), (1, 7), (1, 9), (2, None)),
    groups_topics=rows("group_id topic_id", (1, 7), (1, 7), (1, 8), (2, None)),
)

register_example(
    "topic_reach",
    [(7, 2, 2, 2, 1), (8, 1, 0, 0, 0), (9, 0, 0, 1, 0)],
    members=rows("member_id group_id", (1, 1), (1, 2), (2, 2), (None, 3)),
    members_topics=rows(
        "member_id topic_id", (1, 7), (1, 7), (3, 7), (1, 9), (None, 6)
    ),
    groups_topics=rows("group_id topic_id", (1, 7), (2, 7), (2, 7), (3, 8), (None, 5)),
)

register_example(
    "topic_pairs",
    [(7, 8, 2, 3, 2, 2 * 4 / (3 * 2))],
    groups_topics=rows(
        "group_id topic_id",
        *[
            (1, 8),
            (1, 7),
            (2, 7),
            (2, 8),
            (3, 7),
            (3, 9),
            (3, 9),
            (4, 9),
            (5, None),
            (None, 9),
        ],
    ),
)

register_example(
    "underserved_topics",
    [("OSLO", rank, rank + 1, 1, 0, 1.0) for rank in range(1, 11)]
    + [("ROME", 1, 1, 1, 1, 0.5)],
    members=rows(
        "member_id city loaded_at",
        *[
            (1, "oslo ", JAN),
            (1, " ", FEB),
            (2, "Rome", JAN),
            (2, "Ulm", JAN),
            (3, None, JAN),
        ],
    ),
    members_topics=rows(
        "member_id topic_id", *((1, n) for n in range(1, 13)), (2, 1), (3, 1)
    ),
    groups=rows("group_id city", (1, "OSLO"), (2, "rome")),
    groups_topics=rows("group_id topic_id", (1, 1), (2, 1), (2, 1), (2, 2)),
)

register_example(
    "frequent_topic_sets",
    [
        *((ids, ids.count(",") + 1, 5, 0.5) for ids in ("2,10", "9,10", "2,9,10")),
        ("2,9", 2, 6, 0.6),
    ],
    members_topics=rows(
        "member_id topic_id",
        *((member, topic) for member in range(5) for topic in (10, 9, 2)),
        *((member, topic) for member in range(6, 10) for topic in (3, 4, 4)),
        *[(5, 2), (5, 9), (10, None), (None, 3), (None, 4)],
    ),
)

register_example(
    "revenue_rollup",
    [
        (
            grain,
            currency,
            "a",
            month,
            count,
            Decimal(maybe_revenue),
            Decimal(yes_revenue),
        )
        for grain, currency, month, count, maybe_revenue, yes_revenue in [
            ("month", "EUR", JAN.date(), 1, "0.03", 0),
            ("month", "EUR", None, 1, 0, 4),
            ("category", "EUR", None, 2, "0.03", 4),
            ("month", None, JAN.date(), 1, 1, 1),
            ("category", None, None, 1, 1, 1),
        ]
    ]
    + [
        ("currency", "EUR", None, None, 2, Decimal("0.03"), Decimal(4)),
        ("currency", None, None, None, 1, Decimal(1), Decimal(1)),
    ],
    groups=rows("group_id category_name", (1, None), (1, "b"), (1, "a")),
    events=rows(
        "event_id group_id fee_currency fee_amount maybe_rsvp_count yes_rsvp_count event_time",
        ("a", 1, "EUR", Decimal("0.01"), 3, None, later(-1, FEB)),
        ("b", 1, "EUR", Decimal(2), None, 2, None),
        ("c", 1, None, Decimal(1), 1, 1, JAN),
        ("free", 1, "EUR", Decimal(0), 1, 1, JAN),
        ("stray", 9, "EUR", Decimal(1), 1, 1, JAN),
    ),
)

register_example(
    "occupancy_by_price",
    [(None, False, 10, 3, 5 / 8, 9 / 8), (None, True, 1, 0, 0.0, 0.0)],
    groups=rows("group_id", (1,)),
    events=rows(
        "event_id group_id fee_amount rsvp_limit yes_rsvp_count",
        *(
            (str(rsvps), 1, None if rsvps % 2 else Decimal(0), 8, rsvps)
            for rsvps in range(1, 11)
        ),
        *[
            ("paid", 1, Decimal(1), 1, 0),
            ("open", 1, None, 0, 5),
            ("mute", 1, None, 5, None),
        ],
        ("stray", 9, None, 1, 1),
    ),
)

_BUSY_SLOTS = {(3, 23): (2, 4.0), (4, 0): (1, None)}
register_example(
    "event_time_slots",
    [
        (d, h, *_BUSY_SLOTS.get((d, h), (0, None)))
        for d in range(1, 8)
        for h in range(24)
    ],
    events=rows(
        "event_id event_time utc_offset yes_rsvp_count",
        *[
            ("a", JAN, -1, 4),
            ("a", JAN, -1, 6),
            ("b", JAN, -3600, None),
            ("c", JAN, 3599, None),
        ],
        *[("d", JAN, None, 1), ("e", None, 0, 1)],
    ),
)

register_example(
    "event_engagement_asof",
    [
        ("before", 1, None, None, 0.0),
        ("at", 1, JAN, 8, 12.5),
        ("mute", 1, JAN, 8, None),
        ("unsized", 1, FEB, None, 0.0),
        ("undated", 1, None, None, 0.0),
    ],
    groups=rows(
        "group_id members loaded_at",
        (1, 9, JAN),
        (1, 8, JAN),
        (1, None, JAN),
        (1, None, FEB),
    ),
    events=rows(
        "event_id group_id event_time maybe_rsvp_count",
        *[
            ("before", 1, later(-1), 1),
            ("at", 1, JAN, 1),
            ("mute", 1, later(-1, FEB), None),
        ],
        *[("unsized", 1, MAR, 1), ("undated", 1, None, 1)],
    ),
)

register_example(
    "top_venues_per_city",
    [("OSLO", n, n, 1, 2, 1 / 11) for n in range(1, 11)]
    + [("ROME", 1, 20, 1, 0, None)],
    venues=rows(
        "venue_id city", *((n, " Oslo") for n in range(12)), (20, "rome"), (21, " ")
    ),
    events=rows(
        "event_id venue_id maybe_rsvp_count",
        *((str(n), n, 2) for n in range(1, 12)),
        *[("a", 20, None), ("b", 21, 9)],
    ),
)

register_example(
    "venue_double_bookings",
    [("a", 1, JAN, 1), ("b", 1, later(60), 1), ("both", 1, later(59), 2)],
    events=rows(
        "event_id venue_id event_time duration event_status",
        *[
            ("a", 1, JAN, 60, "past"),
            ("a", 1, JAN, 999, "past"),
            ("b", 1, later(60), 60, "past"),
        ],
        *[("both", 1, later(59), 2, None), ("off", 1, JAN, 60, "Cancelled")],
        *[("instant", 1, JAN, 0, "past"), ("elsewhere", 2, JAN, 60, "past")],
    ),
)

register_example(
    "venue_heatmap",
    [
        (1, -1, 0, 2, 2, 3, 4.0),
        (16, -1, 0, 2, 2, 3, 4.0),
        (256, -1, 0, 1, 2, 3, 4.0),
        (256, -16, 0, 1, 0, 0, None),
    ],
    venues=rows(
        "venue_id lat lon rating loaded_at",
        *[(1, -0.001, 0.0, Decimal(4), JAN), (2, -0.0625, 0.0, Decimal(0), JAN)],
        *[
            (3, 5.0, 5.0, None, JAN),
            (3, 0.0, 0.0, None, FEB),
            (4, 90.5, 1.0, None, JAN),
        ],
    ),
    events=rows(
        "event_id venue_id maybe_rsvp_count", ("a", 1, 3), ("a", 2, 5), ("b", 1, None)
    ),
)

register_example(
    "venue_catchment",
    [(1, 1, 3), (2, 0, 0)],
    venues=rows("venue_id lat lon", (1, 0.0, 180.0), (2, 50.0, 8.0), (3, 0.0, 0.0)),
    members=rows(
        "member_id lat lon loaded_at",
        *(
            (member_id, 0.0, km / KM_PER_DEGREE - 180, JAN)
            for member_id, km in enumerate([0.999, 1.001, 1.999, 2.001])
        ),
        *[(0, None, None, FEB), (None, 0.0, 180.0, JAN)],
    ),
)

register_example(
    "venue_nearest_city",
    [(1, 5, 2 * KM_PER_DEGREE), (2, None, None)],
    venues=rows(
        "venue_id lat lon loaded_at",
        (1, 0.0, 179.0, JAN),
        (1, 0.0, 0.0, FEB),
        (2, None, 1.0, JAN),
    ),
    cities=rows(
        "city_id latitude longitude",
        *[(6, 0.0, -179.0), (5, 0.0, -179.0), (4, 0.0, 176.0), (None, 0.0, 179.0)],
    ),
)

register_example(
    "venue_duplicates",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), *((n, n, 1) for n in range(4, 9))],
    venues=rows(
        "venue_id venue_name lat lon",
        *(
            (venue_id, name, metres / 1000 / KM_PER_DEGREE, 9.0)
            for venue_id, name, metres in [
                *[(1, "Le Café", 0), (2, "LECAFÉ\t", 99), (3, "le\xa0café", 198)],
                *[(4, "Le Café", 299), (5, "Le Cafe", 0), (6, " ", 0), (7, "", 0)],
            ]
        ),
        (8, "Le Café", None, None),
    ),
)

register_example(
    "venue_hot_zones",
    [(64, 11519, 3, 64, 11519, 6), (65, -11520, 3, 64, 11519, 6)],
    venues=[
        {"venue_id": venue_id, "lat": lat, "lon": lon}
        for venue_id, (lat, lon) in enumerate(
            [(1.0, 179.99), (1.02, 180.0)] * 3
            + [(1.0, 179.98)] * 2
            + [(5.0, 5.0), (6.0, 6.0)]
        )
    ],
)


@pytest.fixture(scope="module")
def examples_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("examples")


def check(spark, name, base_dir):
    tables, expected = EXAMPLES[name]
    assert_same_rows(
        collect_tuples(REPORTS[name](spark, add_rows(Path(base_dir, name), **tables))),
        expected,
    )


@pytest.mark.parametrize("tables", ["examples_dir"])
@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(checks, name, tables):
    checks[name, tables].result()
