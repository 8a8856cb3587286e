"""Test the marts' column transformations on handwritten rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from gatherlake.marts import (
    BRIDGE,
    EVENTS,
    GROUPS,
    MEMBERS,
    MEMBERSHIPS,
    VENUES,
    EventMart,
)
from gatherlake.periods import AS_OF
from gatherlake.sources.raw import RawTables
from tests.support import add_rows, collect_tuples

LATER = datetime(2026, 2, 1)


@pytest.fixture
def staged(spark, tmp_path):
    def stage_mart(mart, **tables):
        return mart.stage(RawTables(spark, add_rows(tmp_path, **tables)), AS_OF)

    return stage_mart


def test_group_takes_all_columns_from_latest_load(staged):
    groups = [
        {"group_id": 1, "group_name": "old", "city": "Oslo", "organizer_name": "Ana"},
        {"group_id": 1, "group_name": "new", "loaded_at": LATER},
        {"group_id": None, "group_name": "keyless"},
    ]
    result = collect_tuples(
        staged(GROUPS, groups=groups), "group_name", "city_name", "organizer_name"
    )
    assert result == [("new", None, "Sin asignar")]


def test_member_text_is_trimmed_of_spaces_only(staged):
    members = [
        {"member_id": 1, "member_name": "  ", "bio": "  ", "member_status": "Active "},
        {"member_id": 2, "bio": "\t", "city": " ÿß\xa0 "},
        {"member_id": 3, "member_name": "A", "city": "ß" * 150},
    ]
    columns = ("member_id", "member_name", "city", "member_status", "has_bio", "misfit")
    assert collect_tuples(staged(MEMBERS, members=members), *columns) == [
        (1, "", None, "active ", False, None),
        (2, "Anonymous Member", "ŸSS\xa0", "unknown", True, None),
        (3, "A", "S" * 300, "unknown", False, None),
    ]


def test_member_deduplication_orders_by_joined_desc_nulls_first(staged):
    members = [
        {"member_id": 1, "member_name": "dated", "joined": datetime(2017, 1, 1)},
        {"member_id": 1, "member_name": "undated"},
        {
            "member_id": 2,
            "member_name": "late",
            "joined": datetime(2015, 1, 1),
            "loaded_at": LATER,
        },
        {
            "member_id": 2,
            "member_name": "recent",
            "joined": datetime(2015, 1, 1, 0, 0, 1),
        },
    ]
    result = collect_tuples(
        staged(MEMBERS, members=members), "member_name", "joined_date"
    )
    assert result == [("recent", date(2015, 1, 1)), ("undated", None)]


def test_tenure_counts_calendar_days_and_active_flag_requires_exact_status(staged):
    members = [
        {
            "member_id": 1,
            "group_id": 1,
            "joined": datetime(2026, 9, 30, 23, 59),
            "city": " a",
        },
        {
            "member_id": 2,
            "group_id": 1,
            "joined": datetime(2026, 10, 3),
            "member_status": "active",
        },
        {"member_id": 3, "group_id": 1, "member_status": "Active"},
        {"member_id": 4, "group_id": 404},
    ]
    result = staged(MEMBERSHIPS, members=members, groups=[{"group_id": 1}] * 2)
    assert collect_tuples(
        result, "member_id", "city_name", "days_since_joined", "is_active_member"
    ) == [
        (1, " A", 1, False),
        (2, None, -2, True),
        (3, None, None, False),
    ]


def test_event_metrics_round_half_away_from_zero_and_report_overflow(staged):
    def make_event(event_id, **columns):
        return {"event_id": str(event_id), "event_name": "", "group_id": 1, **columns}

    events = [
        make_event(
            1,
            duration=89,
            maybe_rsvp_count=12,
            fee_amount=Decimal("2.50"),
            rsvp_limit=-1,
        ),
        make_event(2, duration=90, fee_amount=Decimal("1.00"), rsvp_limit=5),
        make_event(3, duration=-150, maybe_rsvp_count=0, fee_amount=Decimal("-1.00")),
        make_event(4, maybe_rsvp_count=10, rsvp_limit=1),
    ]
    result = staged(EVENTS, events=events, groups=[{"group_id": 1, "members": 107}])
    assert collect_tuples(result, "event_id", *EVENTS.columns.names[-5:], "misfit") == [
        ("1", 1, 30, Decimal("11.22"), True, 0, None),
        ("2", 2, None, None, True, None, None),
        ("3", -3, 0, 0, False, 0, None),
        ("4", None, 0, Decimal("9.35"), False, None, "rsvp_occupancy_rate=1000.00"),
    ]


def test_event_ignores_denormalized_names_and_invalid_versions(staged):
    valid_event = {
        "event_id": "e",
        "event_name": "a",
        "group_id": 1,
        "updated": datetime(2026, 1, 1),
    }
    events = [
        valid_event | {"group_name": "copy", "venue_id": 404, "venue_name": "copy"},
        valid_event | {"group_id": 404, "updated": LATER},
        valid_event | {"event_name": None, "updated": LATER},
    ]
    result = staged(
        EVENTS, events=events, groups=[{"group_id": 1, "group_name": "own"}]
    )
    assert collect_tuples(result, "event_name", "group_name", "venue_name") == [
        ("a", "own", None)
    ]


def test_event_metrics_can_use_yes_rsvp_count(staged):
    event = {
        "event_id": "e",
        "event_name": "",
        "group_id": 1,
        "rsvp_limit": 8,
        "yes_rsvp_count": 2,
    }
    result = staged(
        EventMart("yes_rsvp_count"), events=[event], groups=[{"group_id": 1}]
    )
    assert collect_tuples(result, "rsvp_occupancy_rate") == [(25,)]


def test_bridge_uses_names_from_topics_table_without_truncating(staged):
    result = staged(
        BRIDGE,
        groups=[{"group_id": 1}],
        groups_topics=[
            {"group_id": 1, "topic_id": n, "topic_name": "copy"} for n in (1, 1, 2, 3)
        ],
        topics=[
            {"topic_id": 1, "topic_name": "é" * 255},
            {"topic_id": 2, "topic_name": "x" * 256},
        ],
    )
    assert collect_tuples(result, "topic_id", "topic_name", "misfit") == [
        (1, "é" * 255, None),
        (2, "x" * 256, "topic_name=" + "x" * 256),
    ]


def test_venue_totals_are_multiplied_by_latest_variant_row_count(staged):
    venues = [
        {"venue_id": 1, "venue_name": "old", "rating": Decimal("1.00")},
        {"venue_id": 1, "rating": Decimal("4.00")},
        {"venue_id": 1, "rating": Decimal("4.01"), "loaded_at": LATER},
        {"venue_id": 2, "venue_name": "unused"},
    ]
    events = [{"venue_id": 1, "event_id": "e"}, {"venue_id": 1, "maybe_rsvp_count": 5}]
    result = staged(VENUES, venues=venues, events=events)
    assert collect_tuples(result, "venue_name", *VENUES.updated) == [
        ("Establecimiento Privado/Virtual", 2, Decimal("4.01"), 10),
        ("unused", 0, None, 0),
    ]
