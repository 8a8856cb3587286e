"""Tests for streaming jobs under restarts, batch replays and out-of-order data."""

from datetime import datetime, timedelta

import pytest

from gatherlake.marts import BRIDGE, EVENTS, GROUPS, MEMBERSHIPS, VENUES
from gatherlake.plans.export import read_exported_mart
from gatherlake.plans.load import load_raw, summarize_loaded_files
from gatherlake.sources.inbox import Inbox
from gatherlake.sources.raw import RawTables
from gatherlake.streaming.base import await_all
from gatherlake.streaming.events import StatusLog, VenueTotals
from gatherlake.streaming.load import start_load_streams
from gatherlake.streaming.marts import STREAMED_MEMBERS, MartStream
from gatherlake.streaming.signups import (
    SignupsAfterAnnouncement,
    SignupSessions,
    SignupWindows,
)
from gatherlake.streaming.timeline import extend_timeline
from tests.support import add_rows, create_df, land_file, collect_tuples

MINUTES_PER_DAY = 24 * 60


def at(minutes):
    """Return a timestamp offset by ``minutes`` from a DST transition in the session time zone."""
    return datetime(2026, 3, 8, 2, 0) + timedelta(minutes=minutes)


def join(member_id, minutes, loaded=None, group=1):
    timestamps = {
        "joined": at(minutes),
        "loaded_at": at(minutes if loaded is None else loaded),
    }
    return {"member_id": member_id, "group_id": group, **timestamps}


@pytest.fixture
def replay(spark, tmp_path):
    """Return a runner that restarts and drains a stream after each batch of input files.

    The last micro-batch fails after it has been applied, which forces Spark to replay it.
    """

    def run(stream_factory, *batches):
        def create_stream():
            return stream_factory(
                RawTables(spark, str(tmp_path)), str(tmp_path / "state")
            )

        for new_rows in batches[:-1]:
            add_rows(tmp_path, **new_rows)
            create_stream().drain()
        add_rows(tmp_path, **batches[-1])
        failing_stream = create_stream()

        def apply_and_fail(batch):
            type(failing_stream).apply(failing_stream, batch)
            raise RuntimeError("made-up outage")

        failing_stream.apply = apply_and_fail
        with pytest.raises(Exception, match="made-up outage"):
            failing_stream.drain()
        create_stream().drain()
        return create_stream().result()

    return run


def make_mart_stream_factory(mart, **options):
    return lambda raw, state_dir: MartStream(
        raw, state_dir, mart, f"{state_dir}/marts", **options
    )


def test_member_stream_ignores_stale_rows_and_preserves_insert_only_columns(
    replay, tmp_path
):
    def make_member(member_id, minutes, name):
        return join(member_id, minutes, loaded=99) | {
            "member_name": name,
            "country": name,
        }

    result = replay(
        make_mart_stream_factory(STREAMED_MEMBERS),
        {"members": [make_member(1, 5, "newer"), make_member(2, 1, "older")]},
        {
            "members": [
                make_member(1, 1, "older"),
                make_member(2, 5, "newer"),
                make_member(None, 1, "nobody"),
            ]
        },
    )
    assert collect_tuples(result, "member_id", "member_name", "country") == [
        (1, "newer", "newer"),
        (2, "newer", "older"),
    ]
    written_tables = {
        file.parents[2].name for file in (tmp_path / "state").rglob("*.parquet")
    }
    assert written_tables == {"dim_members"}


def test_group_stream_preserves_insert_only_columns_from_first_batch(replay):
    def make_batch(minutes, text):
        columns = ("group_name", "category_name", "city", "country", "organizer_name")
        text_fields = dict.fromkeys(columns, text)
        return {
            "groups": [
                {
                    "group_id": 1,
                    "members": minutes,
                    "loaded_at": at(minutes),
                    **text_fields,
                }
            ]
        }

    result = replay(
        make_mart_stream_factory(GROUPS), make_batch(1, "old"), make_batch(2, "new")
    )
    assert collect_tuples(result.drop("processed_at")) == [
        (1, "new", "old", "old", "old", 2, None, "old")
    ]


def test_memberships_merge_on_composite_key(replay):
    groups = [{"group_id": 1}, {"group_id": 2}]
    result = replay(
        make_mart_stream_factory(MEMBERSHIPS, as_of=at(9 * MINUTES_PER_DAY)),
        {"groups": groups, "members": [join(1, 0), join(1, 0, group=2)]},
        {"members": [join(1, 4 * MINUTES_PER_DAY, group=2), join(1, 0, group=404)]},
    )
    assert collect_tuples(result, "group_id", "days_since_joined") == [(1, 9), (2, 5)]


def test_event_is_removed_when_latest_version_overflows(replay):
    def make_event(event_id, minutes, rsvp_count):
        rsvp_fields = {"rsvp_limit": 1, "maybe_rsvp_count": rsvp_count}
        return {
            "event_id": event_id,
            "event_name": "",
            "group_id": 1,
            "updated": at(minutes),
            **rsvp_fields,
        }

    initial = [
        make_event("grows", 1, 1),
        make_event("stays too big", 2, 10),
        make_event("shrinks", 1, 10),
    ]
    updates = [
        make_event("grows", 2, 10),
        make_event("stays too big", 1, 1),
        make_event("shrinks", 2, 1),
    ]
    batches = {"groups": [{"group_id": 1}], "events": initial}, {"events": updates}
    assert collect_tuples(
        replay(make_mart_stream_factory(EVENTS), *batches), "event_id"
    ) == [("shrinks",)]


def test_bridge_stream_deduplicates_pairs_and_refreshes_export(spark, replay, tmp_path):
    links = [{"group_id": 1, "topic_id": topic_id} for topic_id in (1, 2)]
    dimensions = {
        "groups": [{"group_id": 1}],
        "topics": [{"topic_id": 1}, {"topic_id": 2}],
    }
    export_dir = str(tmp_path / "exports")
    result = replay(
        make_mart_stream_factory(BRIDGE, export_dir=export_dir),
        dimensions | {"groups_topics": links[:1]},
        {"groups_topics": links * 2},
    )
    assert collect_tuples(result, "topic_id") == [(1,), (2,)]
    assert collect_tuples(
        read_exported_mart(spark, export_dir, BRIDGE)
    ) == collect_tuples(result)


def test_mart_stream_rejects_venue_summary(spark):
    with pytest.raises(ValueError, match="batch by batch"):
        make_mart_stream_factory(VENUES)(RawTables(spark, "raw"), "state")


def test_venue_change_retracts_event_from_previous_venue_totals(replay):
    def make_event(event_id, minutes, venue_id, rsvp_count):
        version = {"event_id": event_id, "updated": at(minutes)}
        return version | {"venue_id": venue_id, "maybe_rsvp_count": rsvp_count}

    venues = [{"venue_id": venue_id} for venue_id in (1, 1, 2, 3, None)]
    initial = [
        make_event("a", 1, 1, 5),
        make_event("b", 5, 1, 7),
        make_event("c", 1, 3, 1),
    ]
    updates = [
        make_event("a", 2, 2, None),
        make_event("b", 4, 2, 9),
        make_event("c", 2, None, 1),
    ] * 2
    result = replay(
        VenueTotals, {"venues": venues, "events": initial}, {"events": updates}
    )
    assert collect_tuples(result) == [(1, 1, 7), (2, 1, 0), (3, 0, 0)]


def test_late_version_corrects_adjacent_status_transitions(replay):
    def make_versions(event_id, **minutes_by_status):
        return [
            {"event_id": event_id, "updated": at(minute), "event_status": status}
            for status, minutes in minutes_by_status.items()
            for minute in minutes
        ]

    result = replay(
        StatusLog,
        {
            "events": make_versions("a", open=[1, 3])
            + make_versions("b", open=[1], past=[9 * MINUTES_PER_DAY])
        },
        {
            "events": make_versions("a", Off=[2], past=[2])
            + make_versions("b", Past=[2])
        },
    )
    assert collect_tuples(result) == [
        ("a", at(1), None, "open"),
        ("a", at(2), "open", "off"),
        ("a", at(3), "off", "open"),
        ("b", at(1), None, "open"),
        ("b", at(2), "open", "past"),
    ]


def test_windows_drop_duplicates_and_rows_more_than_a_week_late(replay):
    week = 7 * MINUTES_PER_DAY
    result = replay(
        SignupWindows,
        {"members": [join(1, 0), join(2, week), join(3, week + 1, loaded=week)]},
        {
            "members": [
                join(1, 0, week),
                join(4, 0, week),
                join(5, 15, week),
                join(6, -1, week),
            ]
        },
    )
    counts = {-45: 2, -30: 3, -15: 3, 0: 3, 15: 1} | {
        week - offset: 1 for offset in (45, 30, 15, 0)
    }
    assert collect_tuples(result) == [
        (at(start), at(start + 60), n) for start, n in counts.items()
    ]


def test_late_signup_merges_two_sessions(replay):
    result = replay(
        SignupSessions,
        {"members": [join(1, 0), join(1, 60), join(1, 91), join(2, 40), join(3, 7)]},
        {
            "members": [
                join(1, 30, 99),
                join(1, 0, 99),
                join(2, 10, 99),
                join(3, 7, 99, group=2),
            ]
        },
    )
    assert collect_tuples(result) == [
        (1, at(0), at(60), 3),
        (1, at(91), at(91), 1),
        (2, at(10), at(40), 2),
        (3, at(7), at(7), 2),
    ]


def test_signups_match_announcements_regardless_of_arrival_order(replay):
    def make_announcement(event_id, minutes, loaded):
        return {
            "event_id": event_id,
            "group_id": 1,
            "created": at(minutes),
            "loaded_at": at(loaded),
        }

    later = 5 * MINUTES_PER_DAY
    result = replay(
        SignupsAfterAnnouncement,
        {
            "events": [make_announcement("early", 10, 10)],
            "members": [join(1, 9), join(2, 20)],
        },
        {
            "events": [
                make_announcement("late", 0, later),
                make_announcement("unheard", later, later),
            ],
            "members": [
                join(3, 10, later),
                join(4, 2 * MINUTES_PER_DAY, later),
                join(5, 15, later, group=2),
            ],
        },
    )
    assert collect_tuples(result) == [
        ("early", 1, at(10), 3, at(10)),
        ("late", 1, at(0), 3, at(9)),
    ]


@pytest.mark.parametrize("stream", [SignupWindows, SignupSessions])
def test_out_of_order_signup_counts_are_independent_of_batch_size(
    spark, tmp_path, stream
):
    year = 365 * MINUTES_PER_DAY
    add_rows(tmp_path, members=[join(1, 2 * year), join(2, 0), join(2, 50)])
    add_rows(tmp_path, members=[join(3, year), join(1, 2 * year + 5), join(2, 0)])
    raw = RawTables(
        spark, add_rows(tmp_path, members=[join(2, 25), join(3, year), join(4, -year)])
    )

    def run_stream(max_files):
        job = stream(raw, str(tmp_path / f"state-{max_files}"), max_files)
        job.drain()
        return collect_tuples(job.result())

    per_file_result = run_stream(1)
    assert per_file_result == run_stream(1000)
    assert sum(row[-1] for row in per_file_result) == 7 * (
        4 if stream is SignupWindows else 1
    )


def test_extend_timeline_prunes_day_partitions_outside_time_range(spark, tmp_path):
    day = 60 * MINUTES_PER_DAY
    for run_index, second in enumerate([0, 6 * day, 7 * day + 5, 9 * day]):
        batch_df = create_df(spark, "second long", [(second,)])
        recent_df = extend_timeline(str(tmp_path), batch_df, run_index, reach=2 * day)
    assert collect_tuples(recent_df) == [(7 * day + 5, 2), (9 * day, 3)]
    assert {file.split("/")[-2] for file in recent_df.inputFiles()} == {
        "day=7",
        "day=9",
    }


def test_stream_ingests_each_file_once_into_table_shared_with_batch_loads(
    spark, tmp_path
):
    inbox_dir = tmp_path / "in"
    raw_dir = str(tmp_path / "raw")
    datasets = ["groups_topics", "topics"]
    land_file(tmp_path / "batch/groups_topics.csv.gz", ["1,ab,c,2"])
    for file_num in (1, 2):
        load_raw(
            spark,
            str(tmp_path / "batch"),
            raw_dir,
            datasets=datasets,
            append=file_num > 1,
        )
        # The second file is a month older than the first.
        records = ["1,NA,,2", "bad"] * file_num
        landed_at = at(-30 * MINUTES_PER_DAY * file_num)
        land_file(inbox_dir / f"groups_topics_{file_num}.csv.gz", records, landed_at)
        inbox = Inbox(spark, str(inbox_dir))
        state_dir = str(tmp_path / "state")
        await_all(
            start_load_streams(inbox, raw_dir, state_dir, datasets=datasets, drain=True)
        )

    assert collect_tuples(summarize_loaded_files(spark, raw_dir, datasets)) == [
        ("groups_topics.csv.gz", "groups_topics", 2, 0, 6),
        ("groups_topics_1.csv.gz", "groups_topics", 1, 2, 0),
        ("groups_topics_2.csv.gz", "groups_topics", 2, 4, 0),
    ]


def test_large_streamed_file_is_validated_and_written_by_multiple_tasks(
    spark, tmp_path
):
    land_file(
        tmp_path / "in/groups_topics.csv.gz", [f"{n},a,b,{n * n}" for n in range(500)]
    )
    inbox = Inbox(spark, str(tmp_path / "in"), bytes_per_task=500)
    datasets = ["groups_topics"]
    state_dir = str(tmp_path / "state")
    await_all(
        start_load_streams(
            inbox, str(tmp_path), state_dir, datasets=datasets, drain=True
        )
    )
    loaded_df = RawTables(spark, str(tmp_path))["groups_topics"]
    assert loaded_df.count() == 500 and len(loaded_df.inputFiles()) > 1
