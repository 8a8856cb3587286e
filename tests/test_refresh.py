"""Tests for mart refreshes across runs: incremental loads, retries, sampling and exports."""

import math
import os
from datetime import datetime, timedelta
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from gatherlake.definitions import load_definition
from gatherlake.marts import (
    ALL_MARTS,
    BRIDGE,
    EVENTS,
    GROUPS,
    MEMBERS,
    MEMBERSHIPS,
    MembershipFact,
)
from gatherlake.marts.groups import GroupDimension
from gatherlake.operators.key_filter import MIN_BYTES_CONF
from gatherlake.plans.backfill import QUARTER_HOURLY, refresh_sampled
from gatherlake.plans.builds import export_marts
from gatherlake.plans.export import export_stored_marts
from gatherlake.plans.load import load_raw
from gatherlake.plans.monitor import freshness
from gatherlake.plans.refresh import SAMPLE_PERCENTS, refresh
from gatherlake.sources.lease import LeaseLostError, TableBusyError, exclusive
from gatherlake.sources.raw import RawTables
from gatherlake.trace.storage import export_listing
from tests.awkward import generate_edge_case_tables
from tests.support import (
    FIRST_LOAD,
    add_rows,
    assert_same_rows,
    land_file,
    record,
    run_sql,
    settings,
    collect_tuples,
)

RUN_TIMES = [datetime(2026, 2, 1) + timedelta(minutes=15 * step) for step in range(4)]


class Lake:
    """A test data lake that stores raw tables and marts under one directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.marts_dir = str(folder / "marts")

    def run(self, run_index, marts, new_rows=None, **options):
        """Append ``new_rows`` to the raw tables as of the run time, then refresh ``marts``."""
        load_metadata = {"loaded_at": RUN_TIMES[run_index]}
        tables = {
            name: rows if name == "topics" else [row | load_metadata for row in rows]
            for name, rows in (new_rows or {}).items()
        }
        raw = RawTables(self.spark, add_rows(self.folder, **tables))
        return refresh(
            raw, self.marts_dir, RUN_TIMES[run_index], marts=marts, **options
        )

    def rows(self, mart, *columns):
        return collect_tuples(mart.table(self.spark, self.marts_dir).read(), *columns)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


def test_refresh_updates_only_mutable_columns_and_is_idempotent(lake):
    group = {"group_name": "old", "city": "Oslo", "members": 3}
    lake.run(
        0, [GROUPS], {"groups": [group | {"group_id": 1}, group | {"group_id": 2}]}
    )
    changes = [{"group_id": 1, "group_name": "new", "city": "Rome"}, {"group_id": 3}]

    (report,) = lake.run(1, [GROUPS], {"groups": changes})

    assert (report.inserted, report.matched, report.untouched, report.row_count) == (
        1,
        1,
        1,
        3,
    )
    assert report.staged == 2
    assert lake.run(1, [GROUPS]) == [report]
    assert lake.rows(
        GROUPS, "group_name", "city_name", "total_members", "processed_at"
    ) == [
        ("new", "Oslo", None, RUN_TIMES[1]),
        ("old", "Oslo", 3, RUN_TIMES[0]),
        (None, None, None, RUN_TIMES[1]),
    ]
    assert [tuple(row) for row in freshness(lake.spark, lake.marts_dir).collect()] == [
        ("DIM_GROUPS", RUN_TIMES[1], 2),
        ("DIM_GROUPS", RUN_TIMES[0], 1),
    ]
    with pytest.raises(ValueError, match="which is after"):
        lake.run(0, [GROUPS])


def test_mart_larger_than_source_has_no_duplicate_keys(lake):
    groups = [
        {"group_id": group_id, "group_name": str(3**400 * group_id)}
        for group_id in range(500)
    ]
    links = [{"group_id": group_id, "topic_id": 7} for group_id in range(500)]
    lake.run(
        0,
        [BRIDGE],
        {"groups": groups, "groups_topics": links, "topics": [{"topic_id": 7}]},
    )

    with settings(lake.spark, {MIN_BYTES_CONF: "20000"}):
        (report,) = lake.run(1, [BRIDGE], {"groups_topics": links[:1]})

    assert (report.inserted, report.matched, report.untouched) == (0, 1, 499)


@pytest.mark.parametrize("large_from", ["0", str(2**40)], ids=["large", "small"])
def test_backdated_load_is_merged_regardless_of_table_size(lake, large_from):
    stale = {"loaded_at": RUN_TIMES[0] - timedelta(hours=5), "group_name": "stale"}
    with settings(lake.spark, {MIN_BYTES_CONF: large_from}):
        lake.run(
            0,
            [GROUPS],
            {"groups": [{"group_id": n, "group_name": "fresh"} for n in (1, 2)]},
        )
        add_rows(lake.folder, groups=[stale | {"group_id": n} for n in (2, 3)])
        (report,) = lake.run(1, [GROUPS])

    assert (report.staged, report.inserted, report.matched, report.untouched) == (
        2,
        1,
        1,
        1,
    )
    assert lake.rows(GROUPS, "group_id", "group_name", "processed_at") == [
        (1, "fresh", RUN_TIMES[0]),
        (2, "fresh", RUN_TIMES[1]),
        (3, "stale", RUN_TIMES[1]),
    ]


def test_run_without_new_rows_updates_only_venues(lake):
    new_rows = {
        "groups": [{"group_id": 1}],
        "members": [{"member_id": 1, "group_id": 1}],
        "events": [{"event_id": "e", "event_name": "", "group_id": 1}],
        "groups_topics": [{"group_id": 1, "topic_id": 1}],
        "topics": [{"topic_id": 1}],
        "venues": [{"venue_id": 1}],
    }
    lake.run(0, ALL_MARTS, new_rows)
    reports = lake.run(1, ALL_MARTS)
    assert [(r.inserted, r.matched, r.row_count) for r in reports] == [
        (0, 0, 1)
    ] * 5 + [(0, 1, 1)]


def test_membership_merge_does_not_reread_processed_files(lake):
    def make_member(group_id, day, name):
        joined = datetime(2026, 1, day)
        return {
            "member_id": 1,
            "group_id": group_id,
            "joined": joined,
            "member_name": name,
        }

    first_batch = {
        "groups": [{"group_id": 1}],
        "members": [make_member(1, 9, "a"), make_member(2, 8, "b")],
    }
    lake.run(0, [MEMBERS, MEMBERSHIPS], first_batch)
    (processed_file,) = (lake.folder / "members_raw.parquet").iterdir()
    file_stat = processed_file.stat()
    # Corrupt the file so that any attempt to read it fails.
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    second_batch = {"groups": [{"group_id": 2}], "members": [make_member(1, 3, "late")]}
    lake.run(1, [MEMBERS, MEMBERSHIPS], second_batch)

    assert lake.rows(MEMBERS, "member_name", "processed_at") == [("a", RUN_TIMES[1])]
    assert lake.rows(MEMBERSHIPS, "group_id", "member_name") == [(1, "a"), (2, "b")]


def test_overwritten_raw_table_is_fully_merged_and_supersedes_old_rows(lake):
    raw = RawTables(lake.spark, str(lake.folder))
    loads = [
        ((1, 2), "first", RUN_TIMES[0]),
        ((1,), "redone", FIRST_LOAD),
        ((2,), "added", FIRST_LOAD),
    ]
    for run_at, (group_ids, name, landed_at) in zip(RUN_TIMES, loads):
        groups = [
            record("groups", group_id=group_id, group_name=name)
            for group_id in group_ids
        ]
        land_file(lake.folder / "groups.csv.gz", groups, landed_at)
        load_raw(
            lake.spark, raw.root, raw.root, datasets=["groups"], append=name == "added"
        )
        refresh(raw, lake.marts_dir, run_at, marts=[GROUPS])
    assert lake.rows(GROUPS, "group_id", "group_name") == [(1, "redone"), (2, "added")]


@pytest.mark.parametrize("mart", [EVENTS, BRIDGE], ids=lambda mart: mart.name)
def test_incremental_merge_of_out_of_order_loads_matches_full_restaging(lake, mart):
    tables = generate_edge_case_tables(seed=2)
    expected = {}
    for run_index, run_at in enumerate(RUN_TIMES[:3]):
        new_rows = {name: tables[name][run_index::3] for name in mart.datasets}
        new_rows["groups"] = [
            g for g in tables["groups"] if (g["group_id"] or 0) % 3 == run_index
        ]
        raw = RawTables(lake.spark, add_rows(lake.folder, **new_rows))
        refresh(raw, lake.marts_dir, run_at, marts=[mart])

        get_key = itemgetter(*mart.keys)
        batch_keys = set(map(get_key, new_rows[mart.source]))
        for row in mart.rebuilt(raw, run_at).collect():
            expected_row = expected.setdefault(get_key(row), row.asDict())
            if get_key(row) in batch_keys:
                expected_row |= {
                    name: row[name] for name in (*mart.updated, "processed_at")
                }
    assert_same_rows(
        lake.rows(mart), [tuple(row.values()) for row in expected.values()]
    )


def test_writer_does_not_commit_after_losing_lease(lake):
    class LeaseLosingGroupDimension(GroupDimension):
        def enrich(self, df, raw, as_of):
            for lease_file in (lake.folder / "marts/_claims").iterdir():
                lease_file.unlink()
            return df

    lake.run(0, [GROUPS], {"groups": [{"group_id": 1}]})
    with pytest.raises(LeaseLostError):
        lake.run(1, [LeaseLosingGroupDimension()], {"groups": [{"group_id": 2}]})
    assert lake.rows(GROUPS, "group_id") == [(1,)]


def test_skipped_events_are_inserted_once_group_arrives_or_overflow_resolves(lake):
    event = {"event_name": "", "maybe_rsvp_count": 50}
    events = [
        event | {"event_id": event_id, "group_id": n}
        for event_id, n in (("big", 1), ("new", 2))
    ]
    (first_report,) = lake.run(
        0, [EVENTS], {"events": events, "groups": [{"group_id": 1, "members": 1}]}
    )
    lake.run(1, [EVENTS])
    rejected_rows = collect_tuples(EVENTS.table(lake.spark, lake.marts_dir).misfits())

    lake.run(
        2, [EVENTS], {"groups": [{"group_id": 1, "members": 100}, {"group_id": 2}]}
    )

    assert (first_report.rejected, first_report.row_count) == (1, 0)
    assert rejected_rows == [("big", "group_engagement_rate=5000.00")]
    assert lake.rows(EVENTS, "event_id", "group_engagement_rate") == [
        ("big", 50),
        ("new", 0),
    ]


def test_bridge_row_is_inserted_once_late_topic_arrives(lake):
    link = {"group_id": 1, "topic_id": 7}
    lake.run(0, [BRIDGE], {"groups": [{"group_id": 1}], "groups_topics": [link]})
    lake.run(1, [BRIDGE], {"topics": [{"topic_id": 7}]})
    assert lake.rows(BRIDGE, "topic_id", "processed_at") == [(7, RUN_TIMES[1])]


def test_failed_run_leaves_marts_readable_and_completes_on_retry(lake):
    class FailingMembershipFact(MembershipFact):
        def enrich(self, df, raw, as_of):
            error_expr = F.raise_error("made-up outage").cast("boolean")
            return (
                super()
                .enrich(df, raw, as_of)
                .withColumn("is_active_member", error_expr)
            )

    def make_batch(group_id):
        return {
            "groups": [{"group_id": group_id}],
            "members": [{"member_id": 1, "group_id": group_id}],
        }

    marts = [GROUPS, MEMBERSHIPS, BRIDGE]
    export_dir = lake.folder / "exports"
    lake.run(0, marts, make_batch(1))
    with pytest.raises(Exception, match="made-up outage"):
        lake.run(
            1,
            [GROUPS, FailingMembershipFact(), BRIDGE],
            make_batch(2),
            export_dir=str(export_dir),
        )
    assert lake.rows(MEMBERSHIPS, "group_id") == [(1,)]
    assert not export_dir.exists()

    reports = lake.run(1, marts, export_dir=str(export_dir))

    assert [(report.inserted, report.row_count) for report in reports] == [
        (1, 2),
        (1, 2),
        (0, 0),
    ]
    assert (
        lake.rows(GROUPS, "group_id")
        == lake.rows(MEMBERSHIPS, "group_id")
        == [(1,), (2,)]
    )
    assert list(export_dir.glob("dim_topics_bridge/*.csv.gz"))


def test_refresh_fails_while_another_job_holds_a_mart_lease(lake):
    with exclusive(lake.spark, lake.marts_dir, [EVENTS.name]), pytest.raises(
        TableBusyError
    ):
        lake.run(0, ALL_MARTS)


def test_full_run_merges_rows_skipped_by_sampled_run(lake):
    groups = [{"group_id": group_id} for group_id in range(50)]
    (sampled_report,) = lake.run(
        0, [GROUPS], {"groups": groups}, percents=SAMPLE_PERCENTS
    )
    (full_report,) = lake.run(1, [GROUPS])
    assert 0 < sampled_report.row_count < full_report.row_count == 50


def test_export_raises_on_missing_mart(lake):
    with pytest.raises(FileNotFoundError):
        export_stored_marts(lake.spark, lake.marts_dir, str(lake.folder / "exports"))


@pytest.fixture(scope="module")
def mart_sizes(sample_dir):
    return {
        mart.name: len(run_sql(load_definition(mart.name), sample_dir)[1])
        for mart in ALL_MARTS
    }


def test_sampled_runs_draw_independent_samples(spark, sample_dir, mart_sizes):
    def is_within_tolerance(count, total, fraction):
        return abs(count - total * fraction) <= math.ceil(
            5 * math.sqrt(total * fraction * (1 - fraction))
        )

    reports = refresh_sampled(spark, sample_dir).collect()

    assert len(reports) == 18
    for report in reports:
        fraction, num_runs = (
            SAMPLE_PERCENTS[report.mart] / 100,
            QUARTER_HOURLY.index(report.run_at) + 1,
        )
        assert report.staged == mart_sizes[report.mart]
        assert is_within_tolerance(report.merged, report.staged, fraction)
        assert is_within_tolerance(
            report.row_count, report.staged, 1 - (1 - fraction) ** num_runs
        )


def test_export_summary_matches_files_on_disk(spark, sample_dir, mart_sizes, tmp_path):
    (tmp_path / "unrelated.txt").touch()

    summary = collect_tuples(export_marts(spark, sample_dir, export_dir=str(tmp_path)))

    expected = []
    for mart in ALL_MARTS:
        sizes = [file.stat().st_size for file in tmp_path.glob(f"{mart.name}/*.csv.gz")]
        header = ",".join(mart.schema.names)
        expected.append(
            (mart.name, header, mart_sizes[mart.name], len(sizes), sum(sizes))
        )
    assert summary == sorted(expected)
    assert (tmp_path / "unrelated.txt").exists()


def test_export_listing_matches_file_metadata_and_logs_rejected_rows(
    spark, tmp_path, caplog
):
    event = {"event_id": "e", "event_name": "", "group_id": 1, "maybe_rsvp_count": 10}
    raw_dir = add_rows(tmp_path, events=[event], groups=[{"group_id": 1, "members": 1}])

    listing = (
        export_listing(spark, raw_dir)
        .withColumn("modified", F.unix_millis("modified"))
        .collect()
    )

    assert {file.mart for file in listing} == {mart.name for mart in ALL_MARTS}
    for file in listing:
        file_stat = os.stat(file.path.removeprefix("file:"))
        assert f"/{file.mart}/part-" in file.path
        assert (file.length, file.modified) == (
            file_stat.st_size,
            file_stat.st_mtime_ns // 10**6,
        )
    assert caplog.messages == ["events_analytics: 1 rows do not fit and were left out"]
