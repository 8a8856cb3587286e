"""End-to-end CLI tests, from file ingestion to exports and reports."""

import pytest

from gatherlake import cli
from gatherlake.definitions import expand_includes
from gatherlake.periods import utc_now
from tests.support import add_rows, land_file, record, run_sql, collect_tuples


@pytest.fixture
def run(spark, tmp_path_factory, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session and reads its output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        cli.main(["--output", output_path, *map(str, args)])
        return spark.read.parquet(output_path)

    return run_command


def test_chain_command_builds_queryable_marts_from_landed_files(run, tmp_path):
    row_by_dataset = {
        "groups": {"group_id": 1, "members": 40},
        "members": {
            "member_id": 2,
            "group_id": 1,
            "bio": "hi",
            "joined": "2026-09-28 10:00:00",
        },
        "events": {
            "event_id": "e",
            "event_name": "Fête",
            "group_id": 1,
            "maybe_rsvp_count": 5,
        },
        "venues": {"venue_id": 3},
        "topics": {"topic_id": 4},
        "groups_topics": {"group_id": 1, "topic_id": 4},
    }
    for dataset, values in row_by_dataset.items():
        land_file(
            tmp_path / f"{dataset}.csv.gz", [record(dataset, **values), "too,short"]
        )
    chain_args = (
        "--inbox",
        tmp_path,
        "--lake",
        tmp_path,
        "--exports",
        tmp_path / "exports",
    )
    storage_args = ("--raw", tmp_path / "raw", "--marts", tmp_path / "marts")

    totals_df = run("chain", *chain_args, "--run-at", "2026-10-01")

    assert collect_tuples(totals_df) == [
        ("agg_venue_geomarketing", 1, 0),
        ("dim_groups", 1, 40),
        ("dim_members", 1, 1),
        ("dim_topics_bridge", 1, 1),
        ("events_analytics", 1, 5),
        ("fact_membership_engagement", 1, 3),
    ]
    cli.main(["superseded", *map(str, storage_args[2:])])
    published_df = run("publish", *storage_args[2:], "--tables", tmp_path / "tables")
    assert set(collect_tuples(published_df, "row_count")) == {(1,)}
    sql = "SELECT event_name, group_engagement_rate FROM events_analytics"
    assert collect_tuples(run("sql", *storage_args, sql)) == [("Fête", 12.5)]
    exports_df = run("export", *storage_args[2:], "--exports", tmp_path / "exports")
    assert collect_tuples(exports_df, "path", "length") == sorted(
        (f"file:{file}", file.stat().st_size)
        for file in tmp_path.glob("exports/*/*.csv.gz")
    )


def test_report_accepts_parameters_as_cli_options(run, sample_dir):
    result_df = run("report", "top_venues_per_city", "--raw", sample_dir, "--top", 2)
    assert set(collect_tuples(result_df, "venue_rank")) == {(1,), (2,)}


def test_report_timestamp_defaults_to_current_time(run, tmp_path):
    raw_dir = add_rows(tmp_path, groups=[{"group_id": 1}])
    started_at = utc_now()
    ((processed_at,),) = collect_tuples(
        run("report", "dim_groups", "--raw", raw_dir), "processed_at"
    )
    assert started_at <= processed_at <= utc_now()


def test_stream_drains_single_file_tables(run, sample_dir, tmp_path):
    totals_df = run(
        "stream", "venue_totals", "--raw", sample_dir, "--state", tmp_path, "--drain"
    )
    sql = expand_includes(
        "SELECT venue_id, true_events, true_rsvps FROM ({{venue_total_reconciliation}})"
    )
    assert collect_tuples(totals_df) == sorted(run_sql(sql, sample_dir)[1])


def test_event_with_numeric_overflow_is_reported_as_rejected(run, tmp_path):
    event = {"event_id": "e", "event_name": "", "group_id": 1, "maybe_rsvp_count": 10}
    raw_dir = add_rows(tmp_path, events=[event], groups=[{"group_id": 1, "members": 1}])

    report_df = run("refresh", "--raw", raw_dir, "--marts", tmp_path / "marts")

    assert collect_tuples(report_df.filter("rejected > 0"), "mart", "row_count") == [
        ("events_analytics", 0)
    ]
    assert collect_tuples(run("misfits", "--marts", tmp_path / "marts")) == [
        ("events_analytics", "e", "group_engagement_rate=1000.00")
    ]


@pytest.mark.parametrize("words", [[], ["report"], ["stream-mart"]])
def test_help_is_available(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*words, "--help"])
    assert "usage: gatherlake" in capsys.readouterr().out
