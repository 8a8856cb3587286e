"""Tests for the incremental cycle from landed files to marts, and for publishing the marts."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from gatherlake.marts import ALL_MARTS, MEMBERS
from gatherlake.plans.cycle import run_incremental_cycle
from gatherlake.plans.publish import publish, profile_published_columns
from gatherlake.plans.refresh import refresh
from gatherlake.sources.raw import RawTables
from tests.support import add_rows, land_file, record, collect_tuples

NOON = datetime(2026, 2, 1, 12)


def test_late_arriving_group_backfills_dependent_rows(spark, tmp_path):
    def run_cycle(offset_minutes, landed_at, **datasets):
        for dataset, values in datasets.items():
            file = tmp_path / f"in/{dataset}_{offset_minutes}.csv.gz"
            land_file(file, [record(dataset, **values), "too,short"], landed_at)
        dirs = (str(tmp_path / name) for name in ("in", "lake", "exports"))
        report_df = run_incremental_cycle(
            spark, *dirs, NOON + timedelta(minutes=offset_minutes)
        )
        return collect_tuples(report_df.filter("row_count > 0").drop("run_at"))

    member = {
        "member_id": 1,
        "group_id": 7,
        "bio": "hi",
        "joined": "2026-01-29 10:00:00",
    }
    first_report = run_cycle(0, NOON, members=member, venues={"venue_id": 3})
    second_report = run_cycle(
        15, NOON - timedelta(days=20), groups={"group_id": 7, "members": 40}
    )

    assert first_report == [
        ("agg_venue_geomarketing", 1, 0, 0, 1, 0),
        ("dim_members", 1, 0, 0, 1, 1),
    ]
    assert second_report == [
        ("agg_venue_geomarketing", 0, 1, 0, 1, 0),
        ("dim_groups", 1, 0, 0, 1, 40),
        ("dim_members", 0, 0, 1, 1, 1),
        ("fact_membership_engagement", 1, 0, 0, 1, 3),
    ]
    assert list(tmp_path.glob("exports/dim_topics_bridge/*.csv.gz"))


@pytest.fixture
def marts_dir(spark, tmp_path):
    members = [
        {
            "member_id": member_id,
            "city": city,
            "bio": city,
            "joined": datetime(1970, 1, 3),
        }
        for member_id, city in enumerate([None, "", "na"], start=1)
    ]
    raw_tables = RawTables(spark, add_rows(tmp_path, members=members))
    refresh(raw_tables, str(tmp_path / "marts"), datetime(1970, 1, 11, 23))
    return str(tmp_path / "marts")


def test_publishes_plain_parquet_with_expected_schema_and_control_totals(
    spark, marts_dir, tmp_path
):
    destination = str(tmp_path / "published")
    publish(spark, marts_dir, destination)
    publish(spark, marts_dir, destination, [MEMBERS])

    table = pq.read_table(f"{destination}/dim_members").sort_by("member_id")
    profile_df = profile_published_columns(spark, destination)

    assert table.column_names == MEMBERS.schema.names
    assert table["city"].to_pylist() == [None, "", "NA"]
    assert profile_df.count() == sum(len(mart.schema) for mart in ALL_MARTS)
    profile_columns = (
        "column_no",
        "data_type",
        "row_count",
        "null_rows",
        "control_total",
    )
    assert collect_tuples(
        profile_df.filter("row_count > 0 OR control_total != 0"), *profile_columns
    ) == [
        (1, "bigint", 3, 0, Decimal(6)),
        (2, "string", 3, 0, Decimal(3 * len("Anonymous Member"))),
        (3, "string", 3, 1, Decimal(2)),
        (4, "string", 3, 3, Decimal(0)),
        (5, "string", 3, 0, Decimal(3 * len("unknown"))),
        (6, "date", 3, 0, Decimal(6)),
        (7, "boolean", 3, 0, Decimal(1)),
        (8, "timestamp_ntz", 3, 0, Decimal(30)),
    ]


def test_failed_publish_preserves_previous_output(spark, marts_dir, tmp_path):
    destination = str(tmp_path / "published")
    publish(spark, marts_dir, destination, [MEMBERS])
    # Corrupt the mart's Parquet files to make the next publish fail.
    for file in tmp_path.glob("marts/dim_members/**/*.parquet"):
        file.write_bytes(b"no table")

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish(spark, marts_dir, destination, [MEMBERS])

    assert pq.read_table(f"{destination}/dim_members").num_rows == 3
