"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from gatherlake.marts import GROUPS, MEMBERS, MEMBERSHIPS
from gatherlake.operators.joins import skew_safe_join
from gatherlake.periods import AS_OF
from gatherlake.quality.raw_tables import sample_memberships
from gatherlake.sources.raw import RawTables
from gatherlake.trace.rows import venue_event_rows, venue_replies
from tests.support import get_physical_plan, settings

# Simulate a table too large to broadcast using only a few hundred thousand rows.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_partition_is_split_when_joining_aggregated_table(spark, how):
    skewed_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "hash(id) AS v"
    )
    aggregated_df = (
        spark.range(100_000).selectExpr("id DIV 2 AS k").groupBy("k").count()
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        skew_safe_df = (
            skew_safe_join(skewed_df, aggregated_df, ["k"], how).groupBy("k").max()
        )
        plain_df = skewed_df.join(aggregated_df, "k", how).groupBy("k").max()
        assert len(skew_safe_df.toArrow()) == len(plain_df.toArrow())
    assert "skew=true" in get_physical_plan(skew_safe_df)
    assert "skew=true" not in get_physical_plan(plain_df)


@pytest.mark.parametrize("mart", [GROUPS, MEMBERS], ids=lambda mart: mart.name)
def test_dimension_partially_deduplicates_before_single_shuffle(
    spark, sample_dir, mart
):
    plan = get_physical_plan(mart.stage(RawTables(spark, sample_dir), AS_OF))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)


def test_staging_prunes_unused_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(MEMBERSHIPS.stage(RawTables(spark, sample_dir), AS_OF))
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]
    assert scanned_columns == [
        [
            "member_id",
            "city",
            "joined",
            "member_name",
            "member_status",
            "group_id",
            "loaded_at",
        ],
        ["group_id", "group_name", "loaded_at"],
    ]


@pytest.mark.parametrize("job", [venue_event_rows, venue_replies])
def test_venue_totals_scan_each_table_once(spark, sample_dir, job):
    assert get_physical_plan(job(spark, sample_dir)).count("FileScan") == 2


def test_sampling_runs_before_shuffle(spark, sample_dir):
    _, pre_shuffle_plan = get_physical_plan(
        sample_memberships(spark, sample_dir)
    ).split("Exchange")
    assert "xxhash64" in pre_shuffle_plan
