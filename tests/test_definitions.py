"""Check that each job with a SQL definition matches it and has a scalable physical plan."""

import pytest

from gatherlake.analytics.topics import topic_reach
from gatherlake.definitions import load_definition, list_definitions
from gatherlake.reports import discover_reports
from tests.support import assert_matches_sql, get_physical_plan

REPORTS = discover_reports()
REPORTS_WITH_DEFINITIONS = [name for name in list_definitions() if name in REPORTS]

# These reports rebuild all six marts, each of which is also tested individually.
COMPOSITE_REPORTS = {"refresh_all", "freshness_report"}

# These reports have data-dependent control flow or must return rows even for empty input.
EMPTY_INPUT_REPORTS = [
    "event_time_slots",
    "export_topics_bridge",
    "frequent_topic_sets",
    "group_families",
    "members_text_profile",
    "membership_core",
    "raw_key_audit",
    "raw_orphan_audit",
    "refresh_events_analytics",
    "topic_roots",
    "topic_subtree_audience",
    "venue_catchment",
    "venue_duplicates",
    "venue_hot_zones",
    "venue_nearest_city",
]

CASES = [
    *((name, "awkward_dir") for name in REPORTS_WITH_DEFINITIONS),
    *(
        (name, "sample_dir")
        for name in REPORTS_WITH_DEFINITIONS
        if name not in COMPOSITE_REPORTS
    ),
    *((name, "empty_dir") for name in EMPTY_INPUT_REPORTS),
]


def check(spark, name, data_dir):
    result = REPORTS[name](spark, data_dir)
    plan = get_physical_plan(result)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan
    assert_matches_sql(result, load_definition(name), data_dir)


def test_topic_reach_matches_sql_when_pooling_members_of_groups_with_many_topics(
    spark, awkward_dir
):
    result = topic_reach(spark, awkward_dir, few_topics=3)
    assert_matches_sql(result, load_definition("topic_reach"), awkward_dir)
