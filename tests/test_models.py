"""Test model accuracy on held-out data and behaviour with minimal training data."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import mean, median

import numpy as np
import pytest

from gatherlake.definitions import load_definition
from gatherlake.models.categories import group_category_model
from gatherlake.models.recommendations import (
    HALF_LIFE_DAYS,
    SHRINKAGE,
    group_recommendations,
)
from gatherlake.models.returns import member_return_model
from gatherlake.models.rsvp import rsvp_forecast
from gatherlake.models.segments import member_interest_segments
from gatherlake.operators.frames import ROWS_PER_TASK_CONF
from gatherlake.periods import QUARTER_START
from tests.support import add_rows, get_physical_plan, run_sql, settings, collect_tuples

LABELLED_EVENTS_SQL = """
    SELECT event_id, event_time >= TIMESTAMP '2026-07-01',
           if(lower(event_status) = 'past' AND yes_rsvp_count >= 0, yes_rsvp_count, NULL)
    FROM events_raw WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id
        ORDER BY updated DESC, loaded_at DESC, event_status, event_time, yes_rsvp_count) = 1"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_rsvp_forecast_covers_every_event_and_beats_median_baseline(
    spark, folder, sample_dir
):
    events = run_sql(LABELLED_EVENTS_SQL, folder)[1]

    forecast = collect_tuples(rsvp_forecast(spark, folder))

    assert [row[:2] for row in forecast] == sorted(
        (e, label) for e, held_out, label in events if held_out
    )
    assert all(0 <= predicted < float("inf") for *_, predicted in forecast)
    if folder == sample_dir:
        baseline = median(
            label
            for _, held_out, label in events
            if held_out is False and label is not None
        )
        labelled = [
            (label, predicted) for _, label, predicted in forecast if label is not None
        ]
        mae = mean(abs(label - predicted) for label, predicted in labelled)
        assert mae <= 0.7 * mean(abs(label - baseline) for label, _ in labelled)


def test_rsvp_forecast_has_no_target_leakage(spark, tmp_path):
    def make_event(event_id, month, rsvp_count):
        outcome = {"event_status": "past", "yes_rsvp_count": rsvp_count}
        time = datetime(2026, month, 1 + event_id % 28)
        return {
            "event_id": str(event_id),
            "group_id": event_id % 3,
            "event_time": time,
            **outcome,
        }

    def get_predictions(rsvp_count):
        events = [make_event(n, 1, 5 + n % 7) for n in range(30)]
        events += [make_event(n, 8, rsvp_count) for n in (31, 34)]
        data_dir = add_rows(tmp_path / str(rsvp_count), events=events)
        return [
            value
            for (value,) in collect_tuples(
                rsvp_forecast(spark, data_dir), "predicted_yes"
            )
        ]

    assert get_predictions(0) == pytest.approx(get_predictions(900))


def test_return_model_covers_every_membership_and_meets_auc_threshold(
    spark, folder, sample_dir
):
    holdout = {
        (member, group): (joined, visited is not None and (visited - joined).days >= 30)
        for member, group, joined, visited in run_sql(
            load_definition("memberships"), folder
        )[1]
        if joined and joined.year >= 2026
    }

    scored = collect_tuples(member_return_model(spark, folder))

    assert [row[:3] for row in scored] == sorted(
        (*key, label) for key, (_, label) in holdout.items()
    )
    assert all(0 <= row[3] <= 1 for row in scored)
    if folder == sample_dir:
        mature = [row for row in scored if holdout[row[:2]][0] < QUARTER_START]
        pos_scores, neg_scores = (
            np.array([r[3] for r in mature if r[2] is label]) for label in (True, False)
        )
        assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= 0.7


def test_category_model_predicts_known_categories_accurately(spark, folder, sample_dir):
    sql = """SELECT group_id, category_id, category_id IS NOT NULL AND created < DATE '2025-07-01'
             FROM groups_raw WHERE group_id IS NOT NULL QUALIFY row_number() OVER (
                 PARTITION BY group_id ORDER BY loaded_at DESC, category_id, created) = 1"""
    groups = run_sql(sql, folder)[1]

    result = collect_tuples(group_category_model(spark, folder))

    assert [row[:2] for row in result] == sorted(
        row[:2] for row in groups if not row[2]
    )
    assert {row[2] for row in result} <= {
        category for _, category, is_train in groups if is_train
    }
    if folder == sample_dir:
        assert (
            mean(
                label == predicted
                for _, label, predicted in result
                if label is not None
            )
            >= 0.65
        )


def test_segments_report_centroid_distances_and_reduce_within_cluster_variance(
    spark, folder, sample_dir
):
    topics = defaultdict(set)
    for member, topic in run_sql(load_definition("followed_topics"), folder)[1]:
        topics[member].add(topic)

    result = collect_tuples(member_interest_segments(spark, folder))

    assert [row[:2] for row in result] == sorted(
        (m, len(ids)) for m, ids in topics.items()
    )
    all_topics = sorted(set().union(*topics.values()))
    vectors = np.array(
        [[(t in topics[m]) / n**0.5 for t in all_topics] for m, n, *_ in result]
    )
    segments, distances = (
        np.array([row[column] for row in result]) for column in (2, 3)
    )
    for segment in set(segments):
        cluster = vectors[segments == segment]
        assert 0 <= segment < 20
        assert distances[segments == segment] == pytest.approx(
            ((cluster - cluster.mean(0)) ** 2).sum(1)
        )
    topic_sets = [frozenset(topics[member]) for member, *_ in result]
    assert len(set(zip(topic_sets, segments))) == len(set(topic_sets))
    if folder == sample_dir:
        assert distances.sum() <= 0.9 * ((vectors - vectors.mean(0)) ** 2).sum()


def test_recommendations_fill_top_k_with_new_groups_and_beat_popularity_baseline(
    spark, folder, sample_dir
):
    train_groups, holdout = defaultdict(set), set()
    for member, group, joined, _ in run_sql(load_definition("memberships"), folder)[1]:
        if joined and joined < QUARTER_START:
            train_groups[member].add(group)
        elif joined:
            holdout.add((member, group))
    group_sizes = Counter(group for groups in train_groups.values() for group in groups)
    popular_groups = sorted(group_sizes, key=lambda group: (-group_sizes[group], group))

    recs = defaultdict(list)
    for member, *rec in collect_tuples(group_recommendations(spark, folder)):
        recs[member].append(rec)

    assert set(recs) <= set(train_groups)
    hits = Counter()
    for member, joined_groups in train_groups.items():
        eligible = [group for group in popular_groups if group not in joined_groups]
        ranks, groups, scores = (
            [rec[column] for rec in recs[member]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(eligible)) + 1))
        assert len(set(groups) & set(eligible)) == len(groups)
        assert scores == sorted(scores, reverse=True)
        for name, recommended in (("model", groups), ("popularity", eligible[:10])):
            hits[name] += sum(
                (member, g) in holdout for g in recommended if g != popular_groups[0]
            )
    if folder == sample_dir:
        assert hits["model"] >= 2.5 * hits["popularity"]


def test_models_handle_single_training_example(spark, tmp_path):
    train_time = datetime(2024, 1, 1)
    holdout_time = datetime(2026, 8, 1)
    past_event = {
        "event_id": "a",
        "event_time": train_time,
        "event_status": "past",
        "yes_rsvp_count": 4,
    }
    data_dir = add_rows(
        tmp_path,
        events=[past_event, {"event_id": "b", "event_time": holdout_time}],
        groups=[
            {"group_id": 1, "category_id": 2**40, "created": train_time},
            {"group_id": 2},
        ],
        members=[
            {"member_id": 1, "group_id": g, "joined": t}
            for g, t in ((1, train_time), (2, holdout_time))
        ],
        members_topics=[{"member_id": 1, "topic_id": 1}],
    )
    assert collect_tuples(rsvp_forecast(spark, data_dir)) == [
        ("b", None, pytest.approx(4))
    ]
    assert collect_tuples(group_category_model(spark, data_dir)) == [(2, None, 2**40)]
    assert collect_tuples(member_return_model(spark, data_dir)) == [(1, 2, False, 0)]
    assert collect_tuples(member_interest_segments(spark, data_dir)) == [(1, 1, 0, 0)]
    assert collect_tuples(group_recommendations(spark, data_dir)) == []


def test_recommendations_match_brute_force_regardless_of_basket_threshold(
    spark, tmp_path
):
    rng = random.Random(5)
    member_groups = {1: range(40), 2: range(40), 3: range(30, 46), 4: range(30, 46)}
    member_groups |= {
        member: rng.sample(range(46), member % 4 + 1) for member in range(5, 30)
    }
    members = [
        {
            "member_id": member,
            "group_id": group,
            "joined": QUARTER_START - timedelta(50 - group),
        }
        for member, groups in member_groups.items()
        for group in groups
    ]
    group_members = {
        g: {m for m, groups in member_groups.items() if g in groups} for g in range(46)
    }

    def compute_score(member, group):
        overlaps = [
            (len(group_members[g] & group_members[group]), len(group_members[g]))
            for g in member_groups[member]
        ]
        max_similarity = max(
            (count / (size + SHRINKAGE) for count, size in overlaps if count > 1),
            default=0,
        )
        return max_similarity * 0.5 ** ((50 - group) / HALF_LIFE_DAYS)

    expected = []
    for member, joined_groups in member_groups.items():
        ranked = sorted(
            (-compute_score(member, group), group)
            for group in set(group_members) - set(joined_groups)
        )
        expected += [
            (member, rank, group) for rank, (_, group) in enumerate(ranked[:3], start=1)
        ]
    data_dir = add_rows(tmp_path, members=members)
    for threshold in (4, 100):
        recs_df = group_recommendations(
            spark, data_dir, picks=3, small_basket=threshold
        )
        assert collect_tuples(recs_df.drop("score")) == expected


def test_candidates_are_repartitioned_by_row_count_before_buffering(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(7)
    joined = QUARTER_START - timedelta(9)
    members = [
        {"member_id": member, "group_id": group, "joined": joined}
        for member in range(100)
        for group in rng.sample(range(30), 6)
    ]
    data_dir = add_rows(tmp_path, members=members)
    expected = collect_tuples(group_recommendations(spark, data_dir))

    monkeypatch.setattr("gatherlake.models.recommendations._BLOCK", 7)
    monkeypatch.setattr("gatherlake.models.recommendations._LOT", 2)
    with settings(spark, {ROWS_PER_TASK_CONF: "400"}):
        recs_df = group_recommendations(spark, data_dir)

    union_parent = get_physical_plan(recs_df).partition("Union")[0].splitlines()[-2]
    exchange_match = re.search(
        r"Exchange hashpartitioning\(member_id.*, (\d+)\)", union_parent
    )
    assert int(exchange_match[1]) >= len(members) * 16 / 400
    assert collect_tuples(recs_df) == expected and len(expected) == 1000


def test_category_model_keeps_rare_term_in_large_vocabulary(spark, tmp_path):
    train_time = datetime(2024, 1, 1)
    words = " ".join(map("".join, product("abcdefghijklmnopqrstuvw", repeat=4)))
    groups = [
        {
            "group_id": category,
            "category_id": category,
            "created": train_time,
            "description": words,
        }
        for category in (1, 2)
    ]
    group_topics = [
        {"group_id": group, "topic_id": group % 2} for group in (1, 2, 3, 4)
    ]
    groups += [{"group_id": 3}, {"group_id": 4}]
    data_dir = add_rows(tmp_path, groups=groups, groups_topics=group_topics)
    assert collect_tuples(group_category_model(spark, data_dir)) == [
        (3, None, 1),
        (4, None, 2),
    ]


def test_segments_have_no_topic_id_collisions(spark, tmp_path):
    member_topics = [
        {"member_id": member, "topic_id": (member % 20) << 32} for member in range(60)
    ]
    result = member_interest_segments(
        spark, add_rows(tmp_path, members_topics=member_topics)
    )
    assert collect_tuples(result.groupBy("segment").max("squared_distance")) == [
        (n, 0) for n in range(20)
    ]
