"""Compare sketch estimates and iterative graph scores with exact results."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from gatherlake.definitions import load_definition
from gatherlake.network.centrality import group_influence
from gatherlake.network.communities import group_communities
from gatherlake.scratch import IterationState
from gatherlake.sketches.distributions import (
    JOIN_KEYS,
    approx_hot_keys,
    approx_tenure_quantiles,
)
from tests.support import (
    FIRST_LOAD,
    add_rows,
    get_physical_plan,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create tables with enough distinct members to make sketches inexact, plus some edge cases."""
    rng = random.Random(1)
    visit_times = [
        None,
        *(FIRST_LOAD + timedelta(days=n) for n in range(40) if n != 20),
    ]
    members = [
        {
            "member_id": rng.choice([None, 7, *[rng.randrange(50_000)] * 60]),
            "group_id": rng.choice([None, 404, 1, 1, 1, 2, 3, 4]),
            "joined": FIRST_LOAD + timedelta(days=rng.randrange(-9000, 400)),
            "visited": rng.choice(visit_times),
        }
        for _ in range(80_000)
    ]
    groups = [
        {"group_id": n, "city_id": n % 2, "category_id": n // 2 or None}
        for n in range(1, 5)
    ]
    events = [{"group_id": 1, "venue_id": None}]
    data_dir = tmp_path_factory.mktemp("crowded")
    return add_rows(data_dir, members=members, groups=groups, events=events)


def assert_close_counts(estimates, exact):
    assert estimates == pytest.approx(exact, rel=0.05, abs=3)


@pytest.mark.parametrize("tables", ["crowded_dir", "awkward_dir"])
def test_tenure_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT group_id, list(tenure ORDER BY tenure) FROM (
                 SELECT group_id, DATE '2026-10-01' - max(joined)::DATE AS tenure FROM members_raw
                 WHERE member_id IS NOT NULL AND group_id IS NOT NULL AND joined IS NOT NULL
                 GROUP BY member_id, group_id)
             GROUP BY group_id ORDER BY group_id"""
    estimates = collect_tuples(approx_tenure_quantiles(spark, data_dir))
    for row, (group, tenures) in zip(estimates, run_sql(sql, data_dir)[1], strict=True):
        assert row[:2] == (group, len(tenures))
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = max(math.floor((quantile - 0.005) * len(tenures)), 1)
            assert (
                value
                in tenures[min_rank - 1 : math.ceil((quantile + 0.005) * len(tenures))]
            )


@pytest.mark.parametrize("tables", ["crowded_dir", "sample_dir"])
def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    hot_keys = {
        row[:2]: row[2:] for row in collect_tuples(approx_hot_keys(spark, data_dir))
    }
    for dataset, keys in JOIN_KEYS.items():
        for key in keys:
            sql = f"SELECT {key}, count(*) FROM {dataset}_raw WHERE {key} IS NOT NULL GROUP BY ALL"
            counts = dict(run_sql(sql, data_dir)[1])
            total = sum(counts.values())
            for value, count in counts.items():
                reported = hot_keys.pop((f"{dataset}_raw.{key}", value), None)
                assert count >= 0.005 * total if reported else count < 0.01 * total
                assert reported in (
                    None,
                    (total, pytest.approx(count, abs=0.005 * total)),
                )
    assert not hot_keys


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_influence_is_within_one_percent_of_exact_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = [
        (("member", m), g)
        for m, g, *_ in run_sql(load_definition("memberships"), data_dir)[1]
    ]
    index = {
        node: n
        for n, node in enumerate({endpoint for edge in edges for endpoint in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for member, group in edges:
        adjacency[index[member], index[group]] = adjacency[
            index[group], index[member]
        ] = 1
    degrees = adjacency.sum(axis=0)
    exact = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / degrees, [0.15] * len(index)
    )

    assert collect_tuples(group_influence(spark, data_dir)) == [
        (group, degrees[index[group]], pytest.approx(exact[index[group]], rel=0.01))
        for group in sorted({group for _, group in edges})
    ]


def test_recovers_planted_communities_despite_high_degree_members(spark, tmp_path):
    rng = random.Random(1)
    edges = [
        (member, 100 * (member % 4) + group)
        for member in range(400)
        for group in rng.sample(range(10), 3)
    ]
    edges += [(-1, group) for group in {group for _, group in edges}]
    edges += [(-2, 900), (-2, 900), (None, 901), (-3, None)]
    members = [{"member_id": member, "group_id": group} for member, group in edges]

    result = collect_tuples(
        group_communities(spark, add_rows(tmp_path, members=members))
    )

    planted = [
        (100 * c + group, 100 * c, 10, 101) for c in range(4) for group in range(10)
    ]
    assert result == [*planted, (900, 900, 1, 1)]
    with pytest.raises(RuntimeError, match="still rises"):
        group_communities(spark, str(tmp_path), max_passes=1)


def test_communities_have_high_modularity_on_sample_data(spark, sample_dir):
    communities = dict(
        collect_tuples(group_communities(spark, sample_dir), "group_id", "community_id")
    )
    counts_by_member = defaultdict(Counter)
    for member, group, *_ in run_sql(load_definition("memberships"), sample_dir)[1]:
        counts_by_member[member][communities[group]] += 1
    multi_group_counts = [
        counts for counts in counts_by_member.values() if counts.total() > 1
    ]
    volumes = sum(multi_group_counts, Counter())
    internal_weight = sum(
        n * (n - 1) / (c.total() - 1) for c in multi_group_counts for n in c.values()
    )
    expected_weight = sum(volume**2 for volume in volumes.values()) / volumes.total()
    assert (internal_weight - expected_weight) / volumes.total() > 0.4


def test_community_assignment_shuffles_once_by_member_and_is_independent_of_basket_threshold(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    members = [
        {"member_id": member, "group_id": 4 * (member % 3) + group}
        for member in range(60)
        for group in rng.sample(range(5), rng.randint(1, 4))
    ]
    data_dir = add_rows(tmp_path, members=members)
    plans = []
    original_advance = IterationState.advance
    expected = collect_tuples(group_communities(spark, data_dir, small_basket=2))

    def record_plan_and_advance(state, rows, **metrics):
        plans.append(get_physical_plan(rows))
        return original_advance(state, rows, **metrics)

    monkeypatch.setattr(IterationState, "advance", record_plan_and_advance)
    assert collect_tuples(group_communities(spark, data_dir)) == expected
    assert max(len(re.findall(r"Exchange .*member_id", plan)) for plan in plans) == 1
