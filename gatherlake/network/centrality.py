"""Group centrality measures on the bipartite graph of members and groups.

Memberships are materialized once; each iteration stores only one row per group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import materialize_memberships
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sets import compute_set_sizes
from gatherlake.scratch import IterationState
from gatherlake.sources.raw import RawTables

DAMPING = 0.85


def group_influence(
    spark: SparkSession, raw_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Compute each group's PageRank, scaled so that the mean score over all nodes is 1.

    Eliminating the member scores leaves ``score = base + M score`` for the groups, where ``M`` is
    non-negative with eigenvalues between 0 and the squared damping factor. These bounds allow
    Chebyshev acceleration, which needs about a quarter as many steps as power iteration. Once no
    residual exceeds ``tolerance * base``, every score's relative error is at most ``tolerance``.
    """
    memberships = materialize_memberships(RawTables(spark, raw_dir))
    state = IterationState(spark, "influence")
    reset_prob = 1 - DAMPING
    max_eigenvalue = DAMPING**2
    step_size = 2 / (2 - max_eigenvalue)
    spectral_radius = max_eigenvalue / (2 - max_eigenvalue)

    edges = skew_safe_join(
        memberships, compute_set_sizes(memberships, "member_id"), ["member_id"]
    )
    base = reset_prob + DAMPING * reset_prob * F.sum(1 / F.col("size"))
    initial_score = base / (1 - max_eigenvalue)
    groups, _ = state.advance(
        edges.groupBy("group_id").agg(
            F.count("*").alias("member_count"),
            base.alias("base"),
            initial_score.alias("score"),
            initial_score.alias("previous"),
        )
    )
    score = F.col("score")
    prev_score = F.col("previous")
    residual = F.expr("influence - score")
    momentum, is_first_iteration = 1.0, True
    while True:
        propagated = groups.drop("influence").join(
            _propagate(memberships, groups), "group_id"
        )
        groups, metrics = state.advance(
            propagated.select(
                "group_id",
                "member_count",
                "base",
                "influence",
                (F.abs(residual) / F.col("base")).alias("error"),
                (
                    prev_score + momentum * (score + step_size * residual - prev_score)
                ).alias("score"),
                score.alias("previous"),
            ),
            unsettled=F.count_if(F.col("error") > tolerance),
        )
        if not metrics["unsettled"]:
            return groups.select("group_id", "member_count", "influence")
        momentum = 1 / (
            1 - spectral_radius**2 * momentum / (2 if is_first_iteration else 4)
        )
        is_first_iteration = False


def _propagate(memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """Propagate scores from groups to members and back to compute each group's ``influence``."""
    updated_score = 1 - DAMPING + DAMPING * F.sum("share")
    group_contribs = groups.selectExpr("group_id", "score / member_count AS share")
    member_contribs = (
        skew_safe_join(memberships, group_contribs, ["group_id"])
        .groupBy("member_id")
        .agg((updated_score / F.count("*")).alias("share"))
    )
    incoming_contribs = skew_safe_join(memberships, member_contribs, ["member_id"])
    return incoming_contribs.groupBy("group_id").agg(updated_score.alias("influence"))


def membership_core(
    spark: SparkSession, raw_dir: str, *, min_groups: int = 3, min_people: int = 10
) -> DataFrame:
    """Flag the groups in the bipartite k-core and count their core members.

    The core is found by repeatedly removing members with fewer than ``min_groups`` groups and
    groups with fewer than ``min_people`` members, until no more can be removed.
    """
    memberships = materialize_memberships(RawTables(spark, raw_dir))
    state = IterationState(spark, "core")
    group_sizes = compute_set_sizes(memberships, "group_id", "member_count")
    core_groups = group_sizes.filter(F.col("member_count") >= min_people)
    prev_group_count = None
    while True:
        core_edges = skew_safe_join(memberships, core_groups, ["group_id"], "left_semi")
        core_members = compute_set_sizes(core_edges, "member_id").filter(
            F.col("size") >= min_groups
        )
        member_counts = compute_set_sizes(
            skew_safe_join(core_edges, core_members, ["member_id"], "left_semi"),
            "group_id",
        )
        eligible_groups = member_counts.filter(F.col("size") >= min_people)
        core_groups, metrics = state.advance(eligible_groups, groups=F.count("size"))
        if metrics["groups"] in (0, prev_group_count):
            return group_sizes.join(core_groups, "group_id", "left").selectExpr(
                "group_id",
                "member_count",
                "coalesce(size, 0) AS core_members",
                "size IS NOT NULL AS in_core",
            )
        prev_group_count = metrics["groups"]
