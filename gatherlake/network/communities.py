"""Community detection by modularity optimisation on the bipartite graph of members and groups.

Members and groups are both assigned to communities. Modularity is the fraction of edges within
communities, minus the fraction expected by chance (Barber, 2007). The group assignments determine
each member's best community and vice versa, so no pairwise group comparison is needed. As in the
Louvain method, merging whole communities alternates with reassigning individual groups.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatherlake.entities import materialize_memberships
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sets import SMALL_SET_THRESHOLD, compute_set_sizes
from gatherlake.scratch import IterationState, materialize
from gatherlake.sources.raw import RawTables

# Skip per-group reassignment while merges move more than this fraction of groups: it gains little.
_COARSENING = 0.5

_PEOPLE_PER_ROW = 1000


def group_communities(
    spark: SparkSession,
    raw_dir: str,
    *,
    min_gain: float = 0.001,
    max_passes: int = 200,
    small_basket: int = SMALL_SET_THRESHOLD,
) -> DataFrame:
    """Cluster groups into communities with more member overlap than expected by chance.

    Returns one row per non-empty group. ``community_id`` is the community's minimum group ID, and
    ``community_groups`` and ``community_members`` count its groups and distinct members. Stops once
    an iteration improves modularity by at most ``min_gain``, and raises ``RuntimeError`` if it does
    not converge within ``max_passes`` iterations.

    For members of more than ``small_basket`` groups, memberships are not shuffled to a single task.
    This threshold does not affect the result.
    """
    memberships = materialize_memberships(RawTables(spark, raw_dir))
    # Exclude single-group members: they inherit the group's community and only discourage moves.
    multi_group_members = compute_set_sizes(memberships, "member_id", "degree").filter(
        "degree > 1"
    )
    edges = materialize(
        skew_safe_join(memberships, multi_group_members, ["member_id"]), "ties"
    )
    merge_state = IterationState(spark, "merges")
    count_state = IterationState(spark, "homes")
    volume_state = IterationState(spark, "volumes")
    singletons = compute_set_sizes(edges, "group_id", "volume").withColumn(
        "community", F.col("group_id")
    )
    labels, num_edges = materialize(singletons, "communities"), edges.count()
    if not num_edges:
        return _summarise_communities(memberships, labels)
    member_arrays = _build_member_arrays(
        edges.filter(F.col("degree") <= small_basket), labels
    )
    skewed_edges = edges.filter(F.col("degree") > small_basket)
    skewed_edges = (
        None if skewed_edges.isEmpty() else materialize(skewed_edges, "active-ties")
    )

    def count_edges_by_member_community(labels: DataFrame, *columns: str) -> DataFrame:
        assignments = _assign_member_communities(
            member_arrays, skewed_edges, labels, num_edges
        )
        return count_state.advance(assignments.groupBy(*columns, "home").count())[0]

    prev_labels, prev_modularity = labels, -1.0
    excess_edges = F.expr(f"sum(inside - of_groups / {num_edges} * of_people)")
    for _ in range(max_passes):
        edge_counts = count_edges_by_member_community(labels, "community")
        volumes, metrics = volume_state.advance(
            _compute_community_volumes(edge_counts), excess=excess_edges
        )
        if (modularity := metrics["excess"] / num_edges) <= prev_modularity + min_gain:
            return _summarise_communities(
                memberships, labels if modularity > prev_modularity else prev_labels
            )
        prev_labels, prev_modularity = labels, modularity
        labels, metrics = merge_state.advance(
            _merge(edge_counts, volumes, labels, num_edges), moved=F.avg("moved")
        )
        if metrics["moved"] <= _COARSENING:
            candidates = count_edges_by_member_community(labels, "group_id", "volume")
            member_volumes, _ = volume_state.advance(
                candidates.groupBy("home").agg(F.sum("count").alias("mass"))
            )
            labels = _reassign_groups(candidates, member_volumes, num_edges)
        labels = materialize(labels, "communities")
    raise RuntimeError(f"The modularity still rises after {max_passes} passes")


def _build_member_arrays(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Collect each group's member IDs into bounded arrays that are cheap to join every iteration."""
    bucket = F.expr(f"pmod(xxhash64(member_id), ceil(volume / {_PEOPLE_PER_ROW}))")
    member_ids = F.sort_array(F.collect_list("member_id")).alias("people")
    member_arrays = (
        skew_safe_join(edges, labels, ["group_id"])
        .groupBy("group_id", bucket)
        .agg(member_ids)
    )
    return materialize(member_arrays.select("group_id", "people"), "rosters")


def _compute_community_volumes(edge_counts: DataFrame) -> DataFrame:
    """Compute each community's total group degree, total member degree and internal edge count."""
    stacked = edge_counts.selectExpr(
        "stack(2, community, count, 0L, IF(community = home, count, 0), home, 0L, count, 0L)"
        " AS (community, of_groups, of_people, inside)"
    )
    return stacked.groupBy("community").agg(
        *(F.sum(c).alias(c) for c in stacked.columns[1:])
    )


def _assign_member_communities(
    member_arrays: DataFrame,
    skewed_edges: DataFrame | None,
    labels: DataFrame,
    num_edges: int,
) -> DataFrame:
    """Label each edge with its group's ``community`` and its member's best community (``home``).

    Members in ``member_arrays`` are assigned with one shuffle by member. Those in ``skewed_edges``
    have too many groups for a window partition, so their edges are aggregated and joined back.
    """
    group_volumes = labels.groupBy("community").agg(F.sum("volume").alias("mass"))
    weighted_labels = skew_safe_join(labels, group_volumes, ["community"])
    negative_gain = F.expr(f"degree * (mass / {num_edges}) - count")
    best_community = F.min_by(
        "community", F.struct(negative_gain, F.xxhash64("member_id", "community"))
    )
    base_window = Window.partitionBy("member_id").orderBy("community")
    member_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    community_window = base_window.rangeBetween(Window.currentRow, Window.currentRow)
    assignments = (
        skew_safe_join(member_arrays, weighted_labels, ["group_id"])
        .select(*weighted_labels.columns, F.explode("people").alias("member_id"))
        .withColumns(
            {
                "degree": F.count("*").over(member_window),
                "count": F.count("*").over(community_window),
            }
        )
        .select(*labels.columns, best_community.over(member_window).alias("home"))
    )
    if skewed_edges is None:
        return assignments
    labelled_edges = skew_safe_join(skewed_edges, weighted_labels, ["group_id"])
    candidates = labelled_edges.groupBy(
        "member_id", "degree", "community", "mass"
    ).count()
    member_labels = candidates.groupBy("member_id").agg(best_community.alias("home"))
    return assignments.union(
        skew_safe_join(labelled_edges, member_labels, ["member_id"]).select(
            *assignments.columns
        )
    )


def _reassign_groups(
    candidates: DataFrame, member_volumes: DataFrame, num_edges: int
) -> DataFrame:
    """Assign each group to the community that maximises its observed minus expected edge count."""
    order = [F.expr(f"count - volume * (mass / {num_edges})").desc(), F.col("home")]
    best_candidates = keep_first_per_key(
        skew_safe_join(candidates, member_volumes, ["home"]), ["group_id"], order
    )
    return best_candidates.selectExpr("group_id", "volume", "home AS community")


def _merge(
    edge_counts: DataFrame, volumes: DataFrame, labels: DataFrame, num_edges: int
) -> DataFrame:
    """Merge each community into its highest-gain neighbour if that is larger, avoiding label swaps."""
    # Cross-community edge counts are symmetric, so keep one row per pair until computing the gain.
    pairs = (
        edge_counts.filter("community != home")
        .selectExpr(
            "least(community, home) AS a", "greatest(community, home) AS b", "count"
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("crossing"))
    )
    for side in "ab":
        side_volumes = volumes.drop("inside").toDF(
            side, f"groups_{side}", f"people_{side}"
        )
        pairs = skew_safe_join(pairs, side_volumes, [side])
    a, b = (f"{s}, struct(groups_{s} AS groups, people_{s} AS people)" for s in "ab")
    directed_pairs = pairs.selectExpr(
        "crossing", f"stack(2, {a}, {b}, {b}, {a}) AS (community, own, partner, other)"
    )
    expected_sql = f"own.groups / {num_edges} * other.people + own.people / {num_edges} * other.groups"
    gains = directed_pairs.selectExpr(
        "community",
        "partner",
        f"crossing - ({expected_sql}) AS gain",
        "(other.groups, partner) > (own.groups, community) AS larger",
    )
    best_merges = keep_first_per_key(
        gains.filter("gain > 0"), ["community"], [F.desc("gain"), F.col("partner")]
    )
    return skew_safe_join(
        labels, best_merges.filter("larger"), ["community"], "left"
    ).selectExpr(
        "group_id",
        "volume",
        "coalesce(partner, community) AS community",
        "int(partner IS NOT NULL) AS moved",
    )


def _summarise_communities(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each group's community ID and size; groups with no shared members are singletons."""
    group_stats = labels.groupBy("community").agg(
        F.min("group_id").alias("first_group"), F.count("*").alias("groups")
    )
    distinct_members = F.count_distinct("member_id").alias("people")
    member_counts = (
        skew_safe_join(memberships, labels, ["group_id"])
        .groupBy("community")
        .agg(distinct_members)
    )
    community_stats = group_stats.join(member_counts, "community")
    return (
        compute_set_sizes(memberships, "group_id")
        .join(
            skew_safe_join(labels, community_stats, ["community"]), "group_id", "left"
        )
        .selectExpr(
            "group_id",
            "coalesce(first_group, group_id) AS community_id",
            "coalesce(groups, 1) AS community_groups",
            "coalesce(people, size) AS community_members",
        )
    )
