"""Recommend groups using item-based collaborative filtering on memberships.

The model is a ranked list of related groups for each group. A member's score for a candidate is its
maximum score across the groups they belong to. Only the top of each list therefore needs to be
read, whereas matrix factorisation would have to score every member against every group.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import MEMBERSHIP_KEY, get_membership_intervals
from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.functions.times import days_until, timestamp
from gatherlake.operators.dedup import top_n_per_key
from gatherlake.operators.frames import spread, union_all
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.overlaps import find_overlapping_pairs
from gatherlake.operators.running import add_running_sums
from gatherlake.operators.sets import SMALL_SET_THRESHOLD, compute_set_sizes
from gatherlake.periods import QUARTER_START
from gatherlake.scratch import materialize, new_scratch_path, write_with_metrics
from gatherlake.sources.raw import RawTables

HALF_LIFE_DAYS = 120

# Added to a group's size to down-weight overlaps based on a few members of a very small group.
SHRINKAGE = 10

_BLOCK = 10_000
_PAGE_SIZE = 16
# A member's candidates are ranked in salt buckets, with one bucket per this many groups joined.
_LOT = 100


def group_recommendations(
    spark: SparkSession,
    raw_dir: str,
    *,
    cutoff: datetime = QUARTER_START,
    picks: int = 10,
    small_basket: int = SMALL_SET_THRESHOLD,
) -> DataFrame:
    """Recommend ``picks`` new groups to each member who joined a group before ``cutoff``.

    Pair expansion is skipped for members of more than ``small_basket`` groups. This threshold does
    not affect the result.
    """
    intervals = get_membership_intervals(RawTables(spark, raw_dir)).filter(
        F.col("started") < timestamp(cutoff)
    )
    recency = F.pow(0.5, days_until("started", cutoff) / HALF_LIFE_DAYS).alias(
        "recency"
    )
    memberships, metrics = write_with_metrics(
        intervals.select(*MEMBERSHIP_KEY, recency),
        new_scratch_path(spark, "memberships"),
        count=F.count("*"),
        people=F.approx_count_distinct("member_id"),
    )
    estimated_rows = metrics["count"] + picks * metrics["people"]

    related, max_related_rows = _select_top_candidates(
        memberships, _score_related_groups(memberships, picks, small_basket), picks
    )
    candidates = union_all(
        [
            related.selectExpr("member_id", "next_group AS group_id", "size", "score"),
            _popular_groups(memberships, picks, estimated_rows),
            _with_basket_sizes(memberships).selectExpr(
                *MEMBERSHIP_KEY, "size", "true AS joined"
            ),
        ]
    )
    # Candidates far outnumber memberships, so salt and repartition them first to bound task size.
    salted_key = ["member_id", "lot"]
    salted = candidates.withColumn(
        "lot", F.expr(f"pmod(xxhash64(group_id), ceil(size / {_LOT}))")
    )
    scored = (
        spread(
            salted.drop("size"),
            *salted_key,
            work=max_related_rows + estimated_rows + metrics["count"],
        )
        .groupBy(*salted_key, "group_id")
        .agg(F.max("score").alias("score"), F.max("joined").alias("joined"))
        .filter("joined IS NULL")
    )
    order = desc_nulls_last("score") + asc_nulls_last("group_id")
    top_per_bucket = top_n_per_key(
        scored, salted_key, order, picks, "pick_rank"
    ).select(*MEMBERSHIP_KEY, "score")
    top_per_bucket = spread(top_per_bucket, "member_id", work=estimated_rows)
    ranked = top_n_per_key(top_per_bucket, ["member_id"], order, picks, "pick_rank")
    return ranked.select("member_id", "pick_rank", "group_id", "score")


def _score_related_groups(
    memberships: DataFrame, picks: int, small_basket: int
) -> DataFrame:
    """Score each group's related groups by member overlap, weighted by their membership recency.

    Among groups that overlap only through the same high-degree members, only those with the highest
    recency can be recommended. Such a member belongs to all of them or none, and any other member
    belongs to at most ``small_basket``.
    """
    avg_recency = memberships.groupBy(F.col("group_id").alias("next_group")).agg(
        F.round(F.avg("recency"), 9).alias("momentum")
    )
    pairs = find_overlapping_pairs(
        memberships,
        "group_id",
        "member_id",
        min_shared=2,
        best_partners=picks + small_basket,
        costs=avg_recency.selectExpr("next_group AS item", "-momentum AS cost"),
        small_basket=small_basket,
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, item_a, size_a, item_b, item_b, size_b, item_a) AS (group_id, size, next_group)",
        "shared",
    )
    scored = skew_safe_join(directed_pairs, avg_recency, ["next_group"]).selectExpr(
        "group_id", "next_group", f"shared / (size + {SHRINKAGE}) * momentum AS score"
    )
    # A large group may be related to every other group, so rank in score buckets to avoid skew.
    scored = materialize(scored, "follow-on-groups")
    with_sort_key = scored.selectExpr(
        "*", "struct(-score AS cost, next_group) AS order", "1 AS one"
    )
    score_bucket = F.floor(-8 * F.log(F.col("score") + 1e-30))
    ranked = add_running_sums(
        with_sort_key, ["group_id"], "order", score_bucket, place="one"
    )
    paged = ranked.selectExpr(*scored.columns, f"(place - 1) DIV {_PAGE_SIZE} AS page")
    return materialize(paged, "follow-on-pages")


def _with_basket_sizes(memberships: DataFrame) -> DataFrame:
    return skew_safe_join(
        memberships, compute_set_sizes(memberships, "member_id"), ["member_id"]
    )


def _select_top_candidates(
    memberships: DataFrame, related_groups: DataFrame, picks: int
) -> tuple[DataFrame, int]:
    """For each membership, select enough top related groups to include ``picks`` not yet joined.

    Returns the candidates and an upper bound on their row count.
    """
    last_pages = related_groups.groupBy("group_id").agg(
        F.max("page").alias("last_page")
    )
    groups = last_pages.join(
        compute_set_sizes(memberships, "group_id", "people"), "group_id"
    )
    max_page_sql = f"least(last_page, (size + {picks:d} - 1) DIV {_PAGE_SIZE})"
    # Salt the join: split a large group's members into blocks and replicate its pages per block.
    pages = skew_safe_join(
        _with_basket_sizes(memberships), groups, ["group_id"]
    ).selectExpr(
        *MEMBERSHIP_KEY,
        "size",
        f"pmod(xxhash64(member_id), ceil(people / {_BLOCK})) AS block",
        f"explode(sequence(0L, {max_page_sql})) AS page",
    )
    scratch_path = new_scratch_path(memberships.sparkSession, "wanted-pages")
    pages, metrics = write_with_metrics(pages, scratch_path, count=F.count("*"))
    join_keys = ["group_id", "page", "block"]
    max_rows = _PAGE_SIZE * metrics["count"]
    entries = skew_safe_join(
        pages.select(*join_keys).distinct(), related_groups, ["group_id", "page"]
    )
    pages, entries = (spread(df, *join_keys, work=max_rows) for df in (pages, entries))
    return pages.join(entries, join_keys), max_rows


def _popular_groups(memberships: DataFrame, picks: int, work: int) -> DataFrame:
    """Return the largest groups as a fallback, enough to leave each member ``picks`` new ones."""
    # Many groups have the same size, so use a hash to break ties and split them into buckets.
    bucket = F.expr("struct(-size AS size, pmod(xxhash64(group_id), 64) AS lot)")
    groups = compute_set_sizes(memberships, "group_id").withColumns(
        {"order": F.struct(bucket.alias("bucket"), "group_id"), "one": F.lit(1)}
    )
    ranking = add_running_sums(groups, [], "order", bucket, place="one").select(
        "group_id", "place"
    )
    # Repartition by block before exploding the ranks, because a member's group count is unbounded.
    required_ranks = (
        compute_set_sizes(memberships, "member_id")
        .selectExpr("*", f"size + {picks:d} AS needed")
        .selectExpr("*", f"explode(sequence(1, needed, {_BLOCK})) AS start")
        .transform(spread, "member_id", "start", work=work)
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_BLOCK - 1}, needed))) AS place",
        )
    )
    popular = skew_safe_join(required_ranks, ranking, ["place"])
    return popular.selectExpr(*MEMBERSHIP_KEY, "size", "1e-6 / place AS score")
