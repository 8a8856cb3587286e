"""Read-only checks on how mart transformations and merges affect the data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import (
    get_current_events,
    get_current_groups,
    aggregate_venue_activity,
)
from gatherlake.marts import EVENTS, GROUPS, MEMBERS, VENUES, Mart
from gatherlake.marts.events import event_metrics
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.upsert import build_upsert_rows
from gatherlake.periods import AS_OF, QUARTER_START
from gatherlake.sources.raw import RawTables


def compare_marts(mart: Mart, stored_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Full outer join on the mart's keys, returning nullable ``stored`` and ``staged`` structs."""
    values = F.struct(*mart.updated, *mart.frozen)
    return stored_df.select(*mart.keys, values.alias("stored")).join(
        staged_df.select(*mart.keys, values.alias("staged")), list(mart.keys), "full"
    )


def preview_merge(mart: Mart, stored_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return each key's merge action and the differing columns the merge would update or ignore."""

    def list_changed_columns(columns: Sequence[str]) -> Column:
        changed_names = [
            F.expr(f"IF(stored.{c} <=> staged.{c}, NULL, '{c}')") for c in columns
        ]
        is_matched = F.expr("stored IS NOT NULL AND staged IS NOT NULL")
        return F.when(is_matched, F.concat_ws(",", *changed_names)).otherwise("")

    changed_columns = list_changed_columns(mart.updated)
    action = (
        F.when(F.isnull("stored"), "insert")
        .when(F.isnull("staged"), "keep")
        .when(changed_columns != "", "update")
        .otherwise("touch")
    )
    return compare_marts(mart, stored_df, staged_df).select(
        *mart.keys,
        action.alias("action"),
        changed_columns.alias("changed_columns"),
        list_changed_columns(mart.frozen).alias("ignored_columns"),
    )


def detect_drift(mart: Mart, stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Diff a stored mart against a rebuild: one row per differing key and column, as strings."""
    columns = mart.updated + mart.frozen
    stack_args = ", ".join(
        f"'{c}', string(stored.{c}), string(staged.{c})" for c in columns
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, stored_value, rebuilt_value)"
    return (
        compare_marts(mart, stored_df, rebuilt_df)
        .filter("stored IS DISTINCT FROM staged")
        .selectExpr(*mart.keys, stack_expr)
        .filter("stored_value IS DISTINCT FROM rebuilt_value")
    )


def merge_preview(
    spark: SparkSession, raw_dir: str, *, last_run: datetime = QUARTER_START
) -> DataFrame:
    """Dry-run the merge of groups loaded after ``last_run`` into the dimension as of that run."""
    stored_df = GROUPS.stage(
        RawTables(spark, raw_dir, loaded_through=last_run), last_run
    )
    staged_df = GROUPS.stage(RawTables(spark, raw_dir, loaded_after=last_run), last_run)
    return preview_merge(GROUPS, stored_df, staged_df)


def mart_drift(
    spark: SparkSession,
    raw_dir: str,
    *,
    marts_dir: str | None = None,
    first_run: datetime = QUARTER_START,
) -> DataFrame:
    """Find member dimension values that are stale because merges never update them.

    Checks the mart in ``marts_dir`` if given. Otherwise, simulates an initial run at ``first_run``
    followed by a merge of all rows.
    """
    rebuilt_df = MEMBERS.rebuilt(RawTables(spark, raw_dir), AS_OF)
    if marts_dir:
        stored_df = MEMBERS.table(spark, marts_dir).read()
    else:
        initial_df = MEMBERS.rebuilt(
            RawTables(spark, raw_dir, loaded_through=first_run), first_run
        )
        stored_df = build_upsert_rows(
            initial_df, rebuilt_df, MEMBERS.keys, MEMBERS.updated, AS_OF
        )
    return detect_drift(MEMBERS, stored_df, rebuilt_df)


def mart_type_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find event metrics that would overflow the mart's types, for "maybe" and "yes" RSVPs."""
    raw = RawTables(spark, raw_dir)
    events_df = get_current_events(
        raw,
        "fee_amount",
        "group_id",
        "maybe_rsvp_count",
        "rsvp_limit",
        "yes_rsvp_count",
    )
    violations = []
    for rsvp_type in ("maybe", "yes"):
        for name, value in event_metrics(f"{rsvp_type}_rsvp_count").items():
            target_type = EVENTS.columns[name].dataType
            violation = F.struct(
                F.lit(rsvp_type).alias("replies"),
                F.lit(name).alias("column_name"),
                value.cast("decimal(38,2)").alias("metric_value"),
            )
            overflows = F.abs(value) >= 10 ** (
                target_type.precision - target_type.scale
            )
            violations.append(F.when(overflows, violation))
    enriched_df = skew_safe_join(
        events_df, get_current_groups(raw, "members"), ["group_id"], "left"
    )
    return enriched_df.select("event_id", F.inline(F.array(*violations))).filter(
        "replies IS NOT NULL"
    )


def group_size_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile each group's declared size (the engagement denominator) with its member count."""
    raw = RawTables(spark, raw_dir)
    declared_df = get_current_groups(raw, "members").selectExpr("*", "true AS known")
    member_counts_df = (
        raw["members"]
        .filter("group_id IS NOT NULL")
        .groupBy("group_id")
        .agg(F.count_distinct("member_id").alias("counted"))
    )
    joined_df = declared_df.join(member_counts_df, "group_id", "full").fillna(
        0, ["counted"]
    )
    return joined_df.selectExpr(
        "group_id",
        "members AS declared",
        "counted",
        "members - counted AS difference",
        """CASE WHEN known IS NULL THEN 'unknown_group'
                WHEN members IS NULL THEN 'undeclared'
                WHEN members > counted THEN 'overstated'
                WHEN members < counted THEN 'understated'
                ELSE 'match' END AS verdict""",
    )


def venue_total_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measure how much event versions and duplicates inflate the venue mart's totals."""
    raw = RawTables(spark, raw_dir)
    joined_df = VENUES.stage(raw, AS_OF).join(
        aggregate_venue_activity(raw), "venue_id", "left"
    )
    return joined_df.fillna(0, ["event_count", "rsvps"]).selectExpr(
        "venue_id",
        "total_events_held AS mart_events",
        "total_rsvps_hosted AS mart_rsvps",
        "event_count AS true_events",
        "rsvps AS true_rsvps",
        "total_events_held - event_count AS excess_events",
    )
