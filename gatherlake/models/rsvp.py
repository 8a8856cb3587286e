"""Forecast an event's "yes" RSVP count."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import get_current_events, get_current_groups
from gatherlake.functions.times import DAY, epoch_seconds, timestamp
from gatherlake.models.features import linear_score, with_features
from gatherlake.operators.joins import skew_safe_join
from gatherlake.periods import QUARTER_START
from gatherlake.scratch import materialize
from gatherlake.sources.raw import RawTables

# ``novelty`` decays from 1 towards 0 as a group holds more events. It lets the model rely on group
# size and the RSVP limit during cold start, and on the group's event history later.
_FEATURES = {
    "past_turnout": "past_turnouts * novelty",
    "is_novel": "novelty",
    "novel_size": "novelty * IF(members > 0, ln(members), 0)",
    "novel_has_size": "novelty * int(members > 0)",
    "seats": "IF(rsvp_limit > 0, ln(rsvp_limit), 0)",
    "has_limit": "rsvp_limit > 0",
    "limited_past_turnout": "past_turnouts * novelty * int(rsvp_limit > 0)",
    "limited_novelty": "novelty * int(rsvp_limit > 0)",
    "is_paid": "paid",
    "past_paid": "past_paid_events * novelty",
    "on_weekend": "pmod(local_day + 3, 7) >= 5",
}


def rsvp_forecast(
    spark: SparkSession, raw_dir: str, *, cutoff: datetime = QUARTER_START
) -> DataFrame:
    """Predict "yes" RSVPs for events on or after ``cutoff``, training on earlier completed events.

    Fits a ridge regression to the log RSVP count. The back-transformed prediction approximates the
    median, which suits an absolute error metric. Group history uses only events before ``cutoff``.
    """
    raw = RawTables(spark, raw_dir)
    outcome_columns = ("event_status", "event_time", "yes_rsvp_count")
    events = get_current_events(
        raw, *outcome_columns, "group_id", "fee_amount", "rsvp_limit", "utc_offset"
    )
    has_label = F.expr("lower(event_status) = 'past' AND yes_rsvp_count >= 0")
    is_past = F.col("event_time") < timestamp(cutoff)
    local_time = epoch_seconds("event_time") + F.expr("coalesce(double(utc_offset), 0)")
    events = events.select(
        "event_id",
        "group_id",
        "rsvp_limit",
        F.expr("IF(fee_amount > 0, 1, 0) AS paid"),
        F.floor(local_time / DAY).alias("local_day"),
        (~is_past).alias("forecast"),
        F.when(has_label, F.col("yes_rsvp_count")).alias("actual_yes"),
        F.when(has_label & is_past, F.log1p("yes_rsvp_count")).alias("turnout"),
    ).filter("forecast OR turnout IS NOT NULL")
    examples = materialize(_with_group_history(events, raw), "events")
    examples = with_features(examples, _FEATURES)

    training_df = examples.filter("turnout IS NOT NULL")
    scoring_df = examples.filter("forecast")
    max_log_turnout = training_df.agg(F.max("turnout")).first()[0]
    if not max_log_turnout:
        return scoring_df.selectExpr("event_id", "actual_yes", "0D AS predicted_yes")
    model = LinearRegression(labelCol="turnout", regParam=0.001, solver="normal").fit(
        training_df
    )
    log_turnout = linear_score(_FEATURES, model.coefficients.toArray(), model.intercept)
    clipped = F.least(F.greatest(log_turnout, F.lit(0.0)), F.lit(max_log_turnout))
    predicted = F.expm1(clipped).alias("predicted_yes")
    return scoring_df.select("event_id", "actual_yes", predicted)


def _with_group_history(events: DataFrame, raw: RawTables) -> DataFrame:
    """Add the group's size and leave-one-out totals over its training events."""
    history = (
        events.filter("turnout IS NOT NULL")
        .groupBy("group_id")
        .agg(
            F.expr(
                "struct(count(*) AS n, sum(turnout) AS turnout, sum(paid) AS paid) AS record"
            )
        )
    )
    groups = history.join(get_current_groups(raw, "members"), "group_id", "full")
    return skew_safe_join(events, groups, ["group_id"], "left").selectExpr(
        *events.columns,
        "members",
        "record.turnout - coalesce(turnout, 0) AS past_turnouts",
        "record.paid - IF(forecast, 0, paid) AS past_paid_events",
        "1 / (1 + coalesce(record.n - IF(forecast, 0, 1), 0)) AS novelty",
    )
