"""Predict which new members will return to a group."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import MEMBERSHIP_KEY, get_current_groups
from gatherlake.functions.numbers import coalesce_false
from gatherlake.functions.text import lower_trimmed, upper_trimmed
from gatherlake.functions.times import timestamp
from gatherlake.models.features import linear_score, with_features
from gatherlake.operators.frames import drop_nulls
from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import materialize
from gatherlake.sources.raw import RawTables

TRAINING_CUTOFF = datetime(2026, 1, 1)
RETURN_AFTER_HOURS = 720

_FEATURES = {
    "is_active": "profile.status = 'active'",
    "lacks_status": "profile.status IS NULL",
    "has_bio": "profile.has_bio",
    "is_local": "profile.city = group_city",
    "lacks_city": "profile.city IS NULL OR group_city IS NULL",
    "group_rating": "IF(rating > 0, rating - 4, 0)",
    "is_rated": "rating > 0",
}


def member_return_model(
    spark: SparkSession, raw_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a member visits a group at least 30 days after joining it.

    Scores memberships starting on or after ``cutoff`` with a logistic regression on group and
    profile features. Only the earliest loaded profile is used, as later rows would leak the label.
    """
    raw = RawTables(spark, raw_dir)
    profile = F.struct(
        "loaded_at",
        lower_trimmed("member_status").alias("status"),
        coalesce_false(F.trim("bio") != "").alias("has_bio"),
        upper_trimmed("city").alias("city"),
    )
    has_returned = F.expr(
        f"max(visited) - min(joined) >= INTERVAL {RETURN_AFTER_HOURS} HOURS"
    )
    memberships = (
        drop_nulls(raw["members"], *MEMBERSHIP_KEY)
        .select(*MEMBERSHIP_KEY, "joined", "visited", profile.alias("profile"))
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            (F.min("joined") < timestamp(cutoff)).alias("is_past"),
            coalesce_false(has_returned).alias("returned"),
            F.min("profile").alias("profile"),
        )
    )
    groups = get_current_groups(raw, "city", "rating").select(
        "group_id", "rating", upper_trimmed("city").alias("group_city")
    )
    examples = materialize(
        skew_safe_join(memberships, groups, ["group_id"], "left"), "memberships"
    )
    examples = with_features(examples, _FEATURES).withColumn(
        "label", F.expr("double(returned)")
    )

    training_df = examples.filter("is_past")
    scoring_df = examples.filter("NOT is_past")
    base_rate = training_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        probability = F.lit(0.5 if base_rate is None else base_rate)
    else:
        model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(training_df)
        log_odds = linear_score(
            _FEATURES, model.coefficients.toArray(), model.intercept
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return scoring_df.select(
        *MEMBERSHIP_KEY, "returned", probability.alias("return_probability")
    )
