"""Predict a group's category from its topics, name and description."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import get_current_groups, listed_topics
from gatherlake.functions.numbers import coalesce_false
from gatherlake.functions.times import timestamp
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import materialize, new_scratch_path, write_with_metrics
from gatherlake.sources.raw import RawTables

TRAINING_CUTOFF = datetime(2025, 7, 1)

# Sentinel term added to every group, so all categories are scored even if it has no other terms.
_COMMON_TERM = "#"


def group_category_model(
    spark: SparkSession, raw_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category for groups that are uncategorised or were created on or after ``cutoff``.

    Uses complement naive Bayes (Rennie et al., 2003) so that class imbalance does not bias
    predictions towards the few large categories. The model is a table of counts per term and
    category, and scoring joins against it, so there is no limit on vocabulary size.
    """
    terms = materialize(
        _extract_terms(RawTables(spark, raw_dir), cutoff), "group-terms"
    )
    term_counts = (
        terms.filter("known")
        .groupBy("term", F.col("category_id").alias("guess"))
        .count()
    )
    term_counts = materialize(term_counts, "term-counts")
    term_totals, metrics = write_with_metrics(
        term_counts.groupBy("term").agg(F.sum("count").alias("total")),
        new_scratch_path(spark, "term-totals"),
        smoothed=F.expr("coalesce(sum(total + 1), 0)"),
    )
    # A term scores the same in every category that lacks it, so keep only gains over that baseline.
    gains = skew_safe_join(term_counts, term_totals, ["term"]).selectExpr(
        "term", "guess", "ln((total + 1) / (total + 1 - count)) AS gain"
    )
    log_norms = term_counts.groupBy("guess").agg(
        F.log(metrics["smoothed"] - F.sum("count")).alias("rest")
    )

    scoring_terms = terms.filter("NOT known")
    doc_lengths = (
        skew_safe_join(scoring_terms, term_totals, ["term"], "left_semi")
        .groupBy("group_id")
        .count()
    )
    matches = skew_safe_join(scoring_terms, gains, ["term"])
    gain_sums = matches.groupBy("group_id", "guess").agg(F.sum("gain").alias("gain"))
    scored = skew_safe_join(
        skew_safe_join(gain_sums, log_norms, ["guess"]), doc_lengths, ["group_id"]
    )
    order = [F.expr("round(gain + count * rest, 9)").desc(), F.col("guess")]
    return (
        scoring_terms.filter(F.col("term") == _COMMON_TERM)
        .join(keep_first_per_key(scored, ["group_id"], order), "group_id", "left")
        .selectExpr("group_id", "category_id", "guess AS predicted_category_id")
    )


def _extract_terms(raw: RawTables, cutoff: datetime) -> DataFrame:
    """Return one row per group and distinct ``term``: its words, its topics and the sentinel."""
    is_training = coalesce_false(
        F.isnotnull("category_id") & (F.col("created") < timestamp(cutoff))
    )
    groups = get_current_groups(
        raw, "category_id", "created", "group_name", "description"
    )
    group_columns = ["group_id", "category_id", is_training.alias("known")]
    text = F.lower(F.concat_ws(" ", "group_name", "description"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
    topics = skew_safe_join(listed_topics(raw), groups, ["group_id"])
    return topics.select(*group_columns, F.expr("concat('#', topic_id) AS term")).union(
        groups.select(*group_columns, F.explode(F.array_append(words, _COMMON_TERM)))
    )
