"""Profile the raw tables' text columns and unenforced primary and foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import MEMBERSHIP_KEY
from gatherlake.functions.text import lower_trimmed
from gatherlake.operators.dedup import deduplicate_with_count
from gatherlake.operators.frames import drop_nulls, union_all, add_label_rows
from gatherlake.operators.sampling import sample_by_key
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import DATASET_SCHEMAS, TEXT

PRIMARY_KEYS = {
    "categories": ("category_id",),
    "cities": ("city_id",),
    "events": ("event_id",),
    "groups": ("group_id",),
    "groups_topics": ("group_id", "topic_id"),
    "members": ("member_id", "group_id"),
    "members_topics": ("member_id", "topic_id"),
    "topics": ("topic_id",),
    "venues": ("venue_id",),
}

# (child dataset, foreign key column, parent dataset); references the parent's first key column.
FOREIGN_KEYS = (
    ("members", "group_id", "groups"),
    ("events", "group_id", "groups"),
    ("groups_topics", "group_id", "groups"),
    ("events", "venue_id", "venues"),
    ("groups_topics", "topic_id", "topics"),
    ("members_topics", "topic_id", "topics"),
    ("topics", "main_topic_id", "topics"),
    ("members_topics", "member_id", "members"),
    ("groups", "organizer_member_id", "members"),
    ("groups", "city_id", "cities"),
    ("groups", "category_id", "categories"),
)


def raw_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting keys and the maximum rows per key for each raw table.

    Rows are compared by a 64-bit hash, so only keys and hashes are shuffled.
    """
    raw = RawTables(spark, raw_dir)

    def hash_rows(dataset: str) -> DataFrame:
        schema = DATASET_SCHEMAS[dataset]
        keys = PRIMARY_KEYS[dataset]
        key_aliases = (
            ["text_key"]
            if schema[keys[0]].dataType == TEXT
            else ["first_key", "second_key"]
        )
        # xxhash64 skips nulls, so follow each value with a null indicator.
        hash_args = ", ".join(f"{name}, {name} IS NULL" for name in schema.names)
        return raw[dataset].selectExpr(
            f"'{dataset}_raw' AS table_name",
            *(f"{key} AS {alias}" for key, alias in zip(keys, key_aliases)),
            " AND ".join(f"{key} IS NOT NULL" for key in keys) + " AS keyed",
            f"xxhash64({hash_args}) AS digest",
        )

    key_stats_df = (
        union_all(map(hash_rows, PRIMARY_KEYS))
        .groupBy("table_name", "text_key", "first_key", "second_key", "keyed")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(digest) != max(digest) AS conflicting"),
        )
    )
    return (
        add_label_rows(
            key_stats_df, "table_name", [f"{dataset}_raw" for dataset in PRIMARY_KEYS]
        )
        .groupBy("table_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies) FILTER (WHERE NOT keyed) AS null_key_rows"),
            F.expr("count_if(keyed) AS distinct_keys"),
            F.expr("count_if(keyed AND copies > 1) AS repeated_keys"),
            F.expr("count_if(keyed AND conflicting) AS conflicting_keys"),
            F.expr("max(copies) FILTER (WHERE keyed) AS max_rows_per_key"),
        )
        .fillna(0)
    )


def raw_orphan_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count null and orphaned values per foreign key, which mart joins drop or leave unmatched.

    Child and parent keys are combined in one aggregation, so each table is read once with no joins.
    """
    raw = RawTables(spark, raw_dir)

    def unpivot_keys(dataset: str) -> DataFrame:
        stack_rows = []
        for child, column, parent in FOREIGN_KEYS:
            if child == dataset:
                stack_rows.append(f"'{child}_raw.{column}', {column}, true")
            if parent == dataset:
                stack_rows.append(
                    f"'{child}_raw.{column}', {PRIMARY_KEYS[parent][0]}, false"
                )
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (child_column, id, is_child)"
        return raw[dataset].selectExpr(stack_expr)

    id_stats_df = (
        union_all(map(unpivot_keys, DATASET_SCHEMAS))
        .groupBy("child_column", "id")
        .agg(
            F.expr("count_if(is_child) AS children"),
            F.expr("id IS NOT NULL AND every(is_child) AS dangling"),
        )
    )
    labels = [f"{child}_raw.{column}" for child, column, _ in FOREIGN_KEYS]
    return (
        add_label_rows(id_stats_df, "child_column", labels)
        .groupBy("child_column")
        .agg(
            F.expr("sum(children) AS row_count"),
            F.expr("sum(children) FILTER (WHERE id IS NULL) AS null_rows"),
            F.expr("sum(children) FILTER (WHERE dangling) AS orphan_rows"),
            F.expr("count_if(dangling) AS orphan_ids"),
        )
        .fillna(0)
    )


def members_text_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile how trimming, case normalization and defaults affect each membership text column."""
    text_columns = [
        field.name for field in DATASET_SCHEMAS["members"] if field.dataType == TEXT
    ]
    value_counts_df = (
        RawTables(spark, raw_dir)["members"]
        .unpivot([], text_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    normalized_df = value_counts_df.groupBy(
        "column_name", lower_trimmed("value").alias("cleaned")
    ).agg(
        F.expr("sum(copies) AS total"),
        F.expr("sum(copies) FILTER (WHERE trim(value) != value) AS padded"),
        F.expr("count(value) AS spellings"),
        F.expr("max(length(value)) AS longest"),
    )
    return (
        add_label_rows(normalized_df, "column_name", text_columns)
        .groupBy("column_name")
        .agg(
            F.expr("sum(total) FILTER (WHERE cleaned IS NULL) AS null_rows"),
            F.expr("sum(total) FILTER (WHERE cleaned = '') AS blank_rows"),
            F.expr("sum(padded) AS padded_rows"),
            F.expr("sum(spellings) AS distinct_values"),
            F.expr("count(cleaned) AS distinct_cleaned"),
            F.expr("max(longest) AS max_length"),
        )
        .fillna(0, ["null_rows", "blank_rows", "padded_rows", "distinct_values"])
    )


def dedup_venues(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deduplicate venues, keeping one arbitrary whole row per ID with its ``raw_rows`` count."""
    return deduplicate_with_count(
        RawTables(spark, raw_dir)["venues"], ["venue_id"], "raw_rows"
    )


def sample_memberships(
    spark: SparkSession, raw_dir: str, *, percent: float = 10, seed: int = 42
) -> DataFrame:
    """Sample memberships deterministically by key, so duplicate rows do not bias the sample."""
    keys_df = drop_nulls(RawTables(spark, raw_dir)["members"].select(*MEMBERSHIP_KEY))
    # The sampling predicate depends only on the key, so Spark pushes it down before the shuffle.
    counts_df = keys_df.groupBy(*MEMBERSHIP_KEY).agg(F.count("*").alias("raw_rows"))
    return sample_by_key(counts_df, MEMBERSHIP_KEY, percent, seed)
