"""Trace raw loads, stored marts and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.marts import ALL_MARTS, EVENTS, GROUPS
from gatherlake.operators.frames import union_all
from gatherlake.periods import AS_OF
from gatherlake.plans.builds import build_exports
from gatherlake.plans.export import list_exported_files, read_exported_mart
from gatherlake.plans.refresh import refresh
from gatherlake.scratch import new_scratch_path
from gatherlake.sources.dialect import INPUT_DIALECT
from gatherlake.sources.raw import RawTables, landed_records
from gatherlake.sources.schemas import REFERENCE_DATASETS, DATASET_SCHEMAS
from gatherlake.sources.validation import CORRUPT_RECORD_COL, parse_records

_INCREMENTAL_DATASETS = [
    dataset for dataset in DATASET_SCHEMAS if dataset not in REFERENCE_DATASETS
]


def null_token_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count each null token per column of the landed files, to spot a real "NA" read as null."""
    records_df = landed_records(spark, raw_dir).filter("record_no != 0")

    def unpivot_fields(dataset: str) -> DataFrame:
        parsed_df = parse_records(
            records_df.filter(F.col("dataset") == dataset), DATASET_SCHEMAS[dataset]
        )
        well_formed_df = parsed_df.filter(F.isnull(CORRUPT_RECORD_COL))
        return well_formed_df.unpivot(
            "dataset", DATASET_SCHEMAS[dataset].names, "column_name", "text"
        )

    return (
        union_all(map(unpivot_fields, DATASET_SCHEMAS))
        .filter(f"{INPUT_DIALECT.nullified('text')} IS NULL")
        .groupBy("dataset", "column_name", F.expr("coalesce(text, '') AS spelling"))
        .agg(F.count("*").alias("fields"))
    )


def table_loads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the distinct load timestamps of each incremental raw table."""
    raw = RawTables(spark, raw_dir)
    load_dfs = (
        raw[name].selectExpr(f"'{name}_raw' AS table_name", "loaded_at")
        for name in _INCREMENTAL_DATASETS
    )
    return union_all(load_dfs).distinct()


def load_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the distinct load timestamps across all incremental raw tables."""
    raw = RawTables(spark, raw_dir)
    return union_all(
        raw[name].select("loaded_at") for name in _INCREMENTAL_DATASETS
    ).distinct()


def newest_event_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return all event versions ordered by ``updated`` descending, nulls first."""
    versions_df = RawTables(spark, raw_dir)["events"].select(
        "event_id", "updated", "loaded_at"
    )
    return versions_df.orderBy(F.desc_nulls_first("updated"))


def mart_sizes_by_step(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the group dimension's rows before creation, after one refresh and after a rerun."""
    raw = RawTables(spark, raw_dir)
    marts_dir = new_scratch_path(spark, "marts")
    count_dfs = []
    for step in ("missing", "created", "repeated"):
        if step != "missing":
            refresh(raw, marts_dir, AS_OF, marts=[GROUPS])
        groups_df = GROUPS.table(spark, marts_dir).read()
        count_dfs.append(
            groups_df.selectExpr(f"'{step}' AS step", "count(*) AS row_count")
        )
    return union_all(count_dfs)


def exported_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the event mart to CSV and read it back."""
    return read_exported_mart(
        spark, build_exports(spark, raw_dir, [EVENTS], AS_OF), EVENTS
    )


def export_listing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export all six marts and list the files with their sizes and timestamps."""
    return list_exported_files(spark, build_exports(spark, raw_dir, ALL_MARTS, AS_OF))
