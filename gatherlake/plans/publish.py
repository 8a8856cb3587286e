"""Publish the marts as plain, typed Parquet tables that any tool can read, and reconcile them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructField

from gatherlake.marts import ALL_MARTS, Mart
from gatherlake.operators.frames import union_all
from gatherlake.plans.backfill import QUARTERLY, RunTimes, read_raw_as_of
from gatherlake.plans.concurrency import run_jobs
from gatherlake.plans.export import read_mart
from gatherlake.plans.refresh import refresh
from gatherlake.scratch import new_scratch_path
from gatherlake.sources.files import write_table
from gatherlake.sources.schemas import BOOLEAN, TEXT


def publish(
    spark: SparkSession,
    marts_dir: str,
    destination: str,
    marts: Sequence[Mart] = ALL_MARTS,
) -> None:
    """Write only the current rows of each mart to ``<destination>/<mart>``.

    An existing table is replaced only after the new one has been fully written.
    """

    def write_mart(mart: Mart) -> None:
        write_table(read_mart(spark, marts_dir, mart), f"{destination}/{mart.name}")

    run_jobs(spark, write_mart, marts)


def profile_published_columns(
    spark: SparkSession, destination: str, marts: Sequence[Mart] = ALL_MARTS
) -> DataFrame:
    """Return each column's position, type, null count and ``control_total`` in the published files.

    The total sums numbers by value, strings by length, true as 1, and dates and timestamps as days
    since the Unix epoch.
    """

    def profile_mart(mart: Mart) -> DataFrame:
        published_df = spark.read.parquet(f"{destination}/{mart.name}")
        profile_sql = ", ".join(
            f"""struct('{mart.name}' AS mart, '{field.name}' AS column_name, {position} AS column_no,
                       '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
                       count(*) - count({field.name}) AS null_rows,
                       coalesce(sum({_control_value_expr(field)}), 0)::DECIMAL(38, 2) AS control_total)"""
            for position, field in enumerate(published_df.schema, start=1)
        )
        return published_df.selectExpr(f"array({profile_sql}) AS columns").selectExpr(
            "inline(columns)"
        )

    return union_all(run_jobs(spark, profile_mart, marts))


def publish_marts(
    spark: SparkSession, raw_dir: str, *, runs: RunTimes = QUARTERLY
) -> DataFrame:
    """Refresh and publish the marts at each time in ``runs``, then profile the final output."""
    work_dir = new_scratch_path(spark, "publication")
    for run_at in runs:
        refresh(
            read_raw_as_of(spark, raw_dir, run_at, runs), f"{work_dir}/marts", run_at
        )
        publish(spark, f"{work_dir}/marts", f"{work_dir}/published")
    return profile_published_columns(spark, f"{work_dir}/published")


def _control_value_expr(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return f"CAST({field.name} AS DECIMAL(28, 2))"
    epoch_days = f"unix_date(to_date({field.name}))"
    return {TEXT: f"length({field.name})", BOOLEAN: f"int({field.name})"}.get(
        field.dataType, epoch_days
    )
