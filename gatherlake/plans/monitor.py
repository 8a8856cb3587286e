"""Read-only reports on the stored marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.marts import ALL_MARTS, Mart
from gatherlake.operators.conform import CAST_ERROR_COLUMN
from gatherlake.operators.frames import union_all
from gatherlake.operators.upsert import PROCESSED_AT_COL
from gatherlake.sources.files import FileSystem
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import DATASET_SCHEMAS


def register_views(spark: SparkSession, raw_dir: str, marts_dir: str) -> None:
    """Register the marts and any existing raw tables as temporary views in this session."""
    raw = RawTables(spark, raw_dir)
    fs = FileSystem(spark, raw_dir)
    for dataset in DATASET_SCHEMAS:
        if fs.exists(raw.path(dataset)):
            raw[dataset].createOrReplaceTempView(f"{dataset}_raw")
    for mart in ALL_MARTS:
        mart.table(spark, marts_dir).read().createOrReplaceTempView(mart.name)


def freshness(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Count the current rows per mart (``tabla``) and run timestamp, newest first."""
    timestamps_df = union_all(
        mart.table(spark, marts_dir)
        .read()
        .selectExpr(f"'{mart.name.upper()}' AS tabla", PROCESSED_AT_COL)
        for mart in ALL_MARTS
    )
    counts_df = timestamps_df.groupBy("tabla", PROCESSED_AT_COL).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.orderBy(F.desc_nulls_first(PROCESSED_AT_COL), "tabla")


def misfits(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Return each mart's rejected keys with the value that failed to cast."""
    return union_all(
        mart.table(spark, marts_dir)
        .misfits()
        .select(
            F.lit(mart.name).alias("mart"),
            F.concat_ws("/", *mart.keys).alias("key"),
            CAST_ERROR_COLUMN,
        )
        for mart in ALL_MARTS
    )


def compute_control_totals(
    mart: Mart, df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``control_total`` for reconciling copies of a mart."""
    totals_df = df.groupBy(*group_by).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce({mart.control_total}, 0) AS control_total"),
    )
    return totals_df.selectExpr(f"'{mart.name}' AS mart", "*")


def compute_stored_totals(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Compute the control totals of every stored mart, grouped by run timestamp."""
    return union_all(
        compute_control_totals(
            mart, mart.table(spark, marts_dir).read(), [PROCESSED_AT_COL]
        )
        for mart in ALL_MARTS
    )
