"""Export the stored marts as CSV and verify the output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.marts import ALL_MARTS, Mart
from gatherlake.operators.frames import union_all
from gatherlake.plans.concurrency import run_jobs
from gatherlake.sources.dialect import EXPORT_DIALECT, CsvDialect
from gatherlake.sources.exports import export_csv, read_export
from gatherlake.sources.files import list_files


def read_mart(spark: SparkSession, marts_dir: str, mart: Mart) -> DataFrame:
    """Read a mart's current rows. Raise if it is missing, to avoid publishing it as empty."""
    table = mart.table(spark, marts_dir)
    if not table.exists:
        raise FileNotFoundError(f"There is no mart {mart.name} in {marts_dir}")
    return table.read()


def export_stored_marts(
    spark: SparkSession,
    marts_dir: str,
    export_dir: str,
    marts: Sequence[Mart] = ALL_MARTS,
    dialect: CsvDialect = EXPORT_DIALECT,
    guard: Callable[[], None] | None = None,
) -> None:
    """Export each mart to ``<export_dir>/<mart>``, overwriting only that mart's previous export."""

    def export_mart(mart: Mart) -> None:
        export_csv(
            read_mart(spark, marts_dir, mart),
            f"{export_dir}/{mart.name}",
            dialect,
            guard,
        )

    run_jobs(spark, export_mart, marts)


def read_exported_mart(spark: SparkSession, export_dir: str, mart: Mart) -> DataFrame:
    """Read a mart's exported CSV files using its schema."""
    return read_export(spark, f"{export_dir}/{mart.name}", mart.schema)


def list_exported_files(
    spark: SparkSession, export_dir: str, marts: Sequence[Mart] = ALL_MARTS
) -> DataFrame:
    """List every exported file with its ``mart``, ``path``, ``length`` and ``modified`` time."""
    return union_all(
        list_files(spark, f"{export_dir}/{mart.name}").selectExpr(
            f"'{mart.name}' AS mart", "*"
        )
        for mart in marts
    )


def summarize_exports(
    spark: SparkSession, export_dir: str, marts: Sequence[Mart] = ALL_MARTS
) -> DataFrame:
    """Return each mart's header and the row, file and byte counts of its export directory."""
    row_counts_df = union_all(
        read_exported_mart(spark, export_dir, mart).selectExpr(
            f"'{mart.name}' AS mart",
            f"'{','.join(mart.schema.names)}' AS header",
            "count(*) AS row_count",
        )
        for mart in marts
    )
    file_stats_df = (
        list_exported_files(spark, export_dir, marts)
        .groupBy("mart")
        .agg(F.count("*").alias("file_count"), F.sum("length").alias("total_bytes"))
    )
    return row_counts_df.join(file_stats_df, "mart", "left").fillna(0)
