"""End-to-end pipeline: load CSV files into raw tables, refresh the marts and export them as CSV."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatherlake.marts import ALL_MARTS
from gatherlake.operators.frames import union_all
from gatherlake.plans.export import export_stored_marts, read_exported_mart
from gatherlake.plans.load import load_raw
from gatherlake.plans.monitor import compute_control_totals
from gatherlake.plans.refresh import refresh
from gatherlake.sources.raw import RawTables


def run_full_pipeline(
    spark: SparkSession,
    inbox_dir: str,
    lake_dir: str,
    export_dir: str,
    run_at: datetime,
) -> DataFrame:
    """Reload ``<lake_dir>/raw``, merge into ``<lake_dir>/marts`` and export all six marts.

    Returns each mart's control totals, read back from the exported files.
    """
    raw_dir = f"{lake_dir}/raw"
    marts_dir = f"{lake_dir}/marts"
    load_raw(spark, inbox_dir, raw_dir)
    refresh(RawTables(spark, raw_dir), marts_dir, run_at, full=True)
    export_stored_marts(spark, marts_dir, export_dir)
    return union_all(
        compute_control_totals(mart, read_exported_mart(spark, export_dir, mart))
        for mart in ALL_MARTS
    )
