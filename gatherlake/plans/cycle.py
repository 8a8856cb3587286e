"""The 15-minute incremental cycle: load new files into the raw tables and refresh the marts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatherlake.marts import ALL_MARTS
from gatherlake.operators.frames import union_all
from gatherlake.plans.monitor import compute_control_totals
from gatherlake.plans.refresh import refresh, reports_to_df
from gatherlake.sources.inbox import Inbox
from gatherlake.sources.raw import RawTables
from gatherlake.streaming.base import await_all
from gatherlake.streaming.load import start_load_streams


def run_incremental_cycle(
    spark: SparkSession,
    inbox_dir: str,
    lake_dir: str,
    export_dir: str,
    run_at: datetime,
) -> DataFrame:
    """Append unprocessed files, merge into all six marts and export the bridge table.

    All state carried between cycles is stored under ``lake_dir``. Files are picked up when they
    arrive, regardless of their modification time, and a failed cycle is safe to retry.

    Returns the merge metrics for each mart, with its ``control_total`` after this cycle.
    """
    raw_dir = f"{lake_dir}/raw"
    marts_dir = f"{lake_dir}/marts"
    await_all(
        start_load_streams(
            Inbox(spark, inbox_dir), raw_dir, f"{lake_dir}/deliveries", drain=True
        )
    )
    reports = refresh(
        RawTables(spark, raw_dir), marts_dir, run_at, export_dir=export_dir
    )
    totals_df = union_all(
        compute_control_totals(mart, mart.table(spark, marts_dir).read())
        for mart in ALL_MARTS
    )
    reports_df = reports_to_df(spark, reports).drop("staged", "rejected")
    return reports_df.join(totals_df.drop("row_count"), "mart").select(
        *reports_df.columns, "control_total"
    )
