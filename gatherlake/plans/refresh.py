"""Refresh the stored marts from the raw tables.

Each run records which loads it has consumed. The next run reads only unconsumed loads, inserting
new keys and updating matching rows. Progress is tracked by load rather than by timestamp, so late
or slow loads are never missed. A sampled run instead merges a random sample of all staged rows.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatherlake.marts import ALL_MARTS, BRIDGE, Mart
from gatherlake.marts.stored import StoredMart
from gatherlake.operators.frames import create_local_df
from gatherlake.operators.sampling import is_sampled
from gatherlake.plans.concurrency import run_jobs
from gatherlake.plans.export import export_stored_marts
from gatherlake.sources.lease import exclusive
from gatherlake.sources.raw import RawTables

log = logging.getLogger(__name__)

SAMPLE_PERCENTS = {mart.name: mart.sample_percent for mart in ALL_MARTS}


@dataclass(frozen=True)
class MergeReport:
    """Merge metrics for one mart in one run."""

    run_at: datetime
    mart: str
    staged: int  # source rows before sampling
    inserted: int
    matched: int
    untouched: int
    rejected: (
        int  # rows that failed to cast to the mart's schema; see StoredMart.misfits
    )
    row_count: int


def refresh(
    raw: RawTables,
    marts_dir: str,
    run_at: datetime,
    *,
    export_dir: str | None = None,
    marts: Sequence[Mart] = ALL_MARTS,
    percents: Mapping[str, float] | None = None,
    full: bool = False,
    concurrent: bool = True,
) -> list[MergeReport]:
    """Merge into every mart, creating any that are missing, then export the bridge table.

    ``percents`` maps the names of marts to sample to their sampling percentages. All keys are
    merged if ``full`` is set or a raw table has been replaced.

    Only one run or stream at a time may write to a mart. After a failure, retry with the same
    ``run_at``: marts already completed by that run are skipped, and the rest are merged from
    their last committed state.
    """
    percents = percents or {}
    unknown_marts = set(percents) - {mart.name for mart in (*ALL_MARTS, *marts)}
    if unknown_marts:
        raise ValueError(f"No marts named {sorted(unknown_marts)}")

    with exclusive(
        raw.spark, marts_dir, [mart.name for mart in marts]
    ) as confirm_lease:
        raw_snapshot = raw.pinned(
            {dataset for mart in marts for dataset in mart.datasets}
        )

        def merge_mart(mart: Mart) -> MergeReport:
            table = mart.table(raw.spark, marts_dir, confirm_lease)
            last_run_at = (
                datetime.fromisoformat(table.note("run_at")) if table.exists else None
            )
            if last_run_at and last_run_at > run_at:
                raise ValueError(
                    f"{mart.name} was merged at {last_run_at}, which is after {run_at}"
                )
            if last_run_at != run_at:
                _refresh_mart(
                    mart, table, raw_snapshot, run_at, percents.get(mart.name), full
                )
            return _build_merge_report(mart, table, run_at)

        reports = run_jobs(raw.spark, merge_mart, marts, concurrent)
        if export_dir:
            export_stored_marts(
                raw.spark, marts_dir, export_dir, [BRIDGE], guard=confirm_lease
            )
    log.info("The refresh of %s succeeded", run_at)
    return reports


def reports_to_df(spark: SparkSession, reports: Sequence[MergeReport]) -> DataFrame:
    """Convert merge reports to a DataFrame with one row per report."""
    ddl = (
        "run_at timestamp_ntz, mart string, staged bigint, inserted bigint, matched bigint,"
        " untouched bigint, rejected bigint, row_count bigint"
    )
    return create_local_df(spark, [asdict(report) for report in reports], ddl)


def _refresh_mart(
    mart: Mart,
    table: StoredMart,
    raw: RawTables,
    run_at: datetime,
    sample_percent: float | None,
    full: bool,
) -> None:
    if sample_percent is not None:
        sample_filter = is_sampled(
            mart.keys, sample_percent, seed=f"{mart.name}@{run_at.isoformat()}"
        )
        table.merge_all(raw, run_at, sample_filter, consumed=None)
        return
    last_position = table.note("consumed")
    current_position = raw.position(mart.datasets)
    new_loads = (
        raw.added_since(last_position)
        if last_position and mart.incremental and not full
        else None
    )
    if new_loads is None:
        table.merge_all(raw, run_at, consumed=current_position)
    else:
        table.merge_arrivals(raw, new_loads, run_at, consumed=current_position)


def _build_merge_report(mart: Mart, table: StoredMart, run_at: datetime) -> MergeReport:
    counts = table.counts
    return MergeReport(
        run_at=run_at,
        mart=mart.name,
        staged=counts["inserted"] + counts["matched"] + counts["passed_over"],
        inserted=counts["inserted"],
        matched=counts["matched"],
        untouched=table.note("rows_before") - counts["matched"],
        rejected=counts["rejected"],
        row_count=table.row_count,
    )
