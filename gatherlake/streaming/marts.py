"""Incrementally update a mart as rows arrive in its source table."""

from datetime import datetime

from pyspark.sql import DataFrame

from gatherlake.marts import BRIDGE, EVENTS, GROUPS, MEMBERSHIPS, Mart, MemberDimension
from gatherlake.periods import utc_now
from gatherlake.plans.export import export_stored_marts
from gatherlake.sources.lease import exclusive
from gatherlake.sources.raw import RawTables
from gatherlake.streaming.base import (
    FILES_PER_BATCH,
    INTERVAL_SECONDS,
    MicroBatch,
    TableStream,
)

# Insert-only values depend on batch boundaries, so break ties on the updatable columns first.
STREAMED_MEMBERS = MemberDimension(ties_first=MemberDimension.updated)

# The venue summary aggregates its source rows; see VenueTotals for its streaming counterpart.
STREAMABLE_MARTS = (GROUPS, STREAMED_MEMBERS, EVENTS, MEMBERSHIPS, BRIDGE)


class MartStream(TableStream):
    """Merge each batch into the stored mart without letting late, older rows overwrite newer ones.

    Each batch is deduplicated against the mart's latest record per key, in one scan and one write.
    If the latest record fails validation, its key's row is deleted so that results do not depend on
    batch boundaries. Lookup tables are re-read for each batch; changes to them reach a mart row
    only when its next source record arrives.
    """

    def __init__(
        self,
        raw: RawTables,
        state_dir: str,
        mart: Mart,
        marts_dir: str,
        *,
        as_of: datetime | None = None,
        export_dir: str | None = None,
        max_files: int = FILES_PER_BATCH,
    ):
        """``as_of`` sets the reference date for tenure; ``export_dir`` is refreshed after each batch."""
        if not mart.incremental:
            raise ValueError(f"{mart.name} cannot be merged batch by batch")
        super().__init__(raw, state_dir, max_files)
        self._mart, self._marts_dir = mart, marts_dir
        self._as_of, self._export_dir = as_of, export_dir

    def arrivals(self) -> DataFrame:
        return self._watch(self._mart.source)

    def apply(self, batch: MicroBatch) -> None:
        mart, marts_dir = self._mart, self._marts_dir
        with exclusive(
            self.spark, marts_dir, [mart.name], patience=INTERVAL_SECONDS
        ) as check_lease:
            table = mart.table(self.spark, marts_dir, check_lease)
            if table.note("batch") != batch.name:
                options = {"as_of": self._as_of, "withdraw": True, "batch": batch.name}
                table.merge_arrivals(
                    self.raw, {mart.source: batch.rows}, utc_now(), **options
                )
            if self._export_dir:
                export_stored_marts(
                    self.spark, marts_dir, self._export_dir, [mart], guard=check_lease
                )

    def result(self) -> DataFrame:
        return self._mart.table(self.spark, self._marts_dir).read()
