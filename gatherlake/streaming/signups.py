"""Streams over signups (members joining groups).

A signup or event announcement is counted once if any of its rows was loaded within a week after its
event time. Rows are deduplicated against a persisted timeline instead of using a watermark, so
results do not depend on file order or batch boundaries, and late-arriving files are never dropped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherlake.functions.numbers import floor_to_multiple
from gatherlake.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    to_naive_utc,
)
from gatherlake.operators.frames import drop_nulls, union_all
from gatherlake.operators.intervals import count_points_in_window
from gatherlake.operators.key_filter import prefilter_by_keys
from gatherlake.sources.keyed_table import ACTION_COL, REMOVE, UPDATE, KeyedTable
from gatherlake.sources.schemas import LONG, TEXT, TIMESTAMP, build_schema
from gatherlake.streaming.base import MicroBatch, TableStream
from gatherlake.streaming.timeline import extend_timeline

LATENESS_DAYS = 7
SESSION_GAP = 30 * MINUTE
ATTRIBUTION_WINDOW = 48 * HOUR


def _select_on_time_rows(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """Select ``id_col``, ``group_id`` and ``time_col`` as epoch ``second`` from on-time rows with non-null keys."""
    is_on_time = (
        f"loaded_at BETWEEN {time_col} AND {time_col} + INTERVAL {LATENESS_DAYS} DAYS"
    )
    valid_df = drop_nulls(df, id_col, "group_id").filter(is_on_time)
    return valid_df.select(id_col, "group_id", epoch_seconds(time_col).alias("second"))


class _SignupStream(TableStream):
    """Base class for streams that deduplicate signups across batches."""

    def arrivals(self) -> DataFrame:
        return _select_on_time_rows(self._watch("members"), "member_id", "joined")

    def _unseen(self, batch: MicroBatch, table: KeyedTable) -> DataFrame:
        """Return the batch's distinct signups that no earlier run of ``table`` has processed."""
        dedup_keys = batch.rows.columns
        run_id = table.next_run
        recent_df = extend_timeline(f"{self._state_dir}/timeline", batch.rows, run_id)
        first_seen_df = (
            prefilter_by_keys(recent_df, batch.rows, dedup_keys)
            .groupBy(*dedup_keys)
            .agg(F.min("run").alias("run"))
        )
        return first_seen_df.filter(F.col("run") == run_id).drop("run")


class SignupWindows(_SignupStream):
    """Count signups in one-hour windows that slide every 15 minutes, including open windows."""

    _WINDOWS = build_schema(
        window_start=TIMESTAMP, window_end=TIMESTAMP, join_count=LONG
    )

    def apply(self, batch: MicroBatch) -> None:
        windows_table = self._windows()
        batch.write_once(
            windows_table,
            lambda: self._raised(windows_table, self._unseen(batch, windows_table)),
        )

    def result(self) -> DataFrame:
        return self._windows().read()

    def _windows(self) -> KeyedTable:
        return self._table("windows", self._WINDOWS, "window_start")

    def _raised(self, windows_table: KeyedTable, signups_df: DataFrame) -> DataFrame:
        sliding_window = F.window(F.timestamp_seconds("second"), "1 hour", "15 minutes")
        deltas_df = (
            signups_df.groupBy(sliding_window)
            .count()
            .select(to_naive_utc("window.start"), to_naive_utc("window.end"), "count")
            .toDF(*self._WINDOWS.names)
        )
        return (
            windows_table.matching(deltas_df)
            .unionByName(deltas_df)
            .groupBy("window_start", "window_end")
            .agg(
                F.sum("join_count").alias("join_count"), F.lit(UPDATE).alias(ACTION_COL)
            )
        )


class SignupSessions(_SignupStream):
    """Sessionise each member's signups with a maximum gap of 30 minutes, including open sessions.

    Spark's session windows emit a session only after it closes, which here would be a week later.
    Instead, new signups are merged into the member's stored sessions, replacing any they bridge.
    """

    _SESSIONS = build_schema(
        member_id=LONG, session_start=TIMESTAMP, session_end=TIMESTAMP, join_count=LONG
    )

    def apply(self, batch: MicroBatch) -> None:
        sessions_table = self._sessions()
        batch.write_once(
            sessions_table,
            lambda: self._merged(sessions_table, self._unseen(batch, sessions_table)),
        )

    def result(self) -> DataFrame:
        return self._sessions().read()

    def _sessions(self) -> KeyedTable:
        return self._table("sessions", self._SESSIONS, "member_id", "session_start")

    def _merged(self, sessions_table: KeyedTable, signups_df: DataFrame) -> DataFrame:
        # Signups in the same 30-minute bucket share a session, so pre-aggregating leaves at most
        # 48 intervals per member per day.
        time_bucket = floor_to_multiple(F.col("second"), SESSION_GAP).alias("slot")
        new_intervals_df = signups_df.groupBy("member_id", time_bucket).agg(
            F.min("second").alias("opens"),
            F.max("second").alias("closes"),
            F.count("*").alias("join_count"),
        )
        existing_df = sessions_table.around(signups_df, ["member_id"]).select(
            "member_id",
            epoch_seconds("session_start").alias("opens"),
            epoch_seconds("session_end").alias("closes"),
            "join_count",
        )
        existing_df = existing_df.filter(
            F.col("closes") + SESSION_GAP >= signups_df.agg(F.min("second")).scalar()
        )
        member_window = Window.partitionBy("member_id").orderBy("opens", "slot")
        previous_end = F.max("closes").over(
            member_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals_df = (
            union_all([existing_df, new_intervals_df])
            .withColumn("continues", F.col("opens") - previous_end <= SESSION_GAP)
            .withColumn(
                "start", F.expr("max(IF(continues, NULL, opens))").over(member_window)
            )
        )
        upserts_df = (
            intervals_df.groupBy("member_id", "start")
            .agg(
                F.max("closes").alias("closes"),
                F.sum("join_count").alias("join_count"),
                F.count("slot").alias("new_pieces"),
            )
            .filter("new_pieces > 0")
            .withColumn(ACTION_COL, F.lit(UPDATE))
        )
        deletes_df = intervals_df.filter("slot IS NULL AND opens != start").select(
            "member_id", F.col("opens").alias("start"), F.lit(REMOVE).alias(ACTION_COL)
        )
        return union_all([upserts_df, deletes_df]).select(
            "member_id",
            from_epoch_seconds(F.col("start")).alias("session_start"),
            from_epoch_seconds(F.col("closes")).alias("session_end"),
            "join_count",
            ACTION_COL,
        )


class SignupsAfterAnnouncement(TableStream):
    """Count a group's signups in the 48 hours after each of its event announcements.

    A stream-stream join would send all rows of a large group to one skewed task and emit every
    announcement-signup pair. Instead, both streams are appended to one persisted timeline, and
    counts are recomputed for the recent announcements of the groups in each batch.
    """

    _COUNTS = build_schema(
        event_id=TEXT,
        group_id=LONG,
        created=TIMESTAMP,
        join_count=LONG,
        first_join=TIMESTAMP,
    )

    def arrivals(self) -> DataFrame:
        announcements_df = _select_on_time_rows(
            self._watch("events"), "event_id", "created"
        )
        return union_all(
            [
                announcements_df,
                _select_on_time_rows(self._watch("members"), "member_id", "joined"),
            ]
        )

    def apply(self, batch: MicroBatch) -> None:
        counts_table = self._counts()
        batch.write_once(counts_table, lambda: self._recount(counts_table, batch.rows))

    def result(self) -> DataFrame:
        return self._counts().read()

    def _counts(self) -> KeyedTable:
        return self._table("counts", self._COUNTS, "event_id", "group_id", "created")

    def _recount(self, counts_table: KeyedTable, batch_df: DataFrame) -> DataFrame:
        timeline_dir = f"{self._state_dir}/timeline"
        recent_df = extend_timeline(
            timeline_dir, batch_df, counts_table.next_run, reach=ATTRIBUTION_WINDOW
        )
        recent_df = (
            prefilter_by_keys(recent_df, batch_df, ["group_id"]).drop("run").distinct()
        )

        announcements_df = recent_df.filter("event_id IS NOT NULL")
        signups_df = recent_df.filter("event_id IS NULL")
        return count_points_in_window(
            announcements_df, signups_df, "group_id", ATTRIBUTION_WINDOW
        ).select(
            "event_id",
            "group_id",
            from_epoch_seconds(F.col("second")).alias("created"),
            F.col("points").alias("join_count"),
            from_epoch_seconds(F.col("first_point")).alias("first_join"),
            F.lit(UPDATE).alias(ACTION_COL),
        )
