"""Assemble the physical lines of CSV files into logical records.

Spark's CSV reader supports only one line ending per read and silently drops blank lines. Files are
therefore read as lines, and only multiline quoted fields are reassembled, one batch at a time in
the task that reads them. Spark then parses each record into fields.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gatherlake.sources.schemas import LONG, extend

# A record whose quote is still unclosed after this many bytes is treated as corrupt and ends there.
MAX_RECORD_BYTES = 64 * 2**20


def assemble_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return one row per CSV record, with a zero-based ``record_no`` within each file.

    ``lines_df`` must have the ``file`` and binary ``content`` of each line, without the line feed.
    Each partition must contain whole files in line order. A record ends at an unquoted LF or CRLF,
    or at end of file. Its ``content`` excludes that line ending, and its other columns come from
    its first line.
    """
    sep = re.escape(separator)
    quoted_text = '(?:[^"]|"")*'
    unquoted_text = f'(?:[^{sep}"][^{sep}]*)?'
    # A quote starts a quoted field only if it is the field's first character.
    open_quote_prefix = f'(?:(?:"{quoted_text}")?{unquoted_text}{sep})*"'
    opens_quote_regex = f"^{open_quote_prefix}{quoted_text}$"
    stays_quoted_regex = (
        f'^(?:{quoted_text}"{unquoted_text}{sep}{open_quote_prefix})?{quoted_text}$'
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def ends_in_quotes(content: pa.Array, is_file_start: np.ndarray) -> np.ndarray:
        opens_quote = np.asarray(pc.match_substring_regex(content, opens_quote_regex))
        stays_quoted = np.asarray(pc.match_substring_regex(content, stays_quoted_regex))
        # Each line either resets the quote state, or keeps or toggles the previous line's state.
        resets_state = is_file_start | (opens_quote == stays_quoted)
        last_reset = np.maximum.accumulate(
            np.where(resets_state, np.arange(len(content)), 0)
        )
        toggle_counts = np.cumsum(opens_quote & ~resets_state)
        return opens_quote[last_reset] ^ (
            (toggle_counts - toggle_counts[last_reset]) % 2 == 1
        )

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the last record of each batch, since it may continue in the next one.
        pending, pending_record_no = [], 0
        for batch in chain(filter(len, batches), [None]):
            if batch is None and not pending:
                return
            lines = pa.concat_batches(pending if batch is None else [*pending, batch])
            file_ids = lines["file"].to_numpy()
            is_file_start = np.r_[True, file_ids[1:] != file_ids[:-1]]
            is_continuation = np.roll(
                ends_in_quotes(lines["content"], is_file_start), 1
            )
            offsets = np.flatnonzero(is_file_start | ~is_continuation)
            indices = np.arange(len(offsets))
            file_starts = np.maximum.accumulate(
                np.where(is_file_start[offsets], indices, 0)
            )
            record_nos = (
                indices - file_starts + np.where(file_starts == 0, pending_record_no, 0)
            )
            if batch is None:
                offsets = np.append(offsets, len(lines))
            elif (
                offsets[-1] < len(lines) - 1
                and lines[offsets[-1] :].nbytes > MAX_RECORD_BYTES
            ):
                offsets = np.r_[offsets, len(lines) - 1]
                record_nos = np.r_[record_nos, record_nos[-1] + 1]
            pending = [lines[offsets[-1] :]]
            pending_record_no = record_nos[-1]
            grouped = pa.ListArray.from_arrays(
                offsets.astype(np.int32), lines["content"]
            )
            joined = pc.binary_join(grouped, pa.scalar(b"\n", lines["content"].type))
            content = pc.if_else(
                pc.ends_with(joined, "\r"), pc.binary_slice(joined, 0, -1), joined
            )
            records = (
                lines.drop_columns("content")
                .take(offsets[:-1])
                .append_column("content", content)
            )
            yield records.append_column(
                "record_no", pa.array(record_nos[: len(records)])
            )

    reordered_df = lines_df.select(*lines_df.drop("content").columns, "content")
    return reordered_df.mapInArrow(
        merge_lines, extend(reordered_df.schema, record_no=LONG)
    )
