"""Load CSV files into the raw tables as they land."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatherlake.plans.concurrency import run_jobs
from gatherlake.plans.load import load_dataset
from gatherlake.sources.files import FileSystem
from gatherlake.sources.inbox import Inbox
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import DATASET_SCHEMAS
from gatherlake.streaming.base import FILES_PER_BATCH, get_batch_name, start_stream


def start_load_streams(
    inbox: Inbox,
    raw_dir: str,
    state_dir: str,
    *,
    datasets: Sequence[str] = tuple(DATASET_SCHEMAS),
    drain: bool = False,
    max_files: int = FILES_PER_BATCH,
) -> list[StreamingQuery]:
    """Start one stream per dataset that appends each landed file's valid records exactly once.

    The streams only discover files, up to ``max_files`` per batch. Each batch runs as a regular
    load, so other loads can write to the same table. Rows include their file name and landing time.
    """
    spark = inbox.spark

    def start_dataset_stream(dataset: str) -> StreamingQuery:
        def load_batch(files_df: DataFrame, batch_id: int) -> None:
            paths = [file.path for file in files_df.collect()]
            load_dataset(
                inbox,
                dataset,
                raw_dir,
                paths=paths,
                name=get_batch_name(spark, batch_id),
            )

        FileSystem(spark, raw_dir).make_folder(RawTables(spark, raw_dir).path(dataset))
        writer = inbox.watch(dataset, max_files).writeStream.foreachBatch(load_batch)
        return start_stream(spark, writer, f"{state_dir}/{dataset}", drain)

    return run_jobs(spark, start_dataset_stream, datasets)
