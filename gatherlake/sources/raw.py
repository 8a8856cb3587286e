"""The raw layer: typed, append-only Parquet tables with no key constraints.

Each load atomically adds one immutable ``load=<name>`` directory to a table. Files added by other
tools count as one load each. An incremental job can therefore detect new data by tracking the loads
it has consumed, regardless of row timestamps.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.functions.times import timestamp
from gatherlake.operators.frames import create_empty_df, union_all
from gatherlake.sources.files import FileSystem, escape_glob
from gatherlake.sources.schemas import (
    REFERENCE_DATASETS,
    LANDED_RECORDS_SCHEMA,
    get_raw_schema,
)

LOAD_PREFIX = "load="

# By default, Spark skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Maps each load's path, relative to its table, to a version that changes if it is rewritten.
Loads = Mapping[str, str]


@dataclass(frozen=True)
class RawTables:
    """Reader for ``<root>/<dataset>_raw.parquet`` tables, optionally filtered by time or load."""

    spark: SparkSession
    root: str
    loaded_through: datetime | None = None
    loaded_after: datetime | None = None
    loads: Mapping[str, Loads] | None = None

    def path(self, dataset: str) -> str:
        """Return the path of the dataset's raw table."""
        return f"{self.root}/{dataset}_raw.parquet"

    def __getitem__(self, dataset: str) -> DataFrame:
        load_paths = [""] if self.loads is None else self.loads[dataset]
        if not load_paths:
            return create_empty_df(self.spark, get_raw_schema(dataset))
        reader = self.spark.read.schema(get_raw_schema(dataset)).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(
            *(self.path(dataset) + escape_glob(path) for path in load_paths)
        )
        if dataset in REFERENCE_DATASETS:
            return df
        if self.loaded_through:
            df = df.filter(F.col("loaded_at") <= timestamp(self.loaded_through))
        if self.loaded_after:
            df = df.filter(F.col("loaded_at") > timestamp(self.loaded_after))
        return df

    def pinned(self, datasets: Iterable[str]) -> "RawTables":
        """Return a snapshot pinned to the current loads, excluding any that commit later."""
        fs = FileSystem(self.spark, self.root)
        if missing := [name for name in datasets if not fs.exists(self.path(name))]:
            raise FileNotFoundError(
                f"There are no raw tables of {missing} in {self.root}"
            )
        return replace(
            self, loads={name: _list_loads(fs, self.path(name)) for name in datasets}
        )

    def position(self, datasets: Iterable[str]) -> dict[str, Any]:
        """Return a JSON-serializable checkpoint of the pinned loads and the high watermark."""
        watermark = self.loaded_through and self.loaded_through.isoformat()
        return {
            "through": watermark,
            "loads": {name: self.loads[name] for name in datasets},
        }

    def added_since(self, position: Mapping[str, Any]) -> dict[str, DataFrame] | None:
        """Return the rows added since ``position``, for each dataset that may have new data.

        Returns None if a previously consumed load has been deleted or rewritten.
        """
        watermark = position["through"] and datetime.fromisoformat(position["through"])
        increments = {}
        for dataset, consumed in position["loads"].items():
            if not consumed.items() <= self.loads[dataset].items():
                return None
            new_loads = {
                path: v
                for path, v in self.loads[dataset].items()
                if path not in consumed
            }
            sources = [replace(self, loads={dataset: new_loads})] if new_loads else []
            if watermark and dataset not in REFERENCE_DATASETS:
                sources.append(
                    replace(self, loads={dataset: consumed}, loaded_after=watermark)
                )
            if sources:
                increments[dataset] = union_all(source[dataset] for source in sources)
        return increments

    def watch(self, dataset: str, max_files: int) -> DataFrame:
        """Stream the table's files, oldest first, with at most ``max_files`` per micro-batch."""
        path = self.path(dataset)
        # A streaming source must be a directory or a glob, so use a glob for a single-file table.
        source = f"{path}*" if FileSystem(self.spark, path).is_file(path) else path
        reader = self.spark.readStream.schema(get_raw_schema(dataset))
        reader = reader.options(
            **NO_FILE_AGE_LIMIT_OPTIONS,
            maxFilesPerTrigger=max_files,
            recursiveFileLookup=True,
        )
        return reader.parquet(source)


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the table of CSV records that have landed but have not been loaded yet."""
    return spark.read.schema(LANDED_RECORDS_SCHEMA).parquet(
        f"{root}/landed_records.parquet"
    )


def _list_loads(fs: FileSystem, table: str, subpath: str = "") -> dict[str, str]:
    if subpath.startswith(f"/{LOAD_PREFIX}"):
        return {subpath: ""}
    if fs.is_file(table + subpath):
        return {subpath: fs.version(table + subpath)}
    children = (
        _list_loads(fs, table, f"{subpath}/{name}")
        for name in fs.names(table + subpath)
    )
    return {path: version for loads in children for path, version in loads.items()}
