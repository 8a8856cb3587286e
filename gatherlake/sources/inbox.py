"""Read gzip CSV files from the landing directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.functions.times import from_epoch_seconds
from gatherlake.sources.dialect import INPUT_DIALECT, CsvDialect
from gatherlake.sources.files import (
    FileSystem,
    estimate_size_bytes,
    list_files,
    escape_glob,
)
from gatherlake.sources.raw import NO_FILE_AGE_LIMIT_OPTIONS
from gatherlake.sources.records import assemble_records
from gatherlake.sources.schemas import DATASET_SCHEMAS
from gatherlake.sources.validation import CORRUPT_RECORD_COL, parse_records

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DECODED_FILE_NAME_EXPR = "url_decode(replace(file_name, '+', '%2B')) AS file_name"


@dataclass(frozen=True)
class Inbox:
    """A landing directory for input files.

    Files are named ``<dataset>.csv.gz`` or ``<dataset>_<number>.csv.gz``, or stored under
    ``<dataset>/``.
    """

    spark: SparkSession
    root: str
    dialect: CsvDialect = INPUT_DIALECT
    bytes_per_task: int = 32 * 2**20

    def __post_init__(self):
        if not FileSystem(self.spark, self.root).exists(self.root):
            raise FileNotFoundError(f"There is no inbox at {self.root}")

    def read(self, dataset: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read records from the dataset's files, or only from ``paths``, skipping headers.

        Each record has ``file_name``, ``landed_at``, ``record_no``, ``record_text`` and its string
        fields. Lines may end in LF or CRLF, and blank lines count as records.

        Gzip is not splittable, so each file is decompressed by a single task. If any file exceeds
        ``bytes_per_task``, the records are repartitioned to parallelize downstream processing.
        """
        patterns = [
            escape_glob(path)
            for path in (self._paths(dataset) if paths is None else paths)
        ]
        scan_df = self.spark.read.text(patterns, lineSep="\n")
        unsplit_check = "assert_true(_metadata.file_block_start = 0, 'A file this large must be gzipped')"
        lines_df = scan_df.selectExpr(
            f"xxhash64(_metadata.file_path, {unsplit_check}) AS file",
            "_metadata.file_name",
            "unix_seconds(_metadata.file_modification_time) AS landed",
            "binary(value) AS content",
        )
        records_df = assemble_records(lines_df, self.dialect.separator).filter(
            "record_no > 0"
        )
        total_bytes = estimate_size_bytes(scan_df)
        if (
            total_bytes > self.bytes_per_task
            and self._largest(patterns) > self.bytes_per_task
        ):
            partitions = max(
                self.spark.sparkContext.defaultParallelism,
                total_bytes // self.bytes_per_task,
            )
            records_df = records_df.repartition(partitions, "file", "record_no")
        decoded_df = records_df.select(
            F.expr(_DECODED_FILE_NAME_EXPR),
            from_epoch_seconds(F.col("landed")).alias("landed_at"),
            "record_no",
            F.decode("content", self.dialect.encoding).alias("record_text"),
        )
        return parse_records(decoded_df, DATASET_SCHEMAS[dataset], self.dialect)

    def files(self, dataset: str) -> DataFrame:
        """Return ``file_name`` and ``dataset`` for each of the dataset's files."""
        patterns = [escape_glob(path) for path in self._paths(dataset)]
        names_df = (
            self.spark.read.format("binaryFile")
            .load(patterns)
            .select("_metadata.file_name")
        )
        return names_df.selectExpr(_DECODED_FILE_NAME_EXPR, f"'{dataset}' AS dataset")

    def text_fields(self, dataset: str) -> DataFrame:
        """Return the raw string fields, before null token replacement and type casting.

        Records with the wrong field count are flagged as ``malformed``. Their fields are null and
        their original text is kept in ``record_text``.
        """
        is_malformed = f"{CORRUPT_RECORD_COL} IS NOT NULL"
        return self.read(dataset).selectExpr(
            "file_name",
            "record_no",
            f"{is_malformed} AS malformed",
            f"IF({is_malformed}, record_text, NULL) AS record_text",
            *(
                f"IF({is_malformed}, NULL, coalesce({c}, '')) AS {c}"
                for c in DATASET_SCHEMAS[dataset].names
            ),
        )

    def watch(self, dataset: str, max_files: int) -> DataFrame:
        """Stream the ``path`` of each of the dataset's files, in arrival order."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            **NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=max_files
        )
        return reader.load(self._pattern(dataset)).select("path")

    def _paths(self, dataset: str) -> list[str]:
        return FileSystem(self.spark, self.root).glob(self._pattern(dataset))

    def _pattern(self, dataset: str) -> str:
        return f"{self.root}/{{{dataset},{dataset}.csv.gz,{dataset}_[0-9]*.csv.gz}}"

    def _largest(self, patterns: list[str]) -> int:
        return list_files(self.spark, patterns).agg(F.max("length")).first()[0] or 0
