"""File operations missing from the DataFrame API, built on Spark's Hadoop file systems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark and most other readers ignore directories whose names start with an underscore.
DRAFTS, SUPERSEDED = "_drafts", "_superseded"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def names(self, folder: str) -> list[str]:
        """Return the sorted, non-hidden names in ``folder``, or an empty list if it is missing."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._fs.isFile(self._path(path))

    def modification_times(self, folder: str) -> dict[str, float]:
        """Map each entry name in ``folder`` to its modification time in epoch seconds."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._fs.listStatus(self._path(folder))
        }

    def version(self, path: str) -> str:
        """Return a version string (size and modification time) for detecting file rewrites."""
        status = self._fs.getFileStatus(self._path(path))
        return f"{status.getLen()}@{status.getModificationTime()}"

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def make_folder(self, folder: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"Could not move {source} to {target}")

    def remove_file(self, path: str) -> None:
        """Delete a single file (non-recursive)."""
        self._fs.delete(self._path(path), False)

    @contextmanager
    def draft(self, folder: str) -> Iterator[str]:
        """Yield a unique, hidden staging path next to ``folder`` and clean it up on exit."""
        staging_dir = self._beside(folder, DRAFTS)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)

    def replace(self, folder: str, staging_dir: str, pattern: str) -> None:
        """Replace ``folder`` with ``staging_dir``, keeping a backup under ``_superseded``.

        Every non-hidden name in ``folder`` must match the regex ``pattern``, which guards against
        overwriting the wrong path.
        """
        if not self.exists(folder):
            self.move(staging_dir, folder)
            return
        if self.is_file(folder) or not all(
            re.fullmatch(pattern, n) for n in self.names(folder)
        ):
            raise FileExistsError(
                f"{folder} holds something other than an earlier output"
            )
        backup_dir = self._beside(folder, SUPERSEDED)
        self.move(folder, backup_dir)
        try:
            self.move(staging_dir, folder)
        except Exception:
            self.move(backup_dir, folder)
            raise

    def _beside(self, folder: str, sibling_dir: str) -> str:
        path = self._fs.makeQualified(self._path(folder))
        relative_path = f"{sibling_dir}/{path.getName()}-{uuid.uuid4().hex}"
        return self._path(path.getParent(), relative_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@contextmanager
def replacing(spark: SparkSession, folder: str, suffix: str) -> Iterator[str]:
    """Yield a staging directory for ``suffix`` files that replaces ``folder`` on success."""
    fs = FileSystem(spark, folder)
    with fs.draft(folder) as staging_dir:
        yield staging_dir
        fs.replace(folder, staging_dir, f"part-.*{re.escape(suffix)}")


def write_table(df: DataFrame, folder: str, append: bool = False) -> None:
    """Create, overwrite or append to a plain Parquet table. A failed write leaves it unchanged."""
    if append:
        df.write.mode("append").parquet(folder)
        return
    with replacing(df.sparkSession, folder, ".parquet") as staging_dir:
        df.write.parquet(staging_dir)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df``. For a scan, this is the total file size."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List ``path``, ``length`` and ``modified`` for each data file, without opening any."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.selectExpr("path", "length", "modificationTime AS modified")
