"""Gzip CSV exports for tools outside Spark."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatherlake.sources.dialect import EXPORT_DIALECT, CsvDialect
from gatherlake.sources.files import replacing
from gatherlake.sources.schemas import TEXT, build_schema

# Gzip is not splittable, so large files limit read parallelism.
ROWS_PER_FILE = 2_000_000


def export_csv(
    df: DataFrame,
    path: str,
    dialect: CsvDialect = EXPORT_DIALECT,
    guard: Callable[[], None] | None = None,
) -> None:
    """Write ``df`` as gzip CSV files with headers, replacing any previous export at ``path``.

    The previous export is preserved if the write fails or the pre-commit check ``guard`` raises.
    """
    with replacing(df.sparkSession, path, ".csv.gz") as staging_dir:
        df.write.options(
            **dialect.file_options,
            compression="gzip",
            nullValue=dialect.null_tokens[0],
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(staging_dir)
        if guard:
            guard()


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: CsvDialect = EXPORT_DIALECT,
) -> DataFrame:
    """Read an export. Unlike a load, this fails on a header mismatch or a malformed record."""
    reader = spark.read.schema(build_schema(**dict.fromkeys(schema.names, TEXT)))
    reader = reader.options(
        **dialect.file_options, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path).selectExpr(
        *(
            f"CAST({dialect.nullified(f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )
