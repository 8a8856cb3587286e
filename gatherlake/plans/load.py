"""Load CSV files into the raw tables, skipping invalid records."""

import logging
import uuid
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatherlake.functions.numbers import coalesce_zero
from gatherlake.functions.times import timestamp
from gatherlake.operators.frames import create_local_df, union_all
from gatherlake.plans.concurrency import run_jobs
from gatherlake.scratch import new_scratch_path
from gatherlake.sources.dialect import INPUT_DIALECT, CsvDialect
from gatherlake.sources.files import FileSystem, write_table
from gatherlake.sources.inbox import Inbox
from gatherlake.sources.raw import LOAD_PREFIX, RawTables, landed_records
from gatherlake.sources.schemas import (
    DATASET_SCHEMAS,
    LONG,
    TEXT,
    build_schema,
    extend,
    get_raw_schema,
)
from gatherlake.sources.validation import validate_fields, parse_records

log = logging.getLogger(__name__)

_REJECTS_SCHEMA = build_schema(
    file_name=TEXT, record_no=LONG, reason=TEXT, column_name=TEXT, record_text=TEXT
)


def load_raw(
    spark: SparkSession,
    inbox_dir: str,
    raw_dir: str,
    *,
    datasets: Sequence[str] = tuple(DATASET_SCHEMAS),
    append: bool = False,
    loaded_at: datetime | None = None,
    quarantine_dir: str | None = None,
    dialect: CsvDialect = INPUT_DIALECT,
) -> DataFrame:
    """Create or replace the raw tables from the files in ``inbox_dir``.

    With ``append``, rows are appended instead, even if their file was already loaded. The load
    timestamp is ``loaded_at``, defaulting to the file's landing time. Rejected records are always
    counted, and written to ``quarantine_dir`` if set. A failed load leaves its table unchanged.

    Returns one row per dataset with the ``loaded`` and ``rejected`` record counts and the number
    of ``null_fields`` in the loaded records.
    """
    inbox = Inbox(spark, inbox_dir, dialect)
    options = {
        "append": append,
        "loaded_at": loaded_at,
        "quarantine_dir": quarantine_dir,
    }
    reports = run_jobs(
        spark,
        lambda dataset: load_dataset(inbox, dataset, raw_dir, **options),
        datasets,
    )
    return create_local_df(
        spark,
        reports,
        "dataset string, loaded bigint, rejected bigint, null_fields bigint",
    )


def load_dataset(
    inbox: Inbox,
    dataset: str,
    raw_dir: str,
    *,
    paths: Sequence[str] | None = None,
    name: str | None = None,
    append: bool = True,
    loaded_at: datetime | None = None,
    quarantine_dir: str | None = None,
) -> dict[str, Any] | None:
    """Load a dataset's files, or only ``paths``, as one batch in one pass and return its counts.

    The batch is written to a staging directory and then moved into the table. If a load called
    ``name`` already exists, it is skipped and ``None`` is returned.
    """
    spark = inbox.spark
    table_path = RawTables(inbox.spark, raw_dir).path(dataset)
    fs = FileSystem(spark, table_path)
    load_name = LOAD_PREFIX + (name or uuid.uuid4().hex)
    if fs.exists(f"{table_path}/{load_name}"):
        return None
    observation = Observation()
    columns = [*get_raw_schema(dataset).names, "file_name"]
    validated_df = validate_fields(
        inbox.read(dataset, paths), DATASET_SCHEMAS[dataset], inbox.dialect
    ).observe(
        observation,
        F.expr("count_if(reason IS NULL) AS loaded"),
        F.expr("count(reason) AS rejected"),
        coalesce_zero(
            F.sum(F.when(F.isnull("reason"), _count_null_fields(dataset)))
        ).alias("null_fields"),
    )
    load_timestamp = timestamp(loaded_at) if loaded_at else F.col("landed_at")
    records_df = validated_df.withColumn("loaded_at", load_timestamp)
    with fs.draft(table_path) as staging_dir:
        valid_dir = f"{staging_dir}/good=true"
        rejected_dir = f"{staging_dir}/good=false"
        if quarantine_dir:
            reject_expr = f"IF(reason IS NULL, NULL, struct({', '.join(_REJECTS_SCHEMA.names)})) AS reject"
            flagged_df = records_df.selectExpr(
                *columns, reject_expr, "reason IS NULL AS good"
            )
            flagged_df.write.partitionBy("good").parquet(staging_dir)
            for partition_dir in (valid_dir, rejected_dir):
                fs.make_folder(partition_dir)
            rejected_df = (
                spark.read.schema(build_schema(reject=_REJECTS_SCHEMA))
                .parquet(rejected_dir)
                .select("reject.*")
            )
            write_table(rejected_df, f"{quarantine_dir}/dataset={dataset}", append)
        else:
            records_df.filter("reason IS NULL").selectExpr(*columns).write.parquet(
                valid_dir
            )
        if append:
            fs.move(valid_dir, f"{table_path}/{load_name}")
        else:
            fs.move(valid_dir, f"{staging_dir}/table/{load_name}")
            fs.replace(
                table_path, f"{staging_dir}/table", rf"{LOAD_PREFIX}.*|part-.*\.parquet"
            )
    report = {"dataset": dataset, **observation.get}
    log.info("%(dataset)s: loaded %(loaded)d records and rejected %(rejected)d", report)
    return report


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Read the quarantined records with their dataset, source location and rejection reason."""
    return spark.read.schema(extend(_REJECTS_SCHEMA, dataset=TEXT)).parquet(
        quarantine_dir
    )


def summarize_loaded_files(
    spark: SparkSession, raw_dir: str, datasets: Sequence[str] = tuple(DATASET_SCHEMAS)
) -> DataFrame:
    """Count the rows, null fields and text characters in the raw tables per source file."""

    def compute_row_stats(dataset: str) -> DataFrame:
        schema = DATASET_SCHEMAS[dataset]
        length_exprs = [
            f"coalesce(length({f.name}), 0L)" for f in schema if f.dataType == TEXT
        ]
        reader = spark.read.schema(extend(schema, file_name=TEXT))
        raw_df = reader.parquet(
            RawTables(spark, raw_dir).path(dataset), recursiveFileLookup=True
        )
        return raw_df.select(
            "file_name",
            F.lit(dataset).alias("dataset"),
            _count_null_fields(dataset).alias("nulls"),
            F.expr(" + ".join(length_exprs)).alias("chars"),
        )

    agg_exprs = (
        "count(*) AS loaded",
        "sum(nulls) AS null_fields",
        "sum(chars) AS text_chars",
    )
    return (
        union_all(map(compute_row_stats, datasets))
        .groupBy("file_name", "dataset")
        .agg(*map(F.expr, agg_exprs))
    )


def load_inbox(spark: SparkSession, inbox_dir: str, lake_dir: str) -> DataFrame:
    """Load all files into ``<lake_dir>/raw`` and ``<lake_dir>/quarantine`` and summarize the load.

    Returns one row per file, including header-only files. ``loaded`` and ``rejected`` sum to the
    file's record count, and all metrics are computed from the written output.
    """
    raw_dir = f"{lake_dir}/raw"
    quarantine_dir = f"{lake_dir}/quarantine"
    load_raw(spark, inbox_dir, raw_dir, quarantine_dir=quarantine_dir)
    file_keys = ["file_name", "dataset"]
    reject_counts_df = (
        read_quarantine(spark, quarantine_dir)
        .groupBy(*file_keys)
        .agg(F.count("*").alias("rejected"))
    )
    return (
        union_all(map(Inbox(spark, inbox_dir).files, DATASET_SCHEMAS))
        .distinct()
        .join(summarize_loaded_files(spark, raw_dir), file_keys, "left")
        .join(reject_counts_df, file_keys, "left")
        .select(*file_keys, "loaded", "rejected", "null_fields", "text_chars")
        .fillna(0)
    )


def _count_null_fields(dataset: str) -> Column:
    return F.expr(
        " + ".join(f"int({name} IS NULL)" for name in DATASET_SCHEMAS[dataset].names)
    )


def validate_landed_records(records_df: DataFrame, dataset: str) -> DataFrame:
    """Parse and validate the landed records of ``dataset`` using the same rules as a load."""
    schema = DATASET_SCHEMAS[dataset]
    dataset_df = records_df.filter(
        (F.col("dataset") == dataset) & (F.col("record_no") != 0)
    )
    return validate_fields(parse_records(dataset_df, schema), schema)


def raw_load_rejects(
    spark: SparkSession, raw_dir: str, *, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine the landed records a load would reject, with source location, reason and text."""
    records_df = landed_records(spark, raw_dir)
    rejected_df = union_all(
        validate_landed_records(records_df, dataset)
        .filter("reason IS NOT NULL")
        .selectExpr("record_id", "dataset", *_REJECTS_SCHEMA.names)
        for dataset in DATASET_SCHEMAS
    )
    table_path = f"{quarantine_dir or new_scratch_path(spark, 'quarantine')}/rejected_records.parquet"
    write_table(rejected_df, table_path)
    return spark.read.schema(rejected_df.schema).parquet(table_path)
