"""Helpers for building small tables and comparing results."""

import gzip
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatherlake.sources.schemas import (
    DATASET_SCHEMAS,
    LANDED_RECORDS_SCHEMA,
    LONG,
    TEXT,
    build_schema,
    get_raw_schema,
)

FIRST_LOAD = datetime(2026, 1, 1)

_FILE_TABLE_SCHEMAS = {
    "landed_records": LANDED_RECORDS_SCHEMA,
    "inbox_lines": build_schema(
        line_id=LONG, dataset=TEXT, file_name=TEXT, line_no=LONG, line_text=TEXT
    ),
}


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, optionally selecting columns first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def add_rows(root: Path, **tables: Sequence[Mapping]) -> str:
    """Append a Parquet file to each given table and create any other missing tables empty.

    Omitted columns are null, except ``loaded_at``, which defaults to ``FIRST_LOAD``.
    """
    schemas = {f"{dataset}_raw": get_raw_schema(dataset) for dataset in DATASET_SCHEMAS}
    for table_name, schema in (schemas | _FILE_TABLE_SCHEMAS).items():
        table_dir, rows = root / f"{table_name}.parquet", tables.pop(
            table_name.removesuffix("_raw"), []
        )
        if rows or not table_dir.exists():
            assert all(set(row) <= set(schema.names) for row in rows), table_name
            table_dir.mkdir(parents=True, exist_ok=True)
            records = [{"loaded_at": FIRST_LOAD, **row} for row in rows]
            arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
            pq.write_table(
                arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
    assert not tables, f"Unknown tables {list(tables)}"
    return str(root)


def record(dataset: str, **values: object) -> str:
    """Build a CSV record for a dataset, leaving unspecified fields empty."""
    return ",".join(
        str(values.get(name, "")) for name in DATASET_SCHEMAS[dataset].names
    )


def land_file(
    path: Path,
    records: Sequence[str],
    landed_at: datetime = FIRST_LOAD,
    end: str = "\n",
) -> None:
    """Write a gzipped Latin-1 file with a header and set its modification time to ``landed_at``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(f"{record}{end}" for record in ["some,header", *records])
    path.write_bytes(gzip.compress(text.encode("latin-1")))
    epoch_seconds = landed_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
    finally:
        connection.close()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(collect_tuples(df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including any AQE changes once the DataFrame has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (0, round(value, 6))
        return (2,) if value is None else (0, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
