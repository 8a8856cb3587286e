"""Cast CSV string fields to their target types and flag invalid records with a rejection reason.

The checks are generated as SQL strings because the widest dataset needs several hundred
expressions, and building each as a ``Column`` would require a JVM round trip.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gatherlake.operators.frames import with_pushdown_barrier
from gatherlake.sources.dialect import INPUT_DIALECT, CsvDialect
from gatherlake.sources.schemas import (
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
    get_max_length,
)

# Spark's CSV reader stores the raw record in this column if it has too few or too many fields.
CORRUPT_RECORD_COL = "_malformed"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
}

# Spark's casts alone would also accept whitespace padding, exponents, "NaN" and partial timestamps.
_NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_string_schema(schema: StructType) -> StructType:
    """Return the all-string read schema used before validation, including the corrupt record column."""
    return build_schema(**dict.fromkeys([*schema.names, CORRUPT_RECORD_COL], TEXT))


def parse_records(
    records_df: DataFrame, schema: StructType, dialect: CsvDialect = INPUT_DIALECT
) -> DataFrame:
    """Parse ``record_text`` as CSV and append its fields as string columns."""
    fields = F.from_csv(
        "record_text",
        to_string_schema(schema).simpleString(),
        {**dialect.record_options, **_PERMISSIVE_OPTIONS},
    )
    parsed_df = with_pushdown_barrier(records_df, _fields=fields).select(
        *records_df.columns, "_fields.*"
    )
    # Without this check, Spark would treat an empty record as a valid row of nulls.
    record_text = F.col("record_text")
    single_field_record = F.when(
        ~record_text.contains(dialect.separator) & F.lit(len(schema) > 1), record_text
    )
    return parsed_df.withColumn(
        CORRUPT_RECORD_COL, F.coalesce(CORRUPT_RECORD_COL, single_field_record)
    )


def validate_fields(
    df: DataFrame, schema: StructType, dialect: CsvDialect = INPUT_DIALECT
) -> DataFrame:
    """Cast string columns to ``schema`` and add ``reason`` and ``column_name``.

    ``reason`` is null for a valid record, otherwise ``field_count``, ``too_long`` or ``bad_value``.
    For the last two, ``column_name`` is the first invalid column. Excess decimal places are rounded
    half away from zero. Columns outside the schema pass through unchanged.
    """
    passthrough_cols = [column for column in df.columns if column not in schema.names]
    cast_fields = [field for field in schema if field.dataType != TEXT]
    when_clauses = " ".join(
        f"WHEN {violation} THEN '{f.name}'"
        for f in schema
        if (violation := _violation_expr(f))
    )
    cast_field_names = ", ".join(f"'{field.name}'" for field in cast_fields)
    value_exprs = [
        f"_typed_{f.name} AS {f.name}" if f in cast_fields else f.name for f in schema
    ]
    invalid_column_expr = f"CASE WHEN {CORRUPT_RECORD_COL} IS NOT NULL THEN string(NULL) {when_clauses} END"
    reason_expr = f"""CASE WHEN {CORRUPT_RECORD_COL} IS NOT NULL THEN 'field_count'
                      WHEN column_name IN ({cast_field_names or 'NULL'}) THEN 'bad_value'
                      WHEN column_name IS NOT NULL THEN 'too_long' END AS reason"""
    nullified_df = df.selectExpr(
        *passthrough_cols, *(f"{dialect.nullified(n)} AS {n}" for n in schema.names)
    )
    typed_df = nullified_df.selectExpr(
        "*", *(f"{_cast_expr(field)} AS _typed_{field.name}" for field in cast_fields)
    )
    validated_df = with_pushdown_barrier(
        typed_df, column_name=F.expr(invalid_column_expr)
    )
    return validated_df.selectExpr(
        *passthrough_cols, *value_exprs, reason_expr, "column_name"
    ).drop(CORRUPT_RECORD_COL)


def _cast_expr(field: StructField) -> str:
    name = field.name
    value_expr = f"try_cast({name} AS {field.dataType.simpleString()})"
    if field.dataType == LONG:
        rounded_expr = f"try_cast(try_cast({name} AS DECIMAL(38, 0)) AS BIGINT)"
        value_expr = f"IF(contains({name}, '.'), {rounded_expr}, {value_expr})"
    elif field.dataType == DOUBLE:
        # Only a number with more than 308 digits can overflow to infinity.
        value_expr = f"IF(octet_length({name}) > 308 AND abs({value_expr}) = double('inf'), NULL, {value_expr})"
    pattern = _TIMESTAMP_PATTERN if field.dataType == TIMESTAMP else _NUMBER_PATTERN
    return f"IF({name} RLIKE r'{pattern}', {value_expr}, NULL)"


def _violation_expr(field: StructField) -> str | None:
    if field.dataType != TEXT:
        return f"{field.name} IS NOT NULL AND _typed_{field.name} IS NULL"
    max_length = get_max_length(field)
    return f"length({field.name}) > {max_length}" if max_length else None
