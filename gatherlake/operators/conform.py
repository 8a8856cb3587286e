"""Cast computed values to a table's declared types without clamping or truncating them."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from gatherlake.sources.schemas import get_max_length

CAST_ERROR_COLUMN = "misfit"


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_exprs: str
) -> DataFrame:
    """Cast to ``schema``, rounding fractions, and append ``misfit`` and ``extra_exprs``.

    The error column ``misfit`` is null for valid rows. Otherwise it contains ``<column>=<value>``
    for the first value that overflows its type or exceeds its maximum length.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    projections, checks = [], []
    for field in schema:
        name = field.name
        cast_sql = _build_cast_sql(field, source_types[field.name])
        projections.append(f"{cast_sql} AS {name}")
        message_sql = f"concat('{name}=', CAST({name} AS STRING))"
        if cast_sql != name:
            checks.append(
                f"WHEN {name} IS NOT NULL AND {cast_sql} IS NULL THEN {message_sql}"
            )
        if get_max_length(field):
            checks.append(
                f"WHEN length({name}) > {get_max_length(field)} THEN {message_sql}"
            )
    error_sql = f"CASE {' '.join(checks)} END" if checks else "CAST(NULL AS STRING)"
    return df.selectExpr(
        *projections, f"{error_sql} AS {CAST_ERROR_COLUMN}", *extra_exprs
    )


def _build_cast_sql(field: StructField, source_type: DataType) -> str:
    if source_type == field.dataType:
        return field.name
    # A plain cast to an integer would truncate.
    needs_rounding = isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    )
    value_sql = f"round({field.name})" if needs_rounding else field.name
    return f"try_cast({value_sql} AS {field.dataType.simpleString()})"
