"""The constraints that a database would enforce and Parquet does not: keys, column limits and foreign keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructField,
    VarcharType,
)

from starloom.functions.text import parse_integer
from starloom.storage.table import REJECT_REASON, required, get_storage_type

_NULL = "null"
_TOO_LONG = "too long"
_NOT_CONVERTIBLE = "not convertible"
_REPORT_COLUMNS = {
    _NULL: "null_violations",
    _TOO_LONG: "too_long",
    _NOT_CONVERTIBLE: "not_convertible",
}


class DuplicateKeyError(ValueError):
    """Raised when rows violate a table's unique key constraint."""


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``records`` and any extra aggregates."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("records"), *aggregates)
        .filter("records > 1")
    )


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key is duplicated, reporting the most frequent one."""
    top_duplicate = (
        find_duplicate_keys(df, key_cols).orderBy(desc("records"), *key_cols).first()
    )
    if top_duplicate:
        key_values = ", ".join(f"{name}={top_duplicate[name]}" for name in key_cols)
        raise DuplicateKeyError(
            f"duplicate key ({key_values}) in {top_duplicate.records} rows"
        )


def conform_to_schema(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Cast columns to their declared types and set ``reject_reason`` on rows that violate a constraint.

    An existing reject reason is preserved.
    """
    schema = df.schema
    reasons = [col(REJECT_REASON)] if REJECT_REASON in schema.names else []
    casts = {}
    for field in fields:
        source_type = schema[field.name].dataType
        reasons += [
            when(violated, f"{field.name}: {kind}")
            for kind, violated in _violation_conditions(field, source_type).items()
        ]
        if source_type != get_storage_type(field):
            casts[field.name] = _cast_to_declared_type(field, source_type)
    return df.withColumns(
        {**casts, REJECT_REASON: coalesce(*reasons, lit(None).cast("string"))}
    )


def reject_incomplete(df: DataFrame, *required_cols: str) -> DataFrame:
    """Return only the rows with a null in ``required_cols``, with a ``reject_reason`` naming the first such column."""
    validated_df = conform_to_schema(
        df, [required(name, df.schema[name].dataType) for name in required_cols]
    )
    return validated_df.filter(
        " OR ".join(f"`{name}` IS NULL" for name in required_cols)
    )


def count_constraint_violations(
    df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Count the rows checked and the null, too long and non-convertible values per column, in a single pass."""

    def build_field_report(field: StructField) -> Column:
        violations = _violation_conditions(field, df.schema[field.name].dataType)
        counts = [
            count_if(violations.get(kind, lit(False))).alias(name)
            for kind, name in _REPORT_COLUMNS.items()
        ]
        return struct(
            lit(field.name).alias("column_name"), count("*").alias("checked"), *counts
        )

    return df.agg(array(*map(build_field_report, fields)).alias("findings")).select(
        inline("findings")
    )


def count_foreign_key_violations(
    df: DataFrame,
    fk_col: str,
    target_df: DataFrame,
    target_col: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row with the counts of total rows, rows with a null ``fk_col``, orphan rows and orphan keys.

    The referenced row must also match on ``scope_cols``. Both sides are reduced to one row per key before
    the join, so hot keys cause no skew.
    """
    key_counts = df.groupBy(col(fk_col).alias("value"), *scope_cols).count()
    target_keys = (
        target_df.select(col(target_col).alias("value"), *scope_cols)
        .distinct()
        .withColumn("found", lit(True))
    )
    is_orphan = col("value").isNotNull() & col("found").isNull()
    return (
        key_counts.join(target_keys, ["value", *scope_cols], "left")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_distinct(when(is_orphan, col("value"))).alias("orphan_keys"),
        )
        .fillna(0)
    )


def _violation_conditions(
    field: StructField, source_type: DataType
) -> dict[str, Column]:
    """Return a condition for each constraint of ``field`` that a value of ``source_type`` can violate."""
    violations = {}
    if not field.nullable:
        violations[_NULL] = isnull(field.name)
    if isinstance(field.dataType, VarcharType):
        violations[_TOO_LONG] = length(field.name) > field.dataType.length
    if source_type != get_storage_type(field):
        violations[_NOT_CONVERTIBLE] = isnotnull(field.name) & isnull(
            _cast_to_declared_type(field, source_type)
        )
    return violations


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column:
    if source_type == StringType() and field.dataType == IntegerType():
        return parse_integer(field.name)
    return col(field.name).try_cast(get_storage_type(field))
