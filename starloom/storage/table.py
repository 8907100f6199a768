"""Table definitions: schemas, column constraints, keys and the lineage columns shared by all dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from starloom.functions.dates import MIN_DATE, MAX_DATE

UNKNOWN_KEY = -1
EFFECTIVE_DATE = "row_effective_date"
EXPIRATION_DATE = "row_expiration_date"
REJECT_REASON = "reject_reason"
SOURCE_ROWS = "source_rows"

# Lineage values for unknown members: always valid, with no associated user, source system or batch.
_UNKNOWN_LINEAGE = {
    EFFECTIVE_DATE: MIN_DATE,
    EXPIRATION_DATE: MAX_DATE,
    "last_update_user": "",
    "src_system_code": "",
    "insert_batch_sk": UNKNOWN_KEY,
    "update_batch_sk": UNKNOWN_KEY,
}


def required(name: str, data_type: DataType) -> StructField:
    """Define a non-nullable column."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Define a nullable column."""
    return StructField(name, data_type, nullable=True)


def get_storage_type(column: StructField) -> DataType:
    """Return the column's type as stored in Parquet, which does not support length limits."""
    return StringType() if isinstance(column.dataType, VarcharType) else column.dataType


def lineage_columns(validity_type: DataType | None = None) -> tuple[StructField, ...]:
    """Return the validity period columns (dates by default) and the user, source system and batch audit columns."""
    return (
        required(EFFECTIVE_DATE, validity_type or DateType()),
        required(EXPIRATION_DATE, validity_type or DateType()),
        required("last_update_user", StringType()),
        required("src_system_code", VarcharType(15)),
        required("insert_batch_sk", LongType()),
        required("update_batch_sk", LongType()),
    )


@dataclass(frozen=True)
class Lineage:
    """The audit metadata that a batch adds to the rows it writes."""

    batch_sk: int
    as_of: date
    user: str
    system: str


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a warehouse table.

    Attributes:
        name: The table name, which is also its folder in the warehouse.
        columns: Column names, types and constraints. ``VarcharType`` declares a maximum length.
        key: The primary key columns. For a dimension, this is the surrogate key.
        system: The source system code, written to rows that have lineage columns.
        unknown: For a dimension, the attribute values of the unknown member (key -1).
        partition_by: The partition column. Partitions can be overwritten individually.
        upsert_on: The upsert key columns. For each key, rows from the latest batch supersede older ones.
        compacted: Whether small folders are compacted on write. Compaction is always on if ``upsert_on`` is set.
        phases: The audit phases for a load that fails before its first write to the table, and from that write on.
    """

    name: str
    columns: Sequence[StructField]
    key: Sequence[str] = ()
    system: str = ""
    unknown: Mapping[str, Any] | None = None
    partition_by: str | None = None
    upsert_on: Sequence[str] = ()
    compacted: bool = False
    phases: tuple[str | None, str | None] = ("STAGE", "LOAD")

    @property
    def sk(self) -> str:
        """The surrogate key column of a dimension."""
        (name,) = self.key
        return name

    @property
    def label(self) -> str:
        """The label column of a lookup dimension, which directly follows the surrogate key."""
        return self.columns[1].name

    @property
    def schema(self) -> StructType:
        """The schema used to read the table."""
        return StructType(
            [
                StructField(column.name, get_storage_type(column))
                for column in self.columns
            ]
        )

    @property
    def quarantine(self) -> "Table":
        """The quarantine table, which stores rejected rows as JSON with as-of date, reason and source row count."""
        columns = (
            required("as_of", DateType()),
            required(REJECT_REASON, StringType()),
            required("record", StringType()),
            required(SOURCE_ROWS, LongType()),
        )
        return Table(f"{self.name}_quarantine", columns)

    def fields(self, *names: str) -> list[StructField]:
        """Return the field definitions of the named columns."""
        fields_by_name = {column.name: column for column in self.columns}
        return [fields_by_name[name] for name in names]

    def arrange(self, df: DataFrame, explode: str | None = None) -> DataFrame:
        """Conform ``df`` to the table schema by selecting columns by name, in order, and casting them.

        The ``explode`` column remains an array of its declared type, or a struct of first and last range bounds.
        """
        column_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if explode:
            sql_type = column_types[explode]
            is_range = isinstance(df.schema[explode].dataType, StructType)
            column_types[explode] = (
                f"struct<first: {sql_type}, last: {sql_type}>"
                if is_range
                else f"array<{sql_type}>"
            )
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type})"
                for name, sql_type in column_types.items()
            )
        )

    def initial_rows(self, spark: SparkSession) -> DataFrame:
        """Return the table's contents before its first load: the unknown member if defined, otherwise no rows."""
        values = (
            {}
            if self.unknown is None
            else {self.sk: UNKNOWN_KEY, **_UNKNOWN_LINEAGE, **self.unknown}
        )
        literals = [
            lit(values.get(column.name)).alias(column.name) for column in self.columns
        ]
        seed_df = self.arrange(spark.sql("VALUES (0)").select(literals))
        return seed_df if values else seed_df.filter(lit(False))
