"""Read and write source tables as JSON Lines, a splittable format that distinguishes nulls from empty strings."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import JSON_OPTIONS
from starloom.sources.tables import SCHEMAS

MALFORMED_LINE = "malformed_line"


def write_export(df: DataFrame, export_dir: str) -> None:
    """Write ``df`` to a new directory as JSON Lines, with microsecond-precision timestamps."""
    df.write.options(**JSON_OPTIONS).json(export_dir)


def read_export(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read a source table export with its declared schema. Corrupt records are captured in ``malformed_line``."""
    reader = spark.read.schema(f"{SCHEMAS[table]}, {MALFORMED_LINE} string")
    return reader.json(
        export_dir, mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED_LINE
    )
