"""Test helpers for building small source tables and comparing Spark results with reference SQL."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.operators import keys
from starloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,4)": pa.decimal128(10, 4),
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


@contextmanager
def planned_as_if_large(spark):
    """Force large-input query plans: disable partition coalescing, auto-broadcast and single-sort key assignment."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keys, "SINGLE_SORT_ROWS", 0)
        for name, value in options.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in options:
                spark.conf.unset(name)


def make_arrow_table(rows, ddl):
    columns = [column.split() for column in re.split(r", ", ddl)]
    arrays = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(columns)
    }
    return pa.table(arrays)


def make_df(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(list(rows), ddl), ddl)


def append_source_file(source_dir, table, rows):
    """Append the rows to a source table as a new Parquet file."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table]), table_dir / f"{uuid4().hex}.parquet"
    )


def write_sources(source_dir, **tables):
    """Write all source tables and return the directory path. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_source_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(source_dir, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, source_dir, sql, all_columns=True):
    """Assert that the DataFrame has the same schema and rows as the SQL result, ignoring row order.

    If `all_columns` is False, compare only the columns returned by the SQL query.
    """
    expected = query_duckdb(source_dir, sql)
    actual = (df if all_columns else df.select(expected.column_names)).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _count_row_occurrences(actual)
    expected_rows = _count_row_occurrences(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"


def _count_row_occurrences(table):
    def normalize_float(value):
        # Add a small offset so ratios such as 1/512 do not fall exactly on a rounding boundary.
        return f"{value + 1.234567e-11:.8f}" if isinstance(value, float) else value

    return Counter(
        zip(*(map(normalize_float, column.to_pylist()) for column in table.columns))
    )
