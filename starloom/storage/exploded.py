"""Explode an array or range column on write, for example to expand date spans into daily fact rows.

Spark's Parquet writer encodes one value at a time, which dominates load time for tables this large. Here each task
explodes and encodes whole columns with Arrow. The output is plain Parquet, with the same rows in the same order.

Functions that run in tasks are nested so that this package does not have to be installed on the executors.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from contextlib import ExitStack, suppress
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sequence, when
from pyspark.sql.types import StructType

from starloom.session import enable_concurrent_writers, temporary_setting
from starloom.storage.folders import Folder, NewFolder

# Maximum input rows per row group. A task holds only one exploded row group in memory at a time.
LISTS_PER_ROW_GROUP = 1 << 14

ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_NO_BYTE_LIMIT = str(2**31 - 1)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

RecordBatches = Iterable[pa.RecordBatch]


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str,
    explode: str | None = None,
    non_null_columns: Collection[str] = (),
) -> int:
    """Write a new Parquet folder partitioned by ``partition_by`` and return its row count.

    ``explode`` names a column of short arrays, or of structs holding the inclusive bounds of a short integer or date
    range. If set, that column is exploded to one row per element, and ``partition_by`` must be a date or integer
    column. Columns listed in ``non_null_columns`` are faster to encode. If tasks cannot access the folder through
    PyArrow, this falls back to Spark's native writer, which produces the same rows.
    """
    spark = df.sparkSession
    if explode:
        folder = NewFolder(spark, path)
        if _tasks_can_write(spark, folder):
            return _write_exploded(df, folder, partition_by, explode, non_null_columns)
        if isinstance(data_type := df.schema[explode].dataType, StructType):
            first, last = (col(explode)[name] for name in data_type.names)
            df = df.withColumn(explode, when(first <= last, sequence(first, last)))
        df = df.withColumn(explode, F.explode(explode))
    with enable_concurrent_writers(spark):
        df.write.parquet(
            path, mode="append" if explode else "error", partitionBy=partition_by
        )
    # These are the largest tables, so reading Parquet footers is cheaper than counting rows during the write.
    return spark.read.schema(df.schema).parquet(path).count()


def _write_exploded(
    df: DataFrame,
    folder: Folder,
    partition_by: str,
    explode: str,
    non_null_columns: Collection[str],
) -> int:
    """Explode and write with Arrow. Tasks may rerun, so files stay hidden unless Spark accepts their attempt."""
    spark = df.sparkSession
    uri = _to_arrow_uri(folder)

    def explode_array(array: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return all elements and their parent row indices. Reversed ranges and those with a null bound are empty."""
        if not pa.types.is_struct(array.type):
            return array.flatten(), pc.list_parent_indices(array)
        element_type = array.type[0].type
        first, last = (
            bound.view(f"int{element_type.bit_width}") for bound in array.flatten()
        )
        lengths = np.maximum(pc.subtract(last, first).fill_null(-1).to_numpy() + 1, 0)
        row_indices = pa.array(np.repeat(np.arange(len(array)), lengths))
        offsets = pc.subtract(first, np.cumsum(lengths) - lengths)
        return (
            pc.add(offsets.take(row_indices), np.arange(len(row_indices)))
            .cast(first.type)
            .view(element_type),
            row_indices,
        )

    def explode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        elements, row_indices = explode_array(batch[explode])

        def build_column(name: str) -> pa.Array:
            if name == explode:
                return elements
            values = (
                batch[name].dictionary_encode()
                if batch[name].type == pa.string()
                else batch[name]
            )
            return pc.take(values, row_indices, boundscheck=False)

        columns = {
            name: build_column(name)
            for name in batch.schema.names
            if name != partition_by
        }
        fields = [
            pa.field(name, values.type, name not in non_null_columns)
            for name, values in columns.items()
        ]
        return pa.record_batch(list(columns.values()), schema=pa.schema(fields))

    def get_writer_options(schema: pa.Schema) -> dict[str, Any]:
        """Return Parquet options. LZ4 compresses repeated numbers almost as well as a dictionary, without lookups."""
        string_columns = [
            field.name for field in schema if pa.types.is_dictionary(field.type)
        ]
        return {
            "compression": {
                name: "snappy" if name in string_columns else "lz4"
                for name in schema.names
            },
            "use_dictionary": string_columns,
            "write_statistics": [
                name for name in schema.names if name not in string_columns
            ],
            "store_schema": False,
            "write_page_index": True,
            "write_page_checksum": True,
        }

    def write_batches(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        file_name = f"part-{uuid4().hex}.parquet"
        writers = {}
        row_counts = Counter()
        with ExitStack() as stack:
            for batch in batches:
                partition_values = batch[partition_by].dictionary_encode(
                    null_encoding="encode"
                )
                for index, value in enumerate(partition_values.dictionary.to_pylist()):
                    partition = (
                        f"{partition_by}={_NULL_PARTITION if value is None else value}"
                    )
                    row_group = explode_batch(
                        batch.filter(pc.equal(partition_values.indices, index))
                    )
                    if not len(row_group):
                        continue
                    if partition not in writers:
                        fs.create_dir(f"{root}/{partition}")
                        options = get_writer_options(row_group.schema)
                        writer = pq.ParquetWriter(
                            f"{root}/{partition}/_{file_name}",
                            row_group.schema,
                            fs,
                            **options,
                        )
                        writers[partition] = stack.enter_context(writer)
                    writers[partition].write_batch(row_group)
                    row_counts[partition] += len(row_group)
        for partition, row_count in row_counts.items():
            yield pa.record_batch(
                {"part": [partition], "name": [file_name], "size": [row_count]}
            )

    # Limit Arrow batches by row count only. With a byte limit, Spark recomputes the batch size after every row.
    with (
        temporary_setting(spark, ARROW_BATCH_ROWS_KEY, str(LISTS_PER_ROW_GROUP)),
        temporary_setting(spark, ARROW_BATCH_BYTES_KEY, _NO_BYTE_LIMIT),
    ):
        staged_files = df.mapInArrow(
            write_batches, "part string, name string, size bigint"
        ).collect()
    for partition, file_name, _ in staged_files:
        folder.rename(f"{partition}/_{file_name}", f"{partition}/{file_name}")
    return sum(staged_file.size for staged_file in staged_files)


def _tasks_can_write(spark: SparkSession, folder: Folder) -> bool:
    """Check that a task can copy a marker file in the folder, since PyArrow ignores the Hadoop configuration."""
    uri = _to_arrow_uri(folder)
    marker = f"_{uuid4().hex}"
    folder.publish(marker, "")

    def copy_marker(batches: RecordBatches) -> RecordBatches:
        with suppress(OSError, pa.ArrowException):
            fs, root = FileSystem.from_uri(uri)
            fs.copy_file(f"{root}/{marker}", f"{root}/{marker}-copy")
        return batches

    spark.range(0, 1, 1, 1).mapInArrow(copy_marker, "id bigint").collect()
    return folder.read(f"{marker}-copy") is not None


def _to_arrow_uri(folder: Folder) -> str:
    return re.sub("^s3[an]:", "s3:", folder.uri)
