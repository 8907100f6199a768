"""Running NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.storage.folders import TemporaryFolder
from starloom.storage.scratch import get_checkpoint_dir

# NumPy makes several arrays with eight bytes per character of a slice, and these should fit the CPU's cache.
SLICE_BYTES = 1 << 17

# The JVM and the worker each hold copies of a batch outside the heap, where an executor has little room.
BATCH_BYTES = 1 << 22
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Let the session's Python workers import this library, and bound their batches unless the caller has."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if context in _prepared_contexts or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    folder.publish("starloom-tasks.zip", content.getvalue())
    context.addPyFile(f"{folder.uri}/starloom-tasks.zip")
    _prepared_contexts.add(context)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields named columns, which are converted to the types of ``schema``."""
    prepare_workers(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The worker outlives its task, and should not sit on memory that the executor's next task needs.
        pa.default_memory_pool().release_unused()

    run.__name__ = getattr(work, "__name__", run.__name__)
    return rows.mapInArrow(run, result_type)


def slice_by_text_bytes(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``limit`` bytes of ``text`` plus one row. No text is cut."""
    for batch in batches:
        # Rows cost memory too, so a slice of empty texts is bounded as well.
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        firsts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        ).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


def iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    """The rows one by one, converted a few at a time."""
    for batch in batches:
        for first in range(0, len(batch), 256):
            yield from batch.slice(first, 256).to_pylist()


def batch_by_size(
    items: Iterable[Any], size_of: Callable[[Any], int], limit: int
) -> Iterator[list[Any]]:
    """Consecutive items in lists, each closed by the item that takes its size to ``limit``."""
    group, size = [], 0
    for item in items:
        group.append(item)
        size += size_of(item)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def as_columns(rows: list[Columns]) -> Columns:
    """Turn one or more rows with the same names into columns."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Cut the bytes of ``values`` into consecutive strings of so many elements each."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    wide = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )
    return wide.cast(pa.binary())


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the edges between the strings."""
    wide = strings.cast(pa.large_binary())
    edges = np.frombuffer(wide.buffers()[1], np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(wide.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]],
        edges - edges[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
