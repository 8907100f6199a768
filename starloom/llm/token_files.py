"""Read and write a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

``<folder>/data`` contains the token files and ``<folder>/blocks`` a Parquet index of their blocks. File layout::

    magic | frame(frequency table) | frame(block) | frame(block) | ...
    block = frame(document ids and sizes) | frame(segment) | frame(segment) | ...
    frame = length (8 bytes) | CRC-32 (4 bytes) | content

Each file has one frequency table, computed over all its tokens and shared by its blocks, so the corpus is
tokenized only once and every file is self-contained. A block contains whole documents and is the unit of read
parallelism. Each of its segments starts at an encoder checkpoint; see ``rans``.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from starloom.llm import rans
from starloom.llm.documents import doc_id, text_hash, text_or_empty
from starloom.llm.files import CorruptDataError, PendingFile, read_range
from starloom.llm.tasks import (
    Batches,
    Columns,
    as_columns,
    to_binary_array,
    batch_by_size,
    lengths_to_offsets,
    map_batches,
    iter_rows,
    slice_by_text_bytes,
)
from starloom.llm.tokens import TOKENIZE_BATCH_BYTES, Vocabulary
from starloom.session import get_shuffle_partitions
from starloom.storage.folders import Folder
from starloom.storage.scratch import Scratch

MAGIC = b"SLRANS01"

_FRAME_HEADER = struct.Struct("<QI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("size", "<i8")])
_BLOCK_INDEX_SCHEMA = (
    "file string, header_length long, offset long, length long, first_doc_id long, last_doc_id long, "
    "start long, n_tokens long"
)


class _Block(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_bytes: int = TOKENIZE_BATCH_BYTES,
    file_tokens: int = 1 << 23,
) -> None:
    """Tokenize every document and write the token ids to a new folder.

    Null or empty text is stored as just the end token. Every row is written: null ids sort first, and rows with
    the same id are ordered by text hash. Other columns are ignored, and empty input produces an empty block
    index.

    Args:
        block_bytes: Approximate number of text bytes per block.
        file_tokens: Approximate number of tokens per file. Each task buffers one file's tokens in memory.
    """
    spark = docs.sparkSession
    if Folder(spark, f"{folder}/blocks").exists():
        raise FileExistsError(f"{folder} already holds token files")
    data_uri = Folder(spark, f"{folder}/data").uri

    def encode_files(batches: Batches) -> Iterator[Columns]:
        slices = slice_by_text_bytes(batches, block_bytes)
        # Copy the doc_id column; otherwise each block would keep the text of its whole batch in memory.
        blocks = (
            _Block(
                pa.concat_arrays([batch["doc_id"]]), *vocabulary.encode(batch["text"])
            )
            for batch in slices
        )
        token_offset = 0
        for file_blocks in batch_by_size(
            blocks, lambda block: len(block.ids), file_tokens
        ):
            yield _write_file(data_uri, file_blocks, token_offset)
            token_offset += sum(len(block.ids) for block in file_blocks)

    # The source partition id acts as a salt, spreading large numbers of identical rows across tasks.
    salted_df = docs.select(
        doc_id(), text_hash(), spark_partition_id().alias("origin"), text_or_empty()
    )
    sorted_df = salted_df.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    written_df = map_batches(
        sorted_df.select("doc_id", "text"), encode_files, _BLOCK_INDEX_SCHEMA
    )
    with Scratch(spark) as scratch:
        blocks_df, _ = scratch.save(written_df.withColumn("task", spark_partition_id()))
        totals_df = blocks_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        offsets_df = totals_df.select(
            "task",
            (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("shift"),
        )
        index_df = blocks_df.join(offsets_df, "task").withColumn(
            "start", col("start") + col("shift")
        )
        index_df.drop("task", "shift").write.parquet(f"{folder}/blocks")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian uint32 values. Corrupt data fails the read with ``CorruptDataError``.

    Args:
        between: Inclusive ``doc_id`` range to read. Only the segments containing those documents are decoded.
    """
    data_uri = Folder(spark, f"{folder}/data").uri

    def decode_blocks(batches: Batches) -> Iterator[Columns]:
        load_table = lru_cache(maxsize=1)(
            lambda file, length: _read_frequency_table(
                read_range(data_uri, file, 0, length)
            )
        )
        for block in iter_rows(batches):
            data = read_range(data_uri, block["file"], block["offset"], block["length"])
            yield from _read_block(
                data,
                load_table(block["file"], block["header_length"]),
                block["start"],
                between,
            )

    index_df = spark.read.schema(_BLOCK_INDEX_SCHEMA).parquet(f"{folder}/blocks")
    if between:
        index_df = index_df.filter(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    # The index is tiny relative to the decoding work, so fix the partition count to stop Spark from coalescing.
    partitioned_df = index_df.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).sortWithinPartitions("start")
    return map_batches(
        partitioned_df,
        decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_file(data_uri: str, blocks: list[_Block], token_offset: int) -> Columns:
    alphabet_size = 1 + max(int(block.ids.max()) for block in blocks)
    table = rans.FrequencyTable.from_counts(
        sum(np.bincount(block.ids, minlength=alphabet_size) for block in blocks)
    )
    pending_file = PendingFile(data_uri)
    header = pending_file.append(MAGIC + _encode_frame(table.to_bytes()))
    index_rows = []
    for doc_ids, ids, sizes in blocks:
        documents = np.rec.fromarrays(
            [doc_ids.fill_null(0), doc_ids.is_null(), sizes], _DOCUMENT_DTYPE
        )
        payloads = [zlib.compress(documents.tobytes()), *rans.encode(ids, table)]
        location = pending_file.append(
            _encode_frame(b"".join(map(_encode_frame, payloads)))
        )
        id_bounds = {
            "first_doc_id": doc_ids.fill_null(-(1 << 63))[0].as_py(),
            "last_doc_id": doc_ids[-1].as_py(),
        }
        index_rows.append(
            {
                **location,
                **id_bounds,
                "header_length": header["length"],
                "start": token_offset,
                "n_tokens": len(ids),
            }
        )
        token_offset += len(ids)
    return {
        "file": [pending_file.publish(".rans")] * len(index_rows),
        **as_columns(index_rows),
    }


def _read_frequency_table(header: bytes) -> rans.FrequencyTable:
    if not header.startswith(MAGIC):
        raise CorruptDataError("this is not a token file")
    return rans.FrequencyTable.from_bytes(*_decode_frames(header[len(MAGIC) :]))


def _read_block(
    data: bytes,
    table: rans.FrequencyTable,
    token_offset: int,
    between: tuple[int, int] | None,
) -> Iterator[Columns]:
    doc_metadata, *segments = _decode_frames(*_decode_frames(data))
    documents = np.frombuffer(zlib.decompress(doc_metadata), _DOCUMENT_DTYPE)
    doc_offsets = lengths_to_offsets(documents["size"])[:-1]
    if between:
        in_range = (
            ~documents["no_id"]
            & (documents["doc_id"] >= between[0])
            & (documents["doc_id"] <= between[1])
        )
        documents = documents[in_range]
        doc_offsets = doc_offsets[in_range]
    if len(documents):
        sizes = documents["size"].copy()
        start = doc_offsets[0]
        end = doc_offsets[-1] + sizes[-1]
        segment_offsets = lengths_to_offsets(
            [rans.segment_token_count(segment) for segment in segments]
        )
        start_segment = np.searchsorted(segment_offsets, start, side="right") - 1
        end_segment = np.searchsorted(segment_offsets, end)
        ids = np.concatenate(
            [
                rans.decode(segment, table)
                for segment in segments[start_segment:end_segment]
            ]
        )
        yield {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["no_id"].copy()
            ),
            "start": token_offset + doc_offsets,
            "n_tokens": sizes,
            "ids": to_binary_array(
                ids[start - segment_offsets[start_segment] :], sizes
            ),
        }


def _encode_frame(content: bytes) -> bytes:
    return _FRAME_HEADER.pack(len(content), zlib.crc32(content)) + content


def _decode_frames(data: bytes) -> list[bytes]:
    """Return the payloads of one or more consecutive frames, verifying each checksum."""
    payloads, position = [], 0
    while position + _FRAME_HEADER.size <= len(data):
        length, checksum = _FRAME_HEADER.unpack_from(data, position)
        position += _FRAME_HEADER.size + length
        payloads.append(data[position - length : position])
        if zlib.crc32(payloads[-1]) != checksum:
            raise CorruptDataError("a frame does not match its checksum")
    if not payloads or position != len(data):
        raise CorruptDataError("a frame is cut short")
    return payloads
