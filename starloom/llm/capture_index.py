"""A two-level index of web captures, modeled on the ZipNum clusters used by web archives.

Each capture is stored as a line ``<url key> <page id> <JSON>``. The key reverses the host labels, so a site and its
subdomains sort together. The sorted lines are split into blocks, each compressed as a separate gzip member. Each
shard of blocks has a sparse index (``directory``) with one entry per block, and ``shards`` lists the shards. A lookup
binary-searches the shards, then the sparse index, and then range-reads the blocks that may contain the key.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
)

from starloom.llm.documents import lower_ascii
from starloom.llm.files import PendingFile, open_file, read_range
from starloom.llm.tasks import (
    Batches,
    Columns,
    as_columns,
    batch_by_size,
    map_batches,
    iter_rows,
)
from starloom.session import get_shuffle_partitions
from starloom.storage.folders import Folder

_SHARD_SCHEMA = "first string, last string, file string, directory string"
_ROWS_PER_BATCH = 4096


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key: ``https://WWW.Example.com:8080/a?b#c`` becomes ``com,example,www)/a?b``.

    A value without ``://`` is treated as a path with no host, and null as an empty path. Spaces and control
    characters are replaced with ``%20``, so the first space in an index line always marks the end of the key.
    """
    text = coalesce(url, lit(""))
    host = regexp_extract(text, r"^[^/?#]*://(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)", 1)
    path_and_query = regexp_extract(text, r"^(?:[^/?#]*://[^/?#]*)?([^#]*)", 1)
    reversed_host = array_join(reverse(split(lower_ascii(host), r"\.")), ",")
    return regexp_replace(
        concat(reversed_host, lit(")"), path_and_query), r"[\x00-\x20]", "%20"
    )


def capture_key(url: Column, page_id: Column) -> Column:
    """Build the prefix shared by a page's index lines. A null id is written as ``-``."""
    return concat_ws(
        " ", url_key(url), coalesce(page_id.cast("string"), lit("-")), lit("")
    )


def write_index(captures: DataFrame, folder: str, block_bytes: int = 1 << 18) -> None:
    """Index rows by ``url`` and ``page_id``, preserving all columns. Each task writes one shard.

    Rows are range-partitioned on the full line, so captures of a single host or URL can span multiple shards.
    """
    blocks_uri = Folder(captures.sparkSession, f"{folder}/blocks").uri

    def write_shard(batches: Batches) -> Iterator[Columns]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        shard, entries = None, []
        for block in batch_by_size(lines, len, block_bytes):
            shard = shard or PendingFile(blocks_uri)
            span = shard.append(
                gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                )
            )
            entries.append(
                {
                    "first": _extract_capture_key(block[0]),
                    "last": _extract_capture_key(block[-1]),
                    **span,
                }
            )
        if shard:
            sparse_index = PendingFile(blocks_uri)
            sparse_index.append(json.dumps(entries).encode())
            file_names = {
                "file": shard.publish(".cdxj.gz"),
                "directory": sparse_index.publish(".idx"),
            }
            yield as_columns(
                [
                    {
                        "first": entries[0]["first"],
                        "last": entries[-1]["last"],
                        **file_names,
                    }
                ]
            )

    line = concat(
        capture_key(col("url"), col("page_id")), to_json(struct(*captures.columns))
    )
    sorted_lines = (
        captures.select(line.alias("line"))
        .repartitionByRange("line")
        .sortWithinPartitions("line")
    )
    map_batches(sorted_lines, write_shard, _SHARD_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def find_captures(requests: DataFrame, folder: str, schema: str) -> DataFrame:
    """Return the indexed rows whose ``capture_key`` starts with each distinct ``prefix`` in ``requests``.

    For example, ``com,example)`` matches a host, ``com,example,`` its subdomains, and the empty prefix everything.
    A null prefix matches nothing. Block reads are repartitioned to avoid skew, since one prefix may span many blocks.
    """
    spark = requests.sparkSession
    blocks_uri = Folder(spark, f"{folder}/blocks").uri
    # Small enough to collect: there is one shard per partition of the sort that built the index.
    shard_rows = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
    broadcast_shards = spark.sparkContext.broadcast(
        [shard.asDict() for shard in sorted(shard_rows)]
    )

    def search_sparse_indexes(batches: Batches) -> Iterator[Columns]:
        @lru_cache(maxsize=4)
        def read_sparse_index(name: str) -> list[dict]:
            with open_file(blocks_uri, name) as file:
                return json.loads(file.read())

        blocks = (
            {
                "prefix": prefix,
                "file": shard["file"],
                "offset": entry["offset"],
                "length": entry["length"],
            }
            for batch in batches
            for prefix in batch["prefix"].to_pylist()
            for shard in _find_entries_for_prefix(broadcast_shards.value, prefix)
            for entry in _find_entries_for_prefix(
                read_sparse_index(shard["directory"]), prefix
            )
        )
        return map(as_columns, batch_by_size(blocks, lambda _: 1, _ROWS_PER_BATCH))

    def search_blocks(batches: Batches) -> Iterator[Columns]:
        @lru_cache(maxsize=1)
        def read_block(file: str, offset: int, length: int) -> list[str]:
            return (
                gzip.decompress(read_range(blocks_uri, file, offset, length))
                .decode()
                .split("\n")[:-1]
            )

        def find_matching_lines(prefix: str, **location: str | int) -> list[str]:
            lines = read_block(**location)
            return lines[
                bisect_left(lines, prefix) : bisect_right(
                    lines, prefix, key=lambda line: line[: len(prefix)]
                )
            ]

        matched_lines = (
            line
            for request in iter_rows(batches)
            for line in find_matching_lines(**request)
        )
        for chunk in batch_by_size(matched_lines, lambda _: 1, _ROWS_PER_BATCH):
            yield {"capture": [line.split(" ", 2)[2] for line in chunk]}

    prefixes = (
        requests.select("prefix")
        .dropna()
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks = map_batches(
        prefixes,
        search_sparse_indexes,
        "prefix string, file string, offset long, length long",
    )
    reads = blocks.repartition(
        get_shuffle_partitions(spark), "file", "offset"
    ).sortWithinPartitions("file", "offset")
    matches = map_batches(reads, search_blocks, "capture string")
    return matches.select(
        from_json("capture", schema, {"mode": "FAILFAST"}).alias("capture")
    ).select("capture.*")


def _extract_capture_key(line: str) -> str:
    key, page_id, _ = line.split(" ", 2)
    return f"{key} {page_id} "


def _find_entries_for_prefix(entries: Sequence[dict], prefix: str) -> Sequence[dict]:
    """Binary-search sorted entries for those whose ``first``-``last`` range may contain a key with the prefix."""
    start = bisect_left(entries, prefix, key=lambda entry: entry["last"])
    return entries[
        start : bisect_right(
            entries, prefix, start, key=lambda entry: entry["first"][: len(prefix)]
        )
    ]
