"""Write web pages to WARC 1.1 archives (ISO 28500) and read them back by byte range using a capture index.

``<folder>/warc`` holds the archives, in which each record is a separate gzip member, and ``<folder>/index``
stores each record's location; see ``capture_index``. Large payloads are deduplicated: each is stored once in a
response record, and other pages with the same payload get revisit records that refer to it.
"""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from starloom.llm.capture_index import capture_key, find_captures, write_index
from starloom.llm.files import CorruptDataError, PendingFile, open_file
from starloom.llm.tasks import (
    Batches,
    Columns,
    as_columns,
    batch_by_size,
    map_batches,
    iter_rows,
)
from starloom.operators.joins import salted_join
from starloom.session import get_shuffle_partitions
from starloom.storage.folders import Folder
from starloom.storage.scratch import Scratch

# Schema of a capture index entry. For a revisit, ``original`` is the location of the response record.
CAPTURE_SCHEMA = (
    "page_id long, url string, file string, offset long, length long, "
    "original struct<file: string, offset: long, length: long>"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_GZIP_WBITS = 31
_BATCH_BYTES = 1 << 22

# A task buffers an archive's captures until the file is closed, so cap the count in case records are tiny.
_RECORDS_PER_FILE = 50_000

# Records in the same archive byte range of this size are read by the same task.
_READ_RANGE_BYTES = 1 << 20


class WarcRecord(NamedTuple):
    """A WARC record's header fields and the body of the HTTP message it contains."""

    fields: dict[str, str]
    payload: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 28,
    index_block_bytes: int = 1 << 18,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder, and index the records.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest id becomes the response and the rest become revisits. Null ids
    sort first, and ties go to the last URL in sort order. Rows with the same id and URL as the response are also
    stored as responses. Other columns are ignored, and empty input produces an empty index.

    Args:
        captured_at: Capture timestamp for all records. Defaults to the current time.
        file_bytes: Size at which an archive is closed and a new one is started.
    """
    spark = pages.sparkSession
    if Folder(spark, f"{folder}/index").exists():
        raise FileExistsError(f"{folder} already holds archives")
    archives_uri = Folder(spark, f"{folder}/warc").uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_records(batches: Batches) -> Iterator[Columns]:
        page_iter = iter_rows(batches)
        while page := next(page_iter, None):
            archive, captures = PendingFile(archives_uri), []
            while page:
                location = archive.append(
                    zlib.compress(_format_record(page, date), 6, _GZIP_WBITS)
                )
                captures.append(
                    {
                        **location,
                        **{
                            name: page[name]
                            for name in ("page_id", "url", "shared", "revisits")
                        },
                    }
                )
                page = (
                    next(page_iter, None)
                    if archive.size < file_bytes and len(captures) < _RECORDS_PER_FILE
                    else None
                )
            yield {
                "file": [archive.publish(".warc.gz")] * len(captures),
                **as_columns(captures),
            }

    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    # WARC records use SHA-1 by convention, but it has known collisions, so deduplicate on SHA-256.
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    with Scratch(spark) as scratch:
        responses, _ = scratch.save(
            payloads.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "url")).alias("response"),
                count("*").alias("pages"),
            )
            .filter("pages > 1")
        )
        # Include the source partition id in the salt so that even large numbers of identical rows are spread out.
        salted = payloads.withColumn("origin", F.hash("page_id", spark_partition_id()))
        records = salted_join(
            salted, responses, ["content"], "left", spread_by="origin", profile=payloads
        ).select(
            *("page_id", "url", "payload", "response"),
            when(isnotnull("response"), col("content")).alias("shared"),
            expr("response IS NOT NULL AND response != struct(page_id, url)").alias(
                "revisits"
            ),
        )
        schema = "page_id long, url string, file string, offset long, length long, shared binary, revisits boolean"
        captures, _ = scratch.save(map_batches(records, write_records, schema))

        response_captures = captures.filter("NOT revisits")
        original = F.min(struct("file", "offset", "length")).alias("original")
        originals, _ = scratch.save(
            response_captures.dropna(subset="shared").groupBy("shared").agg(original)
        )
        revisit_captures = salted_join(
            captures.filter("revisits"), originals, ["shared"]
        )
        index_entries = revisit_captures.unionByName(
            response_captures, allowMissingColumns=True
        ).drop("shared", "revisits")
        write_index(index_entries, f"{folder}/index", index_block_bytes)


def read_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Look up each ``url`` and ``page_id`` in the index and read its records once; see ``read_records``."""
    prefixes = pages.select(
        capture_key(col("url").cast("string"), col("page_id")).alias("prefix")
    )
    return read_records(
        find_captures(prefixes, f"{folder}/index", CAPTURE_SCHEMA), folder
    )


def read_site(spark: SparkSession, folder: str, host: str) -> DataFrame:
    """Read the records for a host and all its subdomains; see ``read_records``."""
    host_key = ",".join(reversed(host.lower().split(".")))
    prefixes = spark.range(1).select(
        explode(lit([f"{host_key})", f"{host_key},"])).alias("prefix")
    )
    return read_records(
        find_captures(prefixes, f"{folder}/index", CAPTURE_SCHEMA), folder
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record: ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``.

    A revisit resolves to the payload of its response, whose page id is ``refers_to``. Every payload is verified
    against its record's digest, and corrupt data fails the read with ``CorruptDataError``.
    """
    spark = captures.sparkSession
    archives_uri = Folder(spark, f"{folder}/warc").uri

    def read_ranges(batches: Batches) -> Iterator[Columns]:
        open_archive = lru_cache(maxsize=8)(lambda name: open_file(archives_uri, name))

        def read_record(file: str, offset: int, length: int) -> WarcRecord:
            return parse_record(open_archive(file).read_at(length, offset))

        read_cached_response = lru_cache(maxsize=8)(read_record)

        def resolve_capture(capture: dict) -> Columns:
            fields, payload = read_record(
                capture["file"], capture["offset"], capture["length"]
            )
            if fields["WARC-Type"] == "revisit":
                payload = read_cached_response(**capture["original"]).payload
            if _digest(payload) != fields["WARC-Payload-Digest"]:
                raise CorruptDataError(
                    f"the payload of {fields['WARC-Record-ID']} does not match its digest"
                )
            return {
                "page_id": _parse_optional_int(fields.get("Page-ID")),
                "url": capture["url"],
                "record_type": fields["WARC-Type"],
                "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
                "payload": payload,
            }

        records = map(resolve_capture, iter_rows(batches))
        return map(
            as_columns,
            batch_by_size(
                records, lambda record: 1024 + len(record["payload"]), _BATCH_BYTES
            ),
        )

    range_id = expr(f"offset div {_READ_RANGE_BYTES}")
    partitioned = captures.repartition(
        get_shuffle_partitions(spark), "file", range_id
    ).sortWithinPartitions("file", "offset")
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload binary"
    )
    return map_batches(partitioned, read_ranges, schema)


def parse_record(member: bytes) -> WarcRecord:
    """Decompress and parse a gzip member containing one response or revisit record."""
    try:
        header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(b"\r\n\r\n")
    except zlib.error as error:
        raise CorruptDataError("a record cannot be unpacked") from error
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(body) != int(fields["Content-Length"]) + 4
    ):
        raise CorruptDataError("a record is not framed as its header says")
    return WarcRecord(fields, body[:-4].partition(b"\r\n\r\n")[2])


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = _digest(page["payload"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if page["revisits"] else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
    }
    if page["revisits"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["response"], digest, date),
            "WARC-Refers-To-Target-URI": _escape_target_uri(page["response"]["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["response"]["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can derive its response's id without reading that record."""
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode the characters that are not allowed in a header. The index stores the original URL."""
    return quote(url, string.punctuation) if url else _PLACEHOLDER_URL


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
