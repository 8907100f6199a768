"""Exact deduplication with an extendible hash index (Fagin et al. 1979), using only DataFrame operations.

Each text is keyed by its hash. The leading bits of the key select a directory slot, which points to a bucket,
so each bucket covers a key range. A bucket is assigned to a partition (its ``owner``), which compares texts
byte for byte and resolves hash collisions by chaining. The index folder contains:

- ``directory.json``: the bucket, bucket depth and assigned partitions for each slot.
- ``rows``: the key of every document.
- ``buckets``: the output of each partition, in key order, with one entry per distinct text.
- ``overflow``: the merged entries of buckets that span multiple partitions.

Splitting a bucket cannot separate duplicates of the same text. A bucket skewed by duplicates is instead spread
over several partitions as overflow pages, and only the distinct texts of those pages are merged afterwards.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.llm.documents import (
    apply_keep_decisions,
    doc_id,
    lower_ascii,
    text_hash,
    text_or_empty,
)
from starloom.operators.joins import salted_join
from starloom.session import get_shuffle_partitions
from starloom.storage.folders import Folder
from starloom.storage.scratch import write_with_metrics

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots. Beyond that, buckets grow instead.
MAX_DEPTH = 18

# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 64
_MIN_BUCKET_BYTES = 1 << 16
_DIRECTORY_SCHEMA = "slot long, bucket int, depth int, first_owner int, owners int"


class Bucket(NamedTuple):
    """The range of keys whose first ``depth`` bits equal ``prefix``."""

    depth: int
    prefix: int

    def share(self, prefix_sums: Sequence[int]) -> int:
        """Return this bucket's total, given prefix sums (starting at 0) over equal-width key ranges."""
        width = (len(prefix_sums) - 1) >> self.depth
        return prefix_sums[(self.prefix + 1) * width] - prefix_sums[self.prefix * width]


def find_exact_duplicates(
    docs: DataFrame, index_dir: str, bucket_bytes: int = 1 << 26, key_bits: int = 63
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark the row with the largest id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the lowercased text) and
    ``text_hash`` for every input row. Null text is treated as empty, and null ids sort lowest. Duplicate rows are
    each counted and returned; if several rows tie for the largest id, exactly one is kept. Other columns are
    ignored, and empty input produces an empty result.

    Args:
        index_dir: A new folder for the index, accessible to all executors. The result is read from it.
        bucket_bytes: Buckets with more bytes of distinct text than this are split.
        key_bits: Key length in bits. Shorter keys collide more often, which is slower but gives the same result.
    """
    spark = docs.sparkSession

    def materialize(
        df: DataFrame, name: str, **metric_exprs: Column
    ) -> tuple[DataFrame, dict]:
        metrics = write_with_metrics(df, f"{index_dir}/{name}", **metric_exprs)
        return spark.read.schema(df.schema).parquet(f"{index_dir}/{name}"), metrics

    texts = docs.select(
        doc_id(), text_hash(), lower_ascii(text_or_empty()).alias("text")
    )
    keyed_texts = texts.withColumn(
        "key", shiftrightunsigned(xxhash64("text"), 64 - key_bits)
    )
    row_keys, metrics = materialize(
        _drop_text(keyed_texts, lit(0)), "rows", size=F.sum("size")
    )

    # Use smaller buckets for small corpora so that every core gets one.
    total_bytes = metrics["size"] or 0
    capacity = min(
        bucket_bytes,
        max(_MIN_BUCKET_BYTES, 2 * total_bytes // get_shuffle_partitions(spark)),
    )
    slots = _plan_directory(row_keys, total_bytes, capacity, key_bits)
    Folder(spark, index_dir).publish(
        "directory.json", "\n".join(map(json.dumps, slots))
    )
    directory = spark.read.schema(_DIRECTORY_SCHEMA).json(f"{index_dir}/directory.json")

    slot = shiftright("key", key_bits - (len(slots).bit_length() - 1))
    bucketed_texts = keyed_texts.withColumn("slot", slot).join(
        broadcast(directory), "slot"
    )
    salt = pmod(F.hash("doc_id", spark_partition_id()), col("owners"))
    inserts = bucketed_texts.select(
        (col("first_owner") + salt).alias("owner"),
        (col("owners") > 1).alias("partial"),
        *("bucket", "key", "text"),
        col("doc_id").alias("keep_id"),
        lit(1).alias("group_size"),
    )
    num_partitions = slots[-1]["first_owner"] + slots[-1]["owners"]
    num_buckets = slots[-1]["bucket"] + 1
    collision_metric = count_if("chained")
    entries, chain_metrics = materialize(
        _build_collision_chains(inserts, num_partitions),
        "buckets",
        collisions=collision_metric,
    )
    num_collisions = chain_metrics["collisions"]
    if num_partitions > num_buckets:
        overflow_pages = entries.filter("partial").withColumns(
            {"owner": col("bucket"), "partial": lit(False)}
        )
        merged, chain_metrics = materialize(
            _build_collision_chains(overflow_pages, num_buckets),
            "overflow",
            collisions=collision_metric,
        )
        entries = entries.filter("NOT partial").unionByName(merged)
        num_collisions = num_collisions + chain_metrics["collisions"]

    # Texts were already compared on insert, so only colliding keys need to be disambiguated by text.
    if num_collisions:
        chains, _ = materialize(
            entries.filter("chained").select("key", "text", "link"), "chains"
        )
        resolved_texts = salted_join(keyed_texts, chains, ["key", "text"], "left")
        row_keys, _ = materialize(
            _drop_text(resolved_texts, coalesce("link", lit(0))), "chained_rows"
        )

    join_keys = ["key", "link"]
    canonical_rows = row_keys.groupBy(join_keys).agg(
        F.max(struct("doc_id", "text_hash", "row"))["row"].alias("winner")
    )
    groups = entries.select(*join_keys, "keep_id", "group_size", "text_sha256").join(
        canonical_rows, join_keys
    )
    is_kept = (col("row") == col("winner")).alias("kept")
    joined = salted_join(row_keys, groups, join_keys, spread_by="row")
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
    )


def drop_exact_duplicates(docs: DataFrame, index_dir: str) -> DataFrame:
    """Deduplicate ``docs`` to one row per distinct text, preserving all columns; see ``find_exact_duplicates``."""
    return apply_keep_decisions(docs, find_exact_duplicates(docs, index_dir))


def grow_directory(cumulative_sizes: Sequence[int], capacity: int) -> list[Bucket]:
    """Double the directory until no bucket exceeds ``capacity`` or it reaches the resolution of ``cumulative_sizes``.

    Each doubling splits oversized buckets on their next bit. All other buckets get twice as many slots.
    """
    directory = [Bucket(0, 0)]
    while len(directory) < len(cumulative_sizes) - 1:
        oversized = {
            bucket
            for bucket in set(directory)
            if bucket.share(cumulative_sizes) > capacity
        }
        if not oversized:
            break
        directory = [
            (
                Bucket(bucket.depth + 1, 2 * bucket.prefix + bit)
                if bucket in oversized
                else bucket
            )
            for bucket in directory
            for bit in (0, 1)
        ]
    return directory


def _drop_text(keyed_texts: DataFrame, chain_position: Column) -> DataFrame:
    size = (octet_length("text").cast("long") + _ROW_BYTES).alias("size")
    row_id = monotonically_increasing_id().alias("row")
    return keyed_texts.select(
        row_id, "doc_id", "text_hash", "key", chain_position.alias("link"), size
    )


def _plan_directory(
    row_keys: DataFrame, total_bytes: int, capacity: int, key_bits: int
) -> list[dict[str, int]]:
    """Plan the directory slots from a key histogram that is slightly finer-grained than the final buckets."""
    resolution = min(MAX_DEPTH, key_bits, (total_bytes // capacity).bit_length() + 2)
    key_sizes = row_keys.groupBy("key").agg(
        F.max("size").alias("distinct"), F.sum("size").alias("load")
    )
    histogram = key_sizes.groupBy(shiftright("key", key_bits - resolution)).sum(
        "distinct", "load"
    )
    distinct_sizes = [0] * (1 << resolution)
    total_sizes = [0] * (1 << resolution)
    for bin_index, distinct_bytes, all_bytes in histogram.collect():
        distinct_sizes[bin_index], total_sizes[bin_index] = distinct_bytes, all_bytes

    directory = grow_directory(list(accumulate(distinct_sizes, initial=0)), capacity)
    cumulative_bytes = list(accumulate(total_sizes, initial=0))
    bucket_metadata, first_partition = {}, 0
    for bucket_id, bucket in enumerate(dict.fromkeys(directory)):
        num_partitions = max(
            1,
            math.ceil(
                bucket.share(cumulative_bytes)
                / (2 * max(capacity, total_bytes >> resolution))
            ),
        )
        bucket_metadata[bucket] = {
            "bucket": bucket_id,
            "depth": bucket.depth,
            "first_owner": first_partition,
            "owners": num_partitions,
        }
        first_partition += num_partitions
    return [
        {"slot": slot, **bucket_metadata[bucket]}
        for slot, bucket in enumerate(directory)
    ]


def _build_collision_chains(inserts: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate texts within each partition and number the distinct texts that share a key.

    The text is retained only for colliding keys and for partial entries that still need to be merged.
    """
    entries = (
        inserts.repartitionById(num_partitions, "owner")
        .groupBy("owner", "partial", "bucket", "key", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    chain_window = Window.partitionBy("owner", "key").orderBy("text")
    chain_position = row_number().over(chain_window) - 1
    chained_entries = entries.withColumns(
        {
            "link": chain_position,
            "chained": (chain_position > 0)
            | lead("key").over(chain_window).isNotNull(),
        }
    )
    return chained_entries.select(
        *("bucket", "key", "link", "chained", "partial", "keep_id", "group_size"),
        sha2("text", 256).alias("text_sha256"),
        when(col("chained") | col("partial"), col("text")).alias("text"),
    )
