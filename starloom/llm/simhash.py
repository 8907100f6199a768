"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and exact, tiled Hamming distance search.

Exact duplicates share a fingerprint, so only distinct fingerprints are compared. They are sorted into tiles that
each have a single popcount, and two tiles are compared with one vectorized XOR and bit count over the whole
matrix. The Hamming distance between two fingerprints is at least the difference of their popcounts, so tiles
whose popcounts differ by more than the radius are never paired.

Popcount pruning alone would still leave a third of all pairs, so tiles are built within hash buckets of roughly
constant size. Fingerprints are split into ``radius + 1`` bit blocks and bucketed once per block. Two fingerprints
within the radius must agree on at least one block, so no match is missed and the work scales linearly with the
corpus.
"""

import math
from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.documents import (
    apply_keep_decisions,
    doc_id,
    text_hash,
    text_or_empty,
)
from starloom.llm.hashing import count_set_bits
from starloom.llm.tasks import (
    Batches,
    Columns,
    batch_by_size,
    map_batches,
    slice_by_text_bytes,
)
from starloom.operators.graphs import connected_components
from starloom.operators.joins import salted_join
from starloom.storage.scratch import Scratch, checkpoint

SEED = 42

# A cell id encodes a bucket and a popcount. The stride is large enough that no radius spans two buckets.
_CELLS_PER_GROUP = 256
_MAX_EDGES_IN_MEMORY = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    tile_size: int = 1024,
    group_size: int = 8192,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint`` (signed 64-bit),
    ``component_id`` (the smallest id in the component), ``kept`` (true for exactly one row with that id) and
    ``text_hash``. Texts that are null or have no words get fingerprint 0 and so share a component. A row with a
    null id is kept only if every id in its component is null. Other columns are ignored, and empty input yields
    no rows.

    Args:
        tile_size: Maximum number of fingerprints per tile. Like ``group_size``, it does not affect the result.
        group_size: Approximate number of fingerprints per comparison bucket.
    """
    with Scratch(docs.sparkSession) as scratch:
        fingerprints_df, _ = scratch.save(
            compute_fingerprints(docs, shingle_words).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "row")
        distinct_df, stats = scratch.save(
            fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )

        num_buckets = max(1, math.ceil(stats["row_count"] / group_size))
        tiles_df, _ = scratch.save(
            build_tiles(distinct_df, radius, num_buckets, tile_size)
        )
        edges_df = _find_similarity_edges(
            find_candidate_tile_pairs(tiles_df, radius), radius
        )
        components_df = connected_components(
            edges_df, "left", "right"
        ).withColumnRenamed("node", "fingerprint")

        component = coalesce("component", "fingerprint")
        members_df, _ = scratch.save(
            distinct_df.join(components_df, "fingerprint", "left").withColumn(
                "component", component
            )
        )
        canonical_df = members_df.groupBy("component").agg(
            F.min("first").alias("first")
        )
        mapping_df = salted_join(
            members_df.drop("first"),
            canonical_df,
            ["component"],
            spread_by="fingerprint",
        )
        result_df = salted_join(
            fingerprints_df, mapping_df, ["fingerprint"], spread_by="row"
        ).select(
            *("doc_id", "fingerprint"),
            col("first.doc_id").alias("component_id"),
            (col("row") == col("first.row")).alias("kept"),
            "text_hash",
        )
        return checkpoint(result_df)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the canonical row of each near-duplicate group, with all its columns; see ``find_near_duplicates``."""
    return apply_keep_decisions(docs, find_near_duplicates(docs, shingle_words, radius))


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and SimHash ``fingerprint``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is treated as one shingle.
    """

    def compute_simhash(batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            hashes = [
                _hash_shingles(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            shingle_counts = np.array([len(doc_hashes) for doc_hashes in hashes])
            doc_indices = np.repeat(np.arange(len(batch)), shingle_counts)
            bit_counts = count_set_bits(
                doc_indices,
                np.concatenate(hashes).view(np.uint8).reshape(-1, 8),
                len(batch),
            )
            fingerprints = np.packbits(
                2 * bit_counts > shingle_counts[:, None], bitorder="little"
            ).view("<i8")
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": fingerprints,
            }

    schema = "doc_id long, text_hash long, fingerprint long"
    return map_batches(
        docs.select(doc_id(), text_hash(), text_or_empty()), compute_simhash, schema
    )


def build_tiles(
    distinct_df: DataFrame, radius: int, num_buckets: int, tile_size: int
) -> DataFrame:
    """Sort fingerprints into tiles, each with the bitwise AND (``in_all``) and OR (``in_any``) of its ``members``.

    The range partitioning key includes the fingerprint, so a skewed cell is split across as many tasks as needed.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be 0 to 63 bits")
    bounds = [64 * block // (radius + 1) for block in range(radius + 2)]
    blocks = [
        shiftrightunsigned(shiftleft("fingerprint", low), 64 - high + low)
        for low, high in pairwise(bounds)
    ]
    bucket_ids = [
        pmod(xxhash64(bits), lit(num_buckets)) + block * num_buckets
        for block, bits in enumerate(blocks)
    ]
    cells = [
        bucket_id * _CELLS_PER_GROUP + bit_count("fingerprint")
        for bucket_id in bucket_ids
    ]
    return (
        distinct_df.select(explode(array(*cells)).alias("cell"), "fingerprint")
        .repartitionByRange("cell", "fingerprint")
        .sortWithinPartitions("cell", "fingerprint")
        .withColumn("run", expr(f"monotonically_increasing_id() div {tile_size}"))
        .groupBy("cell", "run")
        .agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        )
    )


def find_candidate_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return the members (``left`` and ``right``) of each tile pair that could contain a match within ``radius``.

    Tiles are paired on their summaries and the members are joined back afterwards, so no task holds a whole cell.
    """
    summaries_df = tiles_df.drop("members")
    left_df = summaries_df.withColumn(
        "other_cell", explode(sequence("cell", col("cell") + radius))
    )
    right_df = summaries_df.toDF(*(f"other_{name}" for name in summaries_df.columns))
    distance_lower_bound = expr(
        "bit_count(in_all & ~other_in_any | other_in_all & ~in_any)"
    )
    pairs_df = left_df.join(right_df, "other_cell").filter(
        "cell < other_cell OR run <= other_run"
    )
    members_df = tiles_df.select("cell", "run", "members")
    return (
        pairs_df.filter(distance_lower_bound <= radius)
        .join(members_df.toDF("cell", "run", "left"), ["cell", "run"])
        .join(
            members_df.toDF("other_cell", "other_run", "right"),
            ["other_cell", "other_run"],
        )
        .select("left", "right")
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )


def _find_similarity_edges(tile_pairs_df: DataFrame, radius: int) -> DataFrame:
    """Compare each tile pair and return a reduced edge set with the same connected components as the matches."""

    def iter_matches(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            for left_tile, right_tile in zip(batch["left"], batch["right"]):
                left = left_tile.values.to_numpy()
                right = right_tile.values.to_numpy()
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                yield np.stack([left[rows], right[columns]])[
                    :, left[rows] != right[columns]
                ]

    def compare_tiles(batches: Batches) -> Iterator[Columns]:
        for matches in batch_by_size(
            iter_matches(batches),
            lambda edges: 16 + edges.shape[1],
            _MAX_EDGES_IN_MEMORY,
        ):
            yield _reduce_to_star_edges(np.hstack(matches))

    return map_batches(tile_pairs_df, compare_tiles, "left long, right long")


def _reduce_to_star_edges(edges: np.ndarray) -> Columns:
    """Link each node directly to the smallest node in its component, so dense components produce few edges."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return {"left": nodes[roots[is_non_root]], "right": nodes[is_non_root]}
