"""Detect documents that contain benchmark test items, even when the items are reordered or edited.

A seed is a short word n-gram. A single pass reduces each document to an excerpt: the words covered by a
benchmark seed, which is empty for most documents. Excerpts are joined to benchmark items on their seeds, and
each pair that could reach the threshold is scored with greedy string tiling; see ``tiling``. Texts are never
shuffled and the benchmark is never collected: only a size-bounded Bloom filter of its seeds is broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from starloom.llm.bloom import BloomFilter
from starloom.llm.documents import (
    apply_keep_decisions,
    doc_id,
    text_hash,
    text_or_empty,
)
from starloom.llm.hashing import KarpRabin, Words
from starloom.llm.tasks import (
    Batches,
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    slice_by_text_bytes,
)
from starloom.llm.tiling import Unmarked, greedy_string_tiling
from starloom.operators.joins import salted_join
from starloom.storage.scratch import Scratch, checkpoint

# Maximum Bloom filter size. A benchmark too large for it produces more false positives, which the join drops.
SEED_FILTER_BYTES = 1 << 25

# A seed that occurs more often than this in the benchmark is treated as a common phrase.
COMMON_PHRASE_THRESHOLD = 16

_TILES_SCHEMA = "array<struct<item_word: long, words: long, start: long, end: long>>"


def find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match_length: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return the (document, item) pairs whose matching tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation, and a tile
    has at least ``min_match_length`` words, so a null, empty or shorter text on either side matches nothing.

    The result has ``doc_id``, ``item_id``, ``coverage``, ``tiles`` and ``text_hash``. Each tile holds the index of
    its first word in the item, its word count, and its code point range in the document. Rows of both inputs are
    evaluated independently, even if their ids are null or duplicated. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if min_match_length < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile needs a word, and the coverage must be above 0 and at most 1"
        )
    with Scratch(docs.sparkSession) as scratch:
        with_ids = _tokenize_benchmark_items(benchmark, min_match_length).withColumn(
            "item", monotonically_increasing_id()
        )
        items, metrics = scratch.save(with_ids, seeds=F.sum(size("seeds")))
        seed_filter = BloomFilter.build(
            items.select(explode("seeds")),
            metrics["seeds"] or 0,
            1e-6,
            SEED_FILTER_BYTES,
        )
        seed_index, _ = scratch.save(
            _build_seed_index(items, min_match_length, min_coverage)
        )

        with_ids = _extract_candidate_excerpts(
            docs, seed_filter, min_match_length
        ).withColumn("excerpt", monotonically_increasing_id())
        excerpts, _ = scratch.save(with_ids)
        seeds = excerpts.select(
            "excerpt", explode(array_distinct("seeds")).alias("seed")
        )
        candidates = (
            salted_join(seeds, seed_index, ["seed"], spread_by="excerpt")
            .groupBy("excerpt", "item", "item_size", "stock_words")
            .agg((count("*") * min_match_length).alias("seeded_words"))
            .filter(expr("(seeded_words + stock_words) / item_size") >= min_coverage)
            .select("excerpt", "item")
        )
        pairs, _ = scratch.save(candidates.join(excerpts.drop("seeds"), "excerpt"))
        patterns = items.select("item", "item_id", col("words").alias("item_words"))
        scored_pairs = _compute_tile_coverage(
            salted_join(pairs, patterns, ["item"], spread_by="excerpt"),
            min_match_length,
        )
        return checkpoint(scored_pairs.filter(col("coverage") >= min_coverage))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match_length: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns; see ``find_contaminated_documents``."""
    contaminated = find_contaminated_documents(
        docs, benchmark, min_match_length, min_coverage
    )
    return apply_keep_decisions(docs, contaminated.withColumn("kept", lit(False)))


def _compute_seed_hashes(
    hashes: np.ndarray, owners: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each n-gram of ``length`` words that does not cross a text boundary."""
    seeds = KarpRabin(hashes).windows(length)
    (seed_starts,) = (owners[length - 1 :] == owners[: len(seeds)]).nonzero()
    return seeds[seed_starts], seed_starts


def _group_by_text(values: np.ndarray, owners: np.ndarray, texts: int) -> pa.ListArray:
    return to_list_array(values.view(np.int64), np.bincount(owners, minlength=texts))


def _tokenize_benchmark_items(benchmark: DataFrame, seed_length: int) -> DataFrame:
    def tokenize_items(batches: Batches) -> Iterator[Columns]:
        for rows in slice_by_text_bytes(batches):
            words = Words.of(rows["text"])
            hashes = words.hashes()
            seeds, seed_starts = _compute_seed_hashes(hashes, words.owners, seed_length)
            yield {
                "item_id": rows["item_id"],
                "words": _group_by_text(hashes, words.owners, len(rows)),
                "seeds": _group_by_text(seeds, words.owners[seed_starts], len(rows)),
            }

    texts = benchmark.select(col("item_id").cast("long"), text_or_empty())
    return map_batches(
        texts, tokenize_items, "item_id long, words array<long>, seeds array<long>"
    )


def _build_seed_index(
    items: DataFrame, seed_length: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from seeds to items, with each item's count of words in excluded common phrases.

    A common phrase would pair every document that uses it with many items. It is excluded for any item that
    cannot reach the threshold on common phrases alone, since a true match must then share another seed too.
    """
    seeds = items.select(
        "item",
        size("words").alias("item_size"),
        posexplode("seeds").alias("first", "seed"),
    )
    common_phrases = (
        seeds.groupBy("seed")
        .agg((count("*") > COMMON_PHRASE_THRESHOLD).alias("stock"))
        .filter("stock")
    )
    flagged_seeds = salted_join(seeds, common_phrases, ["seed"], "left")
    covered_positions = flatten(
        collect_list(sequence("first", col("first") + seed_length - 1))
    )
    prunable_items = (
        flagged_seeds.filter("stock")
        .groupBy("item", "item_size")
        .agg(size(array_distinct(covered_positions)).alias("stock_words"))
        .filter(col("stock_words") / col("item_size") < min_coverage)
    )
    return (
        flagged_seeds.join(prunable_items, ["item", "item_size"], "left")
        .filter("stock IS NULL OR stock_words IS NULL")
        .select(
            "seed", "item", "item_size", zeroifnull("stock_words").alias("stock_words")
        )
    )


def _extract_candidate_excerpts(
    docs: DataFrame, seed_filter: BloomFilter, seed_length: int
) -> DataFrame:
    """Return the documents that match ``seed_filter``, with their matching seeds and the words those cover."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def find_seeds(batches: Batches) -> Iterator[Columns]:
        for rows in slice_by_text_bytes(batches):
            words = Words.of(rows["text"])
            hashes = words.hashes()
            seeds, seed_starts = _compute_seed_hashes(hashes, words.owners, seed_length)
            hits = broadcast_filter.value.claims(seeds[:, None])
            if not len(hits):
                continue
            word_indices = np.unique(
                seed_starts[hits][:, None] + np.arange(seed_length)
            )
            text_indices = words.owners[word_indices]
            columns = {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                "seeds": _group_by_text(
                    seeds[hits], words.owners[seed_starts[hits]], len(rows)
                ),
                "words": _group_by_text(hashes[word_indices], text_indices, len(rows)),
                "positions": _group_by_text(
                    word_indices
                    - lengths_to_offsets(np.bincount(words.owners))[text_indices],
                    text_indices,
                    len(rows),
                ),
                "starts": _group_by_text(
                    words.starts[word_indices] - words.origins[text_indices],
                    text_indices,
                    len(rows),
                ),
                "ends": _group_by_text(
                    words.ends[word_indices] - words.origins[text_indices],
                    text_indices,
                    len(rows),
                ),
            }
            yield {
                name: column.take(np.unique(text_indices))
                for name, column in columns.items()
            }

    array_fields = ", ".join(
        f"{name} array<long>"
        for name in ("seeds", "words", "positions", "starts", "ends")
    )
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    return map_batches(
        texts, find_seeds, f"doc_id long, text_hash long, {array_fields}"
    )


def _compute_tile_coverage(pairs: DataFrame, min_match_length: int) -> DataFrame:
    array_columns = ("item_words", "words", "positions", "starts", "ends")

    def score_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            coverages, spans = [], []
            for row in zip(*(batch[name] for name in array_columns)):
                item_words, words, positions, starts, ends = (
                    cell.values.to_numpy() for cell in row
                )
                item = Unmarked(item_words.view(np.uint64), np.arange(len(item_words)))
                tiles = sorted(
                    greedy_string_tiling(
                        item,
                        Unmarked(words.view(np.uint64), positions),
                        min_match_length,
                    )
                )
                tile_offsets = np.searchsorted(
                    positions, [tile.text_start for tile in tiles]
                )
                coverages.append(sum(tile.length for tile in tiles) / len(item_words))
                spans.append(
                    [
                        (item_start, n, starts[offset], ends[offset + n - 1])
                        for (item_start, _, n), offset in zip(tiles, tile_offsets)
                    ]
                )
            id_columns = {
                name: batch[name] for name in ("doc_id", "item_id", "text_hash")
            }
            yield {**id_columns, "coverage": coverages, "tiles": spans}

    return map_batches(
        pairs,
        score_pairs,
        f"doc_id long, item_id long, coverage double, tiles {_TILES_SCHEMA}, text_hash long",
    )
