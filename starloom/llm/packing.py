"""Pack documents into training sequences using minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Each document is split into full-length chunks plus one remainder. Planning needs only the histogram of chunk
lengths, so one plan covers the whole corpus and its size depends only on the sequence capacity. A remainder is
split further only when the corpus has no other chunks to fill the rest of its sequence::

    chunks = chunk_documents(docs, Vocabulary(spark, tokenizer_file, end_id=0), 1024)
    sequences = assemble_sequences(assign_chunks_to_sequences(chunks, 1024), 1024, pad_id=0)
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from starloom.llm.documents import doc_id, text_or_empty
from starloom.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    prepare_workers,
    slice_by_text_bytes,
)
from starloom.llm.tokens import TOKEN_ID_DTYPE, TOKENIZE_BATCH_BYTES, Vocabulary
from starloom.operators.ordering import ROW_POSITION, SLICE_ID, sort_into_slices
from starloom.storage.scratch import Scratch

# Maps a chunk length to the number of chunks of that length in one sequence.
PackingPattern = dict[int, int]


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document and split it every ``capacity`` tokens. A document that fits a sequence is not split.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32). Null or empty
    text yields one chunk containing only the end token. Every row is treated as a document, even if its id is
    null or duplicated. Other columns are ignored, and empty input yields no chunks.
    """

    def tokenize_and_chunk(batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches, TOKENIZE_BATCH_BYTES):
            token_ids, doc_lengths = vocabulary.encode(batch["text"])
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(token_ids, lengths),
            }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        docs.select(doc_id(), text_or_empty()), tokenize_and_chunk, schema
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int,
    max_padding: float = 0.005,
    carry: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence. Both start at 0 and leave no gaps.

    Chunks of equal length fill the slots for that length in ``doc_id`` and ``start`` order, so the result does
    not depend on partitioning. Chunks that tie on all three sort keys get adjacent slots.

    Args:
        max_padding: Padding fraction above which chunks are split further; see ``plan_chunk_splits``. Set to 1
            to disable splitting.
        carry: Transform applied to each chunk's ``ids``. Callers that need only a checksum can use it to avoid
            shuffling the token ids.
    """
    spark = chunks.sparkSession
    ids = col("ids")
    is_full = col("length") == capacity
    prepare_workers(spark)
    with Scratch(spark) as scratch:
        payload_columns = {
            "final": when(is_full, carry(ids)),
            "ids": when(~is_full, ids),
        }
        staged_df, _ = scratch.save(chunks.withColumns(payload_columns))
        splits, plan = plan_chunk_splits(
            dict(staged_df.groupBy("length").count().collect()), capacity, max_padding
        )
        part_ids = substring(
            ids,
            col("skipped") * TOKEN_ID_DTYPE.itemsize + 1,
            col("taken") * TOKEN_ID_DTYPE.itemsize,
        )
        parts_df = staged_df.select(
            "*", inline(_build_split_lookup(splits)[col("length").cast("int")])
        ).select(
            "doc_id",
            (col("start") + col("skipped")).alias("start"),
            col("taken").cast("long").alias("length"),
            "doc_tokens",
            coalesce("final", carry(part_ids)).alias("ids"),
        )
        ranked_df, _ = sort_into_slices(parts_df, ["length", "doc_id", "start"])
    slots = _build_slot_table(plan, capacity)

    @arrow_udf("long")
    def rank_to_position(ranks: pa.Array) -> pa.Array:
        lengths, base_positions, per_sequence, counts = slots.T
        first_ranks = lengths_to_offsets(counts)
        slot_row = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        sequence_index, chunk_index = np.divmod(
            ranks.to_numpy() - first_ranks[slot_row], per_sequence[slot_row]
        )
        return pa.array(
            base_positions[slot_row]
            + sequence_index * capacity
            + chunk_index * lengths[slot_row]
        )

    placement = {
        "sequence_id": expr(f"{ROW_POSITION} div {capacity}"),
        "offset": col(ROW_POSITION) % capacity,
    }
    return (
        ranked_df.withColumn(ROW_POSITION, rank_to_position(ROW_POSITION))
        .withColumns(placement)
        .drop(ROW_POSITION, SLICE_ID)
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded length (``n_tokens``) and ordered chunks (``pieces``).

    Sequences are padded to ``capacity`` unless their length is a power of two, which can be batched as is.
    """
    chunk = struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    layout = transform("pieces", lambda entry: entry.dropFields("ids"))
    return sequences_df.select(
        "sequence_id", "n_tokens", padded_ids.alias("ids"), layout.alias("pieces")
    )


def plan_chunk_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[dict[int, list[int]], list[tuple[PackingPattern, int]]]:
    """Return the part lengths to split each chunk length into, and the packing plan for those parts.

    While total padding exceeds ``max_padding`` and amounts to at least one sequence, take the longest chunk
    length in each of the most wasteful patterns, split off the largest power of two below it, and replan.
    Powers of two pack without slack.
    """
    splits = {length: [length] for length in histogram}
    while True:
        part_counts = Counter()
        for length, count in histogram.items():
            for part in splits[length]:
                part_counts[part] += count
        plan, padding = plan_packing_patterns(part_counts, capacity), Counter()
        for pattern, repeats in plan:
            padding[max(pattern)] += repeats * (
                capacity - sum(length * count for length, count in pattern.items())
            )
        excess = padding.total() - max(
            capacity - 1, max_padding * capacity * sum(repeats for _, repeats in plan)
        )
        new_splits = {}
        for length, slack in padding.most_common():
            if excess > 0 and length > 1:
                head = 1 << ((length - 1).bit_length() - 1)
                new_splits[length], excess = [head, length - head], excess - slack
        if not new_splits:
            return splits, plan
        splits = {
            length: [
                subpart
                for part in splits[length]
                for subpart in new_splits.get(part, [part])
            ]
            for length in splits
        }


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return packing patterns that cover all chunks, each paired with the number of sequences that use it.

    A pattern is repeated until too few chunks of one of its lengths remain, which at least halves the count for
    that length. This keeps the number of patterns per length small regardless of the number of chunks.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold 1 to {capacity} ids")
    remaining = dict(sorted(histogram.items(), reverse=True))
    plan = []
    while remaining:
        pattern = find_best_fit_pattern(remaining, capacity)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        plan.append((pattern, repeats))
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
    return plan


def find_best_fit_pattern(
    histogram: Mapping[int, int], capacity: int
) -> PackingPattern:
    """Return the minimum-slack pattern containing the longest chunk. ``histogram`` must be ordered longest first.

    Solves subset sum with a bitset: bit ``n`` is set if some combination of the lengths seen so far sums to
    ``n``. The search stops at the first exact fit, which saves short chunks for the sequences that need them.
    """
    longest = next(iter(histogram))
    free_space = capacity - longest
    reachable_sums = 1
    mask = (2 << free_space) - 1
    history = []
    for length, count in histogram.items():
        if reachable_sums >> free_space:
            break
        if length <= free_space:
            history.append((length, reachable_sums))
            for _ in range(min(count - (length == longest), free_space // length)):
                reachable_sums |= (reachable_sums << length) & mask

    pattern = {longest: 1}
    target_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not (previous_sums >> target_sum) & 1:
            pattern[length] = pattern.get(length, 0) + 1
            target_sum -= length
    return pattern


def _build_split_lookup(splits: Mapping[int, list[int]]) -> Column:
    """Build an array, indexed by chunk length, of each part's token offset (``skipped``) and length (``taken``)."""
    parts_by_length = (
        splits.get(length, []) for length in range(max(splits, default=0) + 1)
    )
    lookup = [
        [
            {"skipped": end - part, "taken": part}
            for part, end in zip(parts, accumulate(parts))
        ]
        for parts in parts_by_length
    ]
    return from_json(
        lit(json.dumps(lookup)), "array<array<struct<skipped: int, taken: int>>>"
    )


def _build_slot_table(
    plan: list[tuple[PackingPattern, int]], capacity: int
) -> np.ndarray:
    """Build sorted (length, first position, chunks per sequence, total chunks) rows, one per pattern and length."""
    slots, first_sequence = [], 0
    for pattern, repeats in plan:
        position = first_sequence * capacity
        for length, count in pattern.items():
            slots.append((length, position, count, count * repeats))
            position += length * count
        first_sequence += repeats
    return np.array(sorted(slots), np.int64).reshape(-1, 4)
