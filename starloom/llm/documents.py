"""Shared document column expressions, and helpers for applying keep/drop decisions to full rows.

Ids may be null or duplicated, so decisions are keyed on both ``doc_id`` and ``text_hash``.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.storage.scratch import checkpoint

# Maximum number of decisions (three values each) to broadcast. Above this, a shuffle join is used.
BROADCAST_DECISIONS = 500_000

# Size, in 64-bit words, of the Bloom filter that lets rows without a decision bypass the shuffle join. The
# filter costs an extra scan, so it is skipped when it would be too saturated to exclude most of those rows.
FILTER_WORDS = 1 << 20
FILTERED_DECISIONS = 16 * FILTER_WORDS


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return xxhash64(text_or_empty()).alias("text_hash")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # On pure ASCII, ``lower`` gives the same result as ``translate`` and is many times faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by the given keep/drop decisions, preserving all columns.

    ``decisions`` has ``doc_id``, ``text_hash`` and ``kept``. Rows without a decision are kept. Rows with the same
    id and text each have their own decision; if those decisions conflict, exactly one of the rows is kept.
    """
    id_col, hash_col, keep_col = (f"_{uuid4().hex}" for _ in range(3))

    def build_join_keys(hashed_text: Column) -> dict[str, Column]:
        return {
            id_col: coalesce(doc_id(), lit(0)),
            hash_col: xxhash64(doc_id(), hashed_text),
        }

    drop_keys = checkpoint(
        decisions.withColumns(build_join_keys(col("text_hash")))
        .groupBy(id_col, hash_col)
        .agg(bool_or("kept").alias(keep_col), bool_and("kept").alias("untouched"))
        .filter(~col("untouched"))
        .drop("untouched")
    )
    num_keys, num_duplicate_keys = drop_keys.agg(count("*"), count_if(keep_col)).first()
    # Decisions are tiny compared to the texts, so use a hash join and avoid sorting the texts.
    lookup = drop_keys.hint(
        "broadcast" if num_keys <= BROADCAST_DECISIONS else "shuffle_hash"
    )
    keyed_docs = docs.withColumns(build_join_keys(text_hash()))
    output_dfs = []
    if BROADCAST_DECISIONS < num_keys <= FILTERED_DECISIONS:
        keyed_docs, unmatched_docs = _split_by_bloom_filter(
            keyed_docs, drop_keys, hash_col
        )
        output_dfs.append(unmatched_docs)
    output_dfs.append(keyed_docs.join(lookup, [id_col, hash_col], "left_anti"))
    if num_duplicate_keys:
        duplicates = keyed_docs.join(
            lookup.filter(col(keep_col)), [id_col, hash_col], "left_semi"
        )
        output_dfs.append(duplicates.dropDuplicates([id_col, hash_col]))
    return reduce(DataFrame.union, (df.drop(id_col, hash_col) for df in output_dfs))


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``hash_col`` may be in ``keys_df`` and rows whose hash definitely is not."""
    word_col, bits_col = (f"_{uuid4().hex}" for _ in range(2))
    word_index = pmod(col(hash_col), lit(FILTER_WORDS))
    probe_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(probe_mask).alias(bits_col)
    )
    joined = df.withColumn(word_col, word_index).join(
        broadcast(bloom_filter), word_col, "left"
    )
    might_contain = zeroifnull(bits_col).bitwiseAND(probe_mask) == probe_mask
    return joined.filter(might_contain).drop(word_col, bits_col), joined.filter(
        ~might_contain
    ).drop(word_col, bits_col)
