import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    find_best_fit_pattern,
    assign_chunks_to_sequences,
    plan_chunk_splits,
    plan_packing_patterns,
)
from starloom.llm.queries import packed_pieces, build_packing_layout, read_table
from starloom.llm.tokens import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
histogram_strategy = st.dictionaries(
    st.integers(1, 24), st.integers(1, 4), min_size=1, max_size=5
)


def assert_valid_layout(layout_df, docs):
    chunks = collect_sorted_rows(
        layout_df,
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    token_ids = reference_token_ids(BPE_TOKENIZER_FILE, [text for _, text in docs], 0)
    ids_by_key = {
        (doc_id, len(ids)): np.uint32(ids) for (doc_id, _), ids in zip(docs, token_ids)
    }
    coverage = {key: np.zeros(len(ids)) for key, ids in ids_by_key.items()}
    for doc_id, start, length, checksum, doc_tokens, _, _ in chunks:
        assert start + length <= doc_tokens and checksum == zlib.crc32(
            ids_by_key[doc_id, doc_tokens][start : start + length]
        )
        coverage[doc_id, doc_tokens][start : start + length] += 1
    doc_counts = Counter(
        (doc_id, len(ids)) for (doc_id, _), ids in zip(docs, token_ids)
    )
    assert all((coverage[key] == count).all() for key, count in doc_counts.items())
    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    return 1 - sum(sequence_lengths.values()) / (1024 * len(sequence_lengths))


@settings(deadline=None)
@given(histogram_strategy)
def test_best_fit_pattern_maximizes_sequence_fill(histogram):
    available = dict(sorted(histogram.items(), reverse=True))
    candidates = itertools.product(*(range(count + 1) for count in available.values()))
    totals = [np.dot(counts, list(available)) for counts in candidates if counts[0]]
    pattern = find_best_fit_pattern(available, 24)
    assert sum(length * count for length, count in pattern.items()) == max(
        total for total in totals if total <= 24
    )


@settings(deadline=None)
@given(histogram_strategy, st.sampled_from([1, 10**12]))
def test_plan_uses_each_chunk_once_with_bounded_pattern_count(histogram, scale):
    histogram = {length: count * scale for length, count in histogram.items()}
    plan = plan_packing_patterns(histogram, 24)
    used_counts = Counter()
    for pattern, num_sequences in plan:
        used_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert used_counts == histogram and len(plan) <= 5 * len(histogram)


@pytest.mark.parametrize("length", [3, 345, 513, 600, 700, 1000])
def test_splits_chunks_until_padding_target_is_met(length):
    splits, plan = plan_chunk_splits({length: 10**9, 1024: 5}, 1024, 0.005)
    assert (
        sum(splits[length]) == length
        and len(splits[length]) <= length.bit_count()
        and splits[1024] == [1024]
    )
    assert length * 10**9 >= 0.994 * 1024 * sum(
        num_sequences for _, num_sequences in plan
    )


def test_does_not_split_chunks_within_padding_target():
    assert plan_chunk_splits({600: 50, 424: 50}, 1024, 0.005) == (
        {600: [600], 424: [424]},
        [({600: 1, 424: 1}, 50)],
    )
    assert plan_chunk_splits({600: 50}, 1024, 1) == ({600: [600]}, [({600: 1}, 50)])


def test_rejects_chunk_longer_than_sequence_length():
    with pytest.raises(ValueError, match="1 to 8 ids"):
        plan_packing_patterns({9: 1}, 8)


def test_packs_sample_with_minimal_padding(spark, sample_dir):
    docs = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert assert_valid_layout(packed_pieces(spark, sample_dir), docs) < 0.01


def test_packs_edge_cases_and_skewed_lengths(spark, as_if_large):
    docs = [*EDGE_CASE_DOCS, *((100 + i, generate_text(0, 200)) for i in range(300))]
    assert (
        assert_valid_layout(
            build_packing_layout(
                with_conflicting_columns(make_documents_df(spark, docs))
            ),
            docs,
        )
        < 0.01
    )


def test_sequences_contain_expected_ids_regardless_of_partitioning(spark):
    docs = [(i, generate_text(i, i)) for i in range(40)]
    ids = reference_token_ids(BPE_TOKENIZER_FILE, [text for _, text in docs], 0)
    vocabulary = Vocabulary(spark, get_tokenizer_path(BPE_TOKENIZER_FILE), 0)
    coalesced_rows, repartitioned_rows = (
        collect_sorted_rows(
            assemble_sequences(
                assign_chunks_to_sequences(chunk_documents(df, vocabulary, 48), 48),
                48,
                pad_id=7,
            )
        )
        for df in (
            make_documents_df(spark, docs).coalesce(1),
            make_documents_df(spark, docs).repartition(5),
        )
    )
    assert coalesced_rows == repartitioned_rows
    for _, size, content, chunks in coalesced_rows:
        expected_ids = [
            i
            for chunk in chunks
            for i in ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        ]
        padding = [] if size.bit_count() == 1 else [7] * (48 - size)
        assert np.frombuffer(content, "<u4").tolist() == expected_ids + padding


@pytest.mark.parametrize("texts, width", [(4, 4), (5, 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, texts, width):
    chunks_df = chunk_documents(
        make_documents_df(spark, enumerate([""] * texts)),
        Vocabulary(spark, get_tokenizer_path(BPE_TOKENIZER_FILE), 0),
        16,
    )
    assert [
        len(ids) // 4
        for (ids,) in collect_sorted_rows(
            assemble_sequences(assign_chunks_to_sequences(chunks_df, 16), 16, 7), "ids"
        )
    ] == [width]


def test_empty_input_produces_no_chunks(spark):
    assert collect_sorted_rows(build_packing_layout(make_documents_df(spark, []))) == []
