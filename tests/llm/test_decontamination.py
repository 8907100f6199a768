import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import decontamination
from starloom.llm.decontamination import find_contaminated_documents
from starloom.llm.queries import benchmark_leaks, read_table
from starloom.llm.tiling import Unmarked, greedy_string_tiling
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

word_list_strategy = st.lists(st.integers(1, 3), max_size=24)


def items(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def reference_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []

    def get_match_length(item_pos, text_pos):
        pairs = zip(item[item_pos:], text[text_pos:])
        return next(
            (
                n
                for n, (a, b) in enumerate([*pairs, (None, None)])
                if a is None or a != b
            )
        )

    while True:
        starts = [
            (item_pos, text_pos)
            for item_pos, a in enumerate(item)
            for text_pos, b in enumerate(text)
            if a == b
        ]
        item_pos, text_pos = max(
            starts, key=lambda start: get_match_length(*start), default=(len(item), 0)
        )
        if (length := get_match_length(item_pos, text_pos)) < min_length:
            return tiles
        item[item_pos : item_pos + length] = text[text_pos : text_pos + length] = [
            None
        ] * length
        tiles.append((item_pos, text_pos, length))


@settings(deadline=None, max_examples=300)
@given(word_list_strategy, word_list_strategy, st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_length):
    sequences = (
        Unmarked(np.array(words, np.uint64), np.arange(len(words)))
        for words in (item, text)
    )
    assert greedy_string_tiling(*sequences, min_length) == reference_tiles(
        item, text, min_length
    )


def test_flags_only_sample_documents_containing_a_benchmark_item(spark, sample_dir):
    def read_normalized_texts(table, id_col):
        rows = collect_sorted_rows(read_table(spark, sample_dir, table), id_col, "text")
        return [
            (row_id, " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""]))
            for row_id, text in rows
        ]

    benchmark_items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item_text in benchmark_items
        if item_text in text
    ]
    assert (
        expected
        and collect_sorted_rows(benchmark_leaks(spark, sample_dir), "doc_id", "item_id")
        == expected
    )


def test_detects_reordered_passages_with_offsets(spark):
    item = "The quick brown fox jumps; over the lazy sleeping dog, while nobody looks."
    text = "😀 OVER the lazy, sleeping dog! And the quick brown fox jumps."
    docs_df = make_documents_df(
        spark,
        [
            (1, text),
            (2, "the quick brown fox jumps " * 5),
            (3, "他说東京都に行きます。"),
        ],
    )
    matches = collect_sorted_rows(
        find_contaminated_documents(
            docs_df, items(spark, [(7, item), (8, "東京都に行きます")])
        ).drop("text_hash")
    )
    assert [row[:3] for row in matches] == [(1, 7, 10 / 13), (3, 8, 1.0)]
    passages = [
        (tile["item_word"], text[tile["start"] : tile["end"]]) for tile in matches[0][3]
    ]
    assert passages == [
        (0, "the quick brown fox jumps"),
        (5, "OVER the lazy, sleeping dog"),
    ]


@pytest.mark.parametrize("filter_bytes", [decontamination.SEED_FILTER_BYTES, 64])
def test_no_false_negatives_with_boilerplate_or_saturated_bloom_filter(
    spark, as_if_large, monkeypatch, filter_bytes
):
    monkeypatch.setattr(decontamination, "SEED_FILTER_BYTES", filter_bytes)
    rng = random.Random(1)
    boilerplate = "which of the following is true "
    benchmark_items = [
        (item_id, (boilerplate + generate_text(item_id, 2 + item_id, 12)).split())
        for item_id in range(20)
    ]

    def sample_fragment(doc_id):
        _, words = rng.choice(benchmark_items[doc_id % 19 :][:2])
        return words[rng.randrange(12) :][:7]

    docs = [
        (doc_id, [word for _ in range(4) for word in sample_fragment(doc_id)])
        for doc_id in range(60)
    ]
    coverages = [
        (
            doc_id,
            item_id,
            sum(length for _, _, length in reference_tiles(item, text, 4)) / len(item),
        )
        for doc_id, text in docs
        for item_id, item in benchmark_items
    ]
    text_rows = (
        [(row_id, " ".join(words)) for row_id, words in rows]
        for rows in (docs, benchmark_items)
    )
    result_df = find_contaminated_documents(
        make_documents_df(spark, next(text_rows)), items(spark, next(text_rows))
    )
    assert collect_sorted_rows(result_df, "doc_id", "item_id", "coverage") == [
        row for row in coverages if row[2] >= 0.5
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(dict(EDGE_CASE_DOCS)[5].split()[-20:])
    benchmark_items = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (4, suffix),
        (4, suffix),
        (None, "No id, at all!"),
    ]
    benchmark_df = with_conflicting_columns(
        items(spark, benchmark_items).withColumnRenamed("item_id", "id")
    )
    result_df = find_contaminated_documents(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCS)),
        benchmark_df.withColumn("item_id", benchmark_df["id"]),
    )
    assert collect_sorted_rows(result_df, "doc_id", "item_id") == sort_rows(
        [(None, None), (5, 4), (5, 4)]
    )


@pytest.mark.parametrize(
    "docs, tests", [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_input_returns_no_pairs(spark, docs, tests):
    assert (
        collect_sorted_rows(
            find_contaminated_documents(
                make_documents_df(spark, docs), items(spark, tests)
            )
        )
        == []
    )
