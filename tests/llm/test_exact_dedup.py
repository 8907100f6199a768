import json
from itertools import accumulate

import pytest

from starloom.llm.crosscheck import EXACT_DUPLICATE_GROUPS
from starloom.llm.exact_dedup import Bucket, find_exact_duplicates, grow_directory
from starloom.llm.queries import exact_duplicate_groups, read_table
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    query_duckdb_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_directory_doubling_splits_only_buckets_over_capacity():
    left, right = Bucket(1, 0), Bucket(2, 3)
    directory = grow_directory(
        list(accumulate([1, 1, 1, 1, 4, 9, 2, 2], initial=0)), capacity=5
    )
    assert directory == [
        left,
        left,
        left,
        left,
        Bucket(3, 4),
        Bucket(3, 5),
        right,
        right,
    ]
    assert grow_directory([0, 2, 4], capacity=5) == [Bucket(0, 0)]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = query_duckdb_rows(
        EXACT_DUPLICATE_GROUPS, documents=read_table(spark, sample_dir, "documents")
    )
    assert collect_sorted_rows(exact_duplicate_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize("key_bits", [63, 5])
def test_matches_reference_sql_with_edge_cases_skew_and_hash_collisions(
    spark, tmp_path, as_if_large, key_bits
):
    duplicates = [
        (1000 + i, generate_text(0, 200).title() if i % 2 else generate_text(0, 200))
        for i in range(1500)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            *duplicates,
            *((100 + i, generate_text(i // 2, 90)) for i in range(600)),
        ],
    )
    result_df = find_exact_duplicates(
        with_conflicting_columns(docs_df),
        str(tmp_path),
        bucket_bytes=50_000,
        key_bits=key_bits,
    )
    assert collect_sorted_rows(result_df.drop("text_hash")) == query_duckdb_rows(
        EXACT_DUPLICATE_GROUPS, documents=docs_df
    )

    slots = [
        json.loads(line)
        for line in (tmp_path / "directory.json").read_text().splitlines()
    ]
    assert (
        len({slot["depth"] for slot in slots}) > 1
        and max(slot["owners"] for slot in slots) > 4
    )
    assert (tmp_path / "chains").exists() == (key_bits == 5)
    max_page_size = max(
        size
        for (size,) in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "buckets")), "group_size"
        )
    )
    assert max_page_size < len(duplicates) / 3


def test_empty_input_returns_no_groups(spark, tmp_path):
    assert (
        collect_sorted_rows(
            find_exact_duplicates(make_documents_df(spark, []), str(tmp_path))
        )
        == []
    )
