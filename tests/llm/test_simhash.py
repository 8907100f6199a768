import random
import re
from itertools import combinations, product

import pytest
from xxhash import xxh64_intdigest

from starloom.llm.queries import near_duplicate_groups, read_table
from starloom.llm.simhash import (
    build_tiles,
    find_near_duplicates,
    find_candidate_tile_pairs,
)
from starloom.storage.scratch import checkpoint
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def cluster_brute_force(docs, radius):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    clusters = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if (
            clusters[i] != clusters[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
        ):
            clusters = [
                clusters[i] if cluster == clusters[j] else cluster
                for cluster in clusters
            ]
    min_doc_ids = {}
    for (doc_id, _), cluster in zip(docs, clusters):
        if doc_id is not None:
            min_doc_ids[cluster] = min(doc_id, min_doc_ids.get(cluster, doc_id))
    rows = [
        (doc_id, fingerprint, min_doc_ids.get(cluster))
        for (doc_id, _), fingerprint, cluster in zip(docs, fingerprints, clusters)
    ]
    return sort_rows(rows), len(set(clusters))


def test_sample_matches_brute_force(spark, sample_dir):
    expected, _ = cluster_brute_force(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        ),
        2,
    )
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_dir)) == [
        (a, f"{b:016x}", c) for a, b, c in expected
    ]


def test_edge_cases_and_transitive_duplicates_match_brute_force(spark, as_if_large):
    words = generate_text(1, 900).split()
    edit_chain = []
    for i in range(150):
        words[5 * i] = "edited"
        edit_chain.append((500 - i, " ".join(words)))
    docs = [
        *EDGE_CASE_DOCS,
        *edit_chain,
        *((1000 + i, generate_text(2, 5)) for i in range(700)),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, docs)),
        tile_size=3,
        group_size=20,
    )
    rows = collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "component_id", "kept"
    )
    expected, num_clusters = cluster_brute_force(docs, 2)
    assert (
        sort_rows(
            (doc_id, fingerprint & UINT64_MASK, component_id)
            for doc_id, fingerprint, component_id, _ in rows
        )
        == expected
    )
    assert [
        doc_id == component_id for doc_id, _, component_id, kept in rows if kept
    ] == [True] * num_clusters
    assert num_clusters < len({fingerprint for _, fingerprint, _ in expected}) - 20


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tile_pairs_cover_all_matches_and_prune_by_popcount(spark, as_if_large, radius):
    rng = random.Random(radius)
    centers = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(10))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 4)) for i in range(30)
    ]
    fingerprints = {center ^ mask for center in centers for mask in flip_masks}
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    candidate_pairs = set()
    for left, right in collect_sorted_rows(
        find_candidate_tile_pairs(
            checkpoint(build_tiles(fingerprints_df, radius, 3, 4)), radius
        )
    ):
        left, right = (
            [value & UINT64_MASK for value in tile] for tile in (left, right)
        )
        assert (
            len(left) <= 4 and abs(left[0].bit_count() - right[0].bit_count()) <= radius
        )
        candidate_pairs.update(map(frozenset, product(left, right)))
    assert {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    } <= candidate_pairs


def test_empty_input_produces_no_clusters(spark):
    assert collect_sorted_rows(find_near_duplicates(make_documents_df(spark, []))) == []
