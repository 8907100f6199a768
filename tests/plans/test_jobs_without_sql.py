"""Test jobs that have no SQL equivalent against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from starloom import jobs
from starloom.crosscheck import build_crosscheck_sql
from tests.support import (
    day,
    parse_timestamp,
    collect_sorted_rows,
    query_duckdb,
    write_sources,
)


def is_within_one_edit(a, b):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def reference_clusters(source_dir):
    people = [
        row
        for row in query_duckdb(
            source_dir, build_crosscheck_sql("person_listings")
        ).to_pylist()
        if row["is_newest"]
        and row["given"]
        and row["family"]
        and row["born"]
        and row["born"].year > 1900
    ]
    cluster_by_id = {person["id"]: {person["id"]} for person in people}
    for a, b in combinations(people, 2):
        if a["born"] == b["born"] and any(
            a[exact_col] == b[exact_col]
            and is_within_one_edit(a[fuzzy_col], b[fuzzy_col])
            for exact_col, fuzzy_col in (("given", "family"), ("family", "given"))
        ):
            merged_cluster = cluster_by_id[a["id"]] | cluster_by_id[b["id"]]
            cluster_by_id.update(dict.fromkeys(merged_cluster, merged_cluster))
    return sorted(
        (person_id, min(cluster), len(cluster))
        for person_id, cluster in cluster_by_id.items()
        if len(cluster) > 1
    )


@pytest.fixture
def near_misses_dir(tmp_path):
    # Synthetic names: transpositions and double edits must not match, while single edits must link transitively.
    names = [
        "ab",
        "ba",
        "xyz",
        "xz",
        "z",
        "z🙂",
        "q" * 300,
        "q" * 299 + "r",
        "mnop",
        "nmop",
        "mnopst",
    ]
    people = [(given_name, "Lee") for given_name in names] + [
        ("Lee", "ab"),
        ("ab", "Lee!!"),
        ("abc", "Leo"),
    ]
    rows = [
        (person_id, day("2020-02-06"), *name, parse_timestamp("2015-01-01"))
        for person_id, name in enumerate(people)
    ]
    return write_sources(tmp_path, person_extract=rows)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "near_misses_dir"])
def test_duplicate_clusters_match_pairwise_comparison(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    expected = reference_clusters(source_dir)
    assert expected
    assert (
        collect_sorted_rows(jobs.duplicate_person_clusters(spark, source_dir))
        == expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_graduation_odds_match_markov_chain_absorption_probabilities(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    transitions_by_school = defaultdict(list)
    for transition in query_duckdb(
        source_dir, build_crosscheck_sql("program_moves")
    ).to_pylist():
        transitions_by_school[transition["school_id"]].append(
            (str(transition["program"]), transition["target"], transition["moves"])
        )
    expected = []
    for school_id, transitions in transitions_by_school.items():
        states = sorted(
            {
                "graduation",
                *(state for transition in transitions for state in transition[:2]),
            }
        )
        counts = np.zeros((len(states), len(states)))
        graduation_idx = states.index("graduation")
        counts[graduation_idx, graduation_idx] = 1
        for origin, target, count in transitions:
            counts[states.index(origin), states.index(target)] = count
        absorption_probs = np.linalg.matrix_power(
            counts / counts.sum(axis=1, keepdims=True).clip(1), 2**16
        )[:, graduation_idx]
        for origin in {states.index(transition[0]) for transition in transitions}:
            probability = pytest.approx(absorption_probs[origin], abs=1e-9)
            expected.append(
                (school_id, int(states[origin]), counts[origin].sum(), probability)
            )
    assert collect_sorted_rows(
        jobs.program_graduation_odds(spark, source_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "data_dir"])
def test_sketches_estimate_distinct_children_within_tolerance(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    source_dir = str(source_dir / "sf0.1") if tables == "data_dir" else source_dir
    exact_counts = query_duckdb(
        source_dir, build_crosscheck_sql("exact_active_children")
    ).to_pylist()
    assert collect_sorted_rows(
        jobs.approx_active_children(spark, source_dir)
    ) == sorted(
        (row["market"], row["period"], pytest.approx(row["children"], rel=0.03, abs=1))
        for row in exact_counts
    )
