import pytest

from starloom.operators.graphs import connected_components
from starloom.operators.markov import compute_absorption_probabilities
from tests.support import make_df, collect_sorted_rows


def test_connected_components_handles_chains_and_hubs_and_ignores_self_loops_and_nulls(
    spark,
):
    chain_edges = [(node + 1, node) for node in range(-100, 200)]
    hub_edges = [(2000, node) for node in range(1000, 1400)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [
            *chain_edges,
            *hub_edges,
            (5000, 5001),
            (5001, 5000),
            (7000, 7000),
            (8000, None),
        ],
    )
    assert dict(collect_sorted_rows(connected_components(edges_df, "a", "b"))) == {
        **dict.fromkeys(range(-100, 201), -100),
        **dict.fromkeys([*range(1000, 1400), 2000], 1000),
        **dict.fromkeys([5000, 5001], 5000),
    }


def test_absorption_probabilities_handle_self_loops_dead_ends_and_closed_cycles(spark):
    transitions = [
        (1, 1, 1, False, 999_998),
        (1, 1, 2, False, 1),
        (1, 1, None, False, 1),
        (1, 2, None, True, 2),
        (1, 2, 3, False, 1),
        (1, 2, 9, False, 1),
        (1, 3, 4, False, 1),
        (1, 4, 3, False, 1),
        (2, 1, None, False, 5),
    ]
    transitions_df = make_df(
        spark, "chain int, state int, target int, wins boolean, n bigint", transitions
    )
    probabilities = collect_sorted_rows(
        compute_absorption_probabilities(transitions_df, *transitions_df.columns)
    )
    assert probabilities == [
        (1, 1, 10**6, pytest.approx(0.25)),
        (1, 2, 4, 0.5),
        (1, 3, 1, 0.0),
        (1, 4, 1, 0.0),
        (2, 1, 5, 0.0),
    ]
