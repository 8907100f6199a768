"""Solve many small Markov chains in parallel."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def compute_absorption_probabilities(
    transitions: DataFrame,
    chain_col: str,
    state_col: str,
    next_state_col: str,
    success_col: str,
    count_col: str,
) -> DataFrame:
    """Return the outgoing transition count and the ``probability`` of eventual success, per chain and state.

    ``success_col`` flags the successful transitions. ``transitions`` must be pre-aggregated by chain, state and
    next state, so a task holds one transition matrix at a time and no raw events. A transition with a null
    ``next_state_col`` exits the chain. A state with no outgoing transitions, or on a cycle with no path to
    success, has a probability of exactly 0.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    def solve_chain(group: pa.Table) -> pa.Table:
        states, first_indices, source_indices = np.unique(
            group[state_col].to_numpy(), return_index=True, return_inverse=True
        )
        counts = group[count_col].to_numpy()
        totals = np.bincount(source_indices, counts)
        transition_probs = counts / totals[source_indices]
        direct_success_probs = np.bincount(
            source_indices, transition_probs * group[success_col].to_numpy()
        )

        state_to_index = {state: index for index, state in enumerate(states.tolist())}
        target_indices = np.array(
            [
                state_to_index.get(state, -1)
                for state in group[next_state_col].to_pylist()
            ]
        )
        is_internal = target_indices >= 0
        transition_matrix = np.zeros((len(states), len(states)))
        np.add.at(
            transition_matrix,
            (source_indices[is_internal], target_indices[is_internal]),
            transition_probs[is_internal],
        )

        # The linear system has a unique solution only over the states from which success is reachable.
        can_succeed = direct_success_probs > 0
        while (
            expanded := can_succeed | (transition_matrix @ can_succeed > 0)
        ).sum() > can_succeed.sum():
            can_succeed = expanded
        probability = np.zeros(len(states))
        probability[can_succeed] = np.linalg.solve(
            np.eye(can_succeed.sum())
            - transition_matrix[np.ix_(can_succeed, can_succeed)],
            direct_success_probs[can_succeed],
        )

        result = (
            group.select([chain_col, state_col])
            .take(first_indices)
            .append_column(count_col, pa.array(totals.astype("int64")))
        )
        return result.append_column("probability", pa.array(probability.clip(0, 1)))

    dtypes = dict(transitions.dtypes)
    schema = f"{chain_col} {dtypes[chain_col]}, {state_col} {dtypes[state_col]}, {count_col} bigint, probability double"
    return transitions.groupBy(chain_col).applyInArrow(solve_chain, schema)
