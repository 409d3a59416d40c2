"""Default probabilities from observed monthly status transitions, modeled as an absorbing Markov chain."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from loanbook.functions.risk import OPEN_STATUSES
from loanbook.functions.sql import is_in
from loanbook.plans.history.states import monthly_moves
from loanbook.sources.tables import create_small_df

STATES = (*OPEN_STATUSES, "paid", "default")
_DEFAULT_STATE_INDEX = STATES.index("default")


def compute_lifetime_default_probabilities(reports_df: DataFrame) -> DataFrame:
    """Compute the 12-month and lifetime probability of default for each risk tier and open status.

    Spark counts the transitions. The rest runs on the driver, using one 5 x 5 matrix per tier.
    """
    transitions_df = monthly_moves(reports_df, "credit_risk_tier")
    valid_df = transitions_df.filter(
        f"{is_in('from_status', OPEN_STATUSES)} AND {is_in('to_status', STATES)}"
    )
    counts_by_tier = defaultdict(
        lambda: np.zeros((len(STATES), len(STATES)), dtype=np.int64)
    )
    for tier, from_status, to_status, count in (
        valid_df.groupBy("credit_risk_tier", "from_status", "to_status")
        .count()
        .collect()
    ):
        counts_by_tier[tier][STATES.index(from_status), STATES.index(to_status)] = count

    rows = []
    for tier, counts in counts_by_tier.items():
        transition_matrix = build_transition_matrix(counts)
        pd_12m = np.linalg.matrix_power(transition_matrix, 12)[:, _DEFAULT_STATE_INDEX]
        pd_lifetime = compute_absorption_probabilities(
            transition_matrix, _DEFAULT_STATE_INDEX
        )
        for i, status in enumerate(OPEN_STATUSES):
            rows.append(
                (
                    tier,
                    status,
                    int(counts[i].sum()),
                    min(pd_12m[i], pd_lifetime[i]),
                    pd_lifetime[i],
                )
            )
    schema = "credit_risk_tier string, risk_status string, move_count bigint, default_12m double, default_ever double"
    return create_small_df(reports_df.sparkSession, rows, schema)


def build_transition_matrix(counts: np.ndarray) -> np.ndarray:
    """Normalize transition counts to probabilities. States with no observed outgoing transitions are absorbing."""
    counts = counts + np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def compute_absorption_probabilities(
    transition_matrix: np.ndarray, target_state: int
) -> np.ndarray:
    """Compute each state's probability of ending in the absorbing state `target_state`."""
    # Exclude states that cannot reach the target: their probability is 0, and they would make the system singular.
    can_reach_target = np.linalg.matrix_power(
        transition_matrix > 0, len(transition_matrix)
    )[:, target_state]
    can_reach_target[target_state] = False
    probabilities = np.eye(len(transition_matrix))[target_state]
    transient_matrix = transition_matrix[np.ix_(can_reach_target, can_reach_target)]
    probabilities[can_reach_target] = np.linalg.solve(
        np.eye(len(transient_matrix)) - transient_matrix,
        transition_matrix[can_reach_target, target_state],
    )
    return probabilities.clip(0, 1)
