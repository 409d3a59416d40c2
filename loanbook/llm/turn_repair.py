"""Minimum-cost repair of conversation role sequences, using dynamic programming over a state machine.

A valid conversation has at most one system message, followed by alternating user and assistant messages,
and ends with the assistant. The state is the role of the last message.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from math import inf
from typing import NamedTuple

import numpy as np

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# Roles of the empty messages needed to complete a valid conversation from each state.
CLOSING_ROLES = {
    START: (USER, ASSISTANT),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. `assign` sets the role of a turn whose role is unknown."""

    merge: int = 2
    relabel: int = 5
    insert: int = 4
    assign: int = 1


class RepairAction(NamedTuple):
    """The repair for one turn: prepend empty messages with the `inserted` roles, then label it as `role`.

    If `merged` is true, the turn is merged into the previous message.
    """

    inserted: tuple[str, ...]
    role: str
    merged: bool
    cost: int


class RepairPlan(NamedTuple):
    """One repair action per turn, and their total cost."""

    cost: int
    moves: tuple[RepairAction, ...]


@lru_cache(maxsize=4096)
def cheapest_repairs(
    roles: tuple[str | None, ...], entry: str, costs: RepairCosts
) -> dict[str, RepairPlan]:
    """Return the minimum-cost repair of `roles` per end state reachable from `entry`. Ties go to the first found."""
    min_costs, backpointers = {entry: 0}, []
    for role in roles:
        next_costs, transitions = {}, {}
        for state, total in min_costs.items():
            for action in _get_candidate_actions(state, role, costs):
                if total + action.cost < next_costs.get(action.role, inf):
                    next_costs[action.role], transitions[action.role] = (
                        total + action.cost,
                        (state, action),
                    )
        min_costs = next_costs
        backpointers.append(transitions)

    def backtrack(state: str) -> Iterator[RepairAction]:
        for transitions in reversed(backpointers):
            state, action = transitions[state]
            yield action

    return {
        state: RepairPlan(total, tuple(backtrack(state))[::-1])
        for state, total in min_costs.items()
    }


def compute_cost_table(
    roles: tuple[str | None, ...], costs: RepairCosts
) -> list[float]:
    """Return the minimum repair cost of `roles` for each (entry, end) state pair, in row-major order."""
    plans_by_entry = (cheapest_repairs(roles, entry, costs) for entry in STATES)
    return [
        plans[state].cost if state in plans else inf
        for plans in plans_by_entry
        for state in STATES
    ]


def find_optimal_boundary_states(
    cost_tables: Sequence[Sequence[float]], costs: RepairCosts
) -> list[str]:
    """Return the optimal states before, between and after conversation segments, given `compute_cost_table` of each."""
    min_costs = np.where(np.array(STATES) == START, 0, inf)
    backpointers = []
    for cost_table in np.reshape(cost_tables, (-1, len(STATES), len(STATES))):
        path_costs = min_costs[:, None] + cost_table
        backpointers.append(path_costs.argmin(axis=0))
        min_costs = path_costs.min(axis=0)
    path = [
        np.argmin(
            min_costs + [costs.insert * len(CLOSING_ROLES[state]) for state in STATES]
        )
    ]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return [STATES[state] for state in reversed(path)]


@cache
def _get_candidate_actions(
    state: str, role: str | None, costs: RepairCosts
) -> list[RepairAction]:
    def label_cost(new_role: str) -> int:
        return 0 if new_role == role else costs.relabel if role else costs.assign

    actions = [
        RepairAction((), new_role, False, label_cost(new_role))
        for new_role in NEXT_ROLES[state]
    ]
    if state != START:
        actions.append(RepairAction((), state, True, costs.merge + label_cost(state)))
    # Two consecutive insertions would only reach states already reachable with at most one.
    for inserted in NEXT_ROLES[state]:
        actions += [
            RepairAction((inserted,), new, False, costs.insert + label_cost(new))
            for new in NEXT_ROLES[inserted]
        ]
    return actions
