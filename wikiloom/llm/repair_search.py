"""Branch-and-bound search for the minimum-cost edits that make conversation roles alternate.

The role sequence must match ``(s?(ua)+)?``, which defines a state machine with four states. The
search picks one transition for each step in a sequence. A step is either a turn, whose transitions
are its possible edits, or a segment of a long conversation, whose transitions are its minimum-cost
repairs between each pair of states.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

ALL_STATES = START, AFTER_SYSTEM, AFTER_USER, COMPLETE = range(4)
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1

# A turn is encoded as its role's initial (or ``OTHER_ROLE``), followed by any of these flags.
OTHER_ROLE, MUST_GO, TRUNCATED, LAST = "?-~$"

_STATE_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): COMPLETE,
    (COMPLETE, "u"): AFTER_USER,
}
_MISSING_FINAL_ROLES = {AFTER_SYSTEM: "ua", AFTER_USER: "a"}


class Transition(NamedTuple):
    """A state transition. ``roles`` holds the resulting role initial for each of a turn's edits.

    For a segment, ``audit`` is a single letter with the same sort order as the edits it represents.
    """

    entry: int
    exit: int
    cost: int
    audit: str
    roles: str = ""


class RepairPlan(NamedTuple):
    cost: int
    audit: str
    moves: tuple[Transition, ...]


@lru_cache(maxsize=20_000)
def cheapest_plan(steps: tuple[str, ...], entry: int, exit: int) -> RepairPlan | None:
    """Return the minimum-cost plan between two states, or None if there is no feasible plan.

    Ties go to the smallest audit string. The search is depth-first and tries the cheapest
    transition first. A prefix is pruned if its cost plus the suffix lower bound cannot beat the
    incumbent, or if a better prefix has already reached the same step and state. Once the stack is
    empty, the incumbent is optimal.
    """
    lower_bounds, feasible_states = _suffix_lower_bounds(steps, exit)
    incumbent, best_by_node = None, {}
    stack = [(entry, RepairPlan(0, "", ()))] if entry in feasible_states[0] else []
    while stack:
        state, prefix = stack.pop()
        depth = len(prefix.moves)
        if (
            incumbent
            and (prefix.cost + lower_bounds[depth], prefix.audit) >= incumbent[:2]
        ):
            continue
        if (depth, state) in best_by_node and best_by_node[depth, state] <= prefix[:2]:
            continue
        best_by_node[depth, state] = prefix[:2]
        if depth == len(steps):
            incumbent = prefix
            continue
        for transition in _step_transitions(steps[depth]):
            if (
                transition.entry == state
                and transition.exit in feasible_states[depth + 1]
            ):
                extended = (
                    prefix.cost + transition.cost,
                    prefix.audit + transition.audit,
                    (*prefix.moves, transition),
                )
                stack.append((transition.exit, RepairPlan(*extended)))
    return incumbent


def collapse_segment(steps: tuple[str, ...]) -> str:
    """Encode a segment as a single constant-size step for the next level of the search."""
    plans = (
        (cheapest_plan(steps, *endpoints), endpoints)
        for endpoints in product(ALL_STATES, ALL_STATES)
    )
    sorted_by_audit = sorted(
        (plan.audit, *endpoints, plan.cost) for plan, endpoints in plans if plan
    )
    return json.dumps(
        [
            (*fields, chr(ord("A") + rank))
            for rank, (_, *fields) in enumerate(sorted_by_audit)
        ]
    )


def _suffix_lower_bounds(
    steps: tuple[str, ...], exit: int
) -> tuple[list[int], list[set[int]]]:
    """Return, per step, a lower bound on the remaining cost and the states that can reach ``exit``.

    The suffix is split into single steps and pairs, each at its minimum cost from any state. Pairs
    capture the unavoidable cost of two consecutive turns with the same role.
    """
    lower_bounds = [0] * (len(steps) + 1)
    feasible_states = [{exit}] * (len(steps) + 1)
    for depth in reversed(range(len(steps))):
        ends = range(depth + 1, min(depth + 2, len(steps)) + 1)
        lower_bounds[depth] = max(
            _min_cost(steps[depth:end]) + lower_bounds[end] for end in ends
        )
        feasible_states[depth] = {
            t.entry
            for t in _step_transitions(steps[depth])
            if t.exit in feasible_states[depth + 1]
        }
    return lower_bounds, feasible_states


@lru_cache(maxsize=4096)
def _min_cost(steps: tuple[str, ...]) -> int:
    paths = product(*map(_step_transitions, steps))
    connected_paths = (
        path for path in paths if len(path) == 1 or path[0].exit == path[1].entry
    )
    return min(sum(transition.cost for transition in path) for path in connected_paths)


@lru_cache(maxsize=4096)
def _step_transitions(step: str) -> list[Transition]:
    """Return a step's transitions with the cheapest last, so the search pops it first."""
    transitions = (
        (Transition(*fields) for fields in json.loads(step))
        if step[0] == "["
        else _turn_transitions(step)
    )
    return sorted(
        transitions,
        key=lambda transition: (transition.cost, transition.audit),
        reverse=True,
    )


def _turn_transitions(turn: str) -> Iterator[Transition]:
    """Yield the candidate transitions for a turn.

    Dominated edits are omitted: two inserts before a turn are never optimal, and an insert before
    a deletion gives a smaller audit string when placed after it.
    """
    audits = ["D"] if MUST_GO in turn else ["D", "IK", "IR", "K", "R"]
    for entry, audit in product(ALL_STATES, audits):
        state, roles = entry, ""
        for edit in audit:
            roles += turn[0] if edit in "DK" else "a" if state == AFTER_USER else "u"
            state = state if edit == "D" else _STATE_TRANSITIONS.get((state, roles[-1]))
        if state is None:
            continue
        penalty = TRUNCATED_COST * (TRUNCATED in turn and audit != "D")
        if LAST in turn:
            missing_roles = _MISSING_FINAL_ROLES.get(state, "")
            state = COMPLETE
            audit = audit + "I" * len(missing_roles)
            roles = roles + missing_roles
        yield Transition(
            entry, state, penalty + sum(map(EDIT_COSTS.get, audit)), audit, roles
        )
