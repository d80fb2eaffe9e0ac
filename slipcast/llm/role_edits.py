"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

The pattern is modeled as a finite automaton, and each turn is encoded as a *symbol*: its defect status and the initial
of its role. A symbol's *transition* is a min-plus matrix holding the minimum cost of moving between each pair of states
while consuming that turn. Runs of identical symbols use cached power-of-two powers of the matrix, and the edits are
then reconstructed from backpointers.

Each matrix row lists its end states in lexicographic order of their edit strings. Matrix products preserve this order,
so cost ties are broken lexicographically without comparing strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
# Maps each state to its expected role and next state.
EXPECTED_NEXT = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
# A symbol is one of these status prefixes followed by the role initial: s, u, a, or nothing for any other role.
SOUND, TRUNCATED, UNUSABLE = "+", "~", "-"
END_SYMBOL = "$"

# Maps each end state to its cost and backpointer: a single turn's edits, or the intermediate state of a product.
ReachableStates = dict[int, tuple[int, str | int | None]]
Transition = Sequence[ReachableStates]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; ``truncated`` is added per truncated turn not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost can be negative, and an insertion cannot be free."
            )


class EditPlan(NamedTuple):
    """An edit script and its result.

    ``audit`` has one letter per edit. ``turns`` holds each repaired turn's input index (None if inserted) and new role
    (None if unchanged).
    """

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


def plan_edits(
    symbols: Sequence[str], costs: EditCosts, start: int = START, end: int = DONE
) -> EditPlan:
    """Return the minimum-cost edit plan from state ``start`` to state ``end``.

    Ties go to the lexicographically smallest script of D (delete), I (insert), K (keep) and R (reassign role).
    """
    powers = list(
        _split_runs_into_powers([*symbols, END_SYMBOL] if end == DONE else symbols)
    )
    cost, states = _shortest_path(
        [_transition_power(*power, costs) for power in powers], start, end
    )
    edits = "".join(
        _reconstruct_edits(*power, costs, *endpoints)
        for power, endpoints in zip(powers, pairwise(states))
    )
    return EditPlan(cost, edits, list(_apply_edits(symbols, edits, start)))


def compute_transition(symbols: Sequence[str], costs: EditCosts) -> Transition:
    """Return the transition matrix of a segment of turns, so segments can be planned together without their symbols."""
    return compose_transitions(
        [_transition_power(*power, costs) for power in _split_runs_into_powers(symbols)]
    )


def compose_transitions(transitions: Sequence[Transition]) -> Transition:
    return [
        reduce(_apply_transition, transitions, {state: (0, None)})
        for state in EXPECTED_NEXT
    ]


def find_boundary_states(
    transitions: Sequence[Transition], costs: EditCosts, start: int, end: int
) -> list[int]:
    """Return the states before, between and after consecutive segments on the minimum-cost path through them."""
    end_transitions = [_transition_power(END_SYMBOL, 0, costs)] if end == DONE else []
    return [
        *_shortest_path([*transitions, *end_transitions], start, end)[1][
            : len(transitions)
        ],
        end,
    ]


def _split_runs_into_powers(symbols: Iterable[str]) -> Iterator[tuple[str, int]]:
    """Split each run of identical symbols into power-of-two lengths, yielding ``(symbol, exponent)`` pairs."""
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (symbol, level)
            for level in range(length.bit_length())
            if length >> level & 1
        )


@cache
def _transition_power(symbol: str, level: int, costs: EditCosts) -> Transition:
    """Return the transition matrix for ``2 ** level`` repetitions of ``symbol``."""
    if level:
        half = _transition_power(symbol, level - 1, costs)
        return [_apply_transition(reached, half) for reached in half]
    candidates_by_state = [
        sorted(_candidate_edits(symbol, state, costs)) for state in EXPECTED_NEXT
    ]
    return [
        _select_cheapest((end, cost, edits) for edits, end, cost in candidates)
        for candidates in candidates_by_state
    ]


def _candidate_edits(
    symbol: str, state: int, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(edits, end state, cost)`` for each way to consume one symbol.

    At most two insertions are tried, since a third would reach the same state as the first.
    """
    status, role_initial = symbol[0], symbol[1:]
    for insertions in ("", "I", "II"):
        (role, next_state), cost = EXPECTED_NEXT[state], costs.insert * len(insertions)
        if symbol != END_SYMBOL:
            yield f"{insertions}D", state, cost + costs.delete
        elif state in (START, AFTER_ASSISTANT):
            yield insertions, DONE, cost
        if status in (SOUND, TRUNCATED):
            cost += costs.truncated * (status == TRUNCATED)
            yield f"{insertions}R", next_state, cost + costs.rerole
            if role_initial == role[0]:
                yield f"{insertions}K", next_state, cost
            elif role_initial == "s" and state == START:
                yield "K", AFTER_SYSTEM, cost
        state = next_state


def _apply_transition(reached: ReachableStates, step: Transition) -> ReachableStates:
    return _select_cheapest(
        (end, path_cost + cost, via)
        for via, (path_cost, _) in reached.items()
        for end, (cost, _) in step[via].items()
    )


def _select_cheapest(candidates: Iterable[tuple]) -> ReachableStates:
    """Keep the first minimum-cost candidate for each end state, preserving the input order of those kept."""
    best: ReachableStates = {}
    for end, cost, backpointer in candidates:
        if end not in best or cost < best[end][0]:
            best.pop(end, None)
            best[end] = cost, backpointer
    return best


def _shortest_path(
    steps: Sequence[Transition], start: int, end: int
) -> tuple[int, list[int]]:
    """Return the cost and state sequence of the shortest path through ``steps`` from ``start`` to ``end``."""
    trellis: list[ReachableStates] = [{start: (0, None)}]
    for step in steps:
        trellis.append(_apply_transition(trellis[-1], step))
    states = [end]
    for reached in reversed(trellis[1:]):
        states.append(reached[states[-1]][1])
    return trellis[-1][end][0], states[::-1]


@cache
def _reconstruct_edits(
    symbol: str, level: int, costs: EditCosts, start: int, end: int
) -> str:
    backpointer = _transition_power(symbol, level, costs)[start][end][1]
    if not level:
        return backpointer
    return _reconstruct_edits(
        symbol, level - 1, costs, start, backpointer
    ) + _reconstruct_edits(symbol, level - 1, costs, backpointer, end)


def _apply_edits(
    symbols: Sequence[str], edits: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    indices = iter(range(len(symbols)))
    for edit in edits:
        index = None if edit == "I" else next(indices)
        if edit == "K":
            state = (
                AFTER_SYSTEM if symbols[index][1:] == "s" else EXPECTED_NEXT[state][1]
            )
            yield index, None
        elif edit != "D":
            role, state = EXPECTED_NEXT[state]
            yield index, role
