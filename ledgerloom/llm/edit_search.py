"""Find the minimum-cost edits that make a conversation's roles alternate, using iterative-deepening A* (IDA*).

The search graph is a sequence of *layers*. Each layer lists the transitions available at one position, in
search order, and represents either a single turn or a previously searched segment of turns. The search needs
only the conversation's *shape*, encoded as two characters per turn, so no text is sent to Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import batched
from math import inf
from typing import NamedTuple

# States of the automaton for the role pattern (s?(ua)+)?, plus a terminal state for the end of the conversation.
START, BRIEFED, ASKED, ANSWERED, FINISHED = STATES = range(5)

_NEXT_STATE = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# A shape encodes each turn as its role initial plus one of these status markers. END follows the last turn.
SOUND = "."
TRUNCATED = "~"
WORTHLESS = "x"
END = "$$"


class Costs(NamedTuple):
    """Cost of each edit, plus the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3


class Transition(NamedTuple):
    """A weighted state transition. Every transition except an insertion advances to the next layer."""

    entry: int
    exit: int
    cost: int
    edit: str = ""

    @property
    def advance(self) -> int:
        return int(self.edit != "I")


Layer = Sequence[Transition]


def expected_role(state: int) -> str:
    """Return the role for a turn that is inserted or reassigned in ``state``."""
    return "assistant" if state == ASKED else "user"


def build_layers(shape: str, costs: Costs) -> list[Layer]:
    """Build a layer of allowed edits for each turn in ``shape``, in ASCII order: Delete, Insert, Keep, Rerole."""

    @cache
    def build_layer(role_initial: str, status: str) -> Layer:
        transitions = []
        penalty = costs.truncated * (status == TRUNCATED)
        for state in STATES[:FINISHED]:
            expected_state = _NEXT_STATE[state, expected_role(state)[0]]
            if role_initial + status != END:
                transitions.append(Transition(state, state, costs.delete, "D"))
            elif state in (START, ANSWERED):
                transitions.append(Transition(state, FINISHED, 0))
            transitions.append(Transition(state, expected_state, costs.insert, "I"))
            if status in (SOUND, TRUNCATED):
                if (state, role_initial) in _NEXT_STATE:
                    transitions.append(
                        Transition(
                            state, _NEXT_STATE[state, role_initial], penalty, "K"
                        )
                    )
                transitions.append(
                    Transition(state, expected_state, costs.rerole + penalty, "R")
                )
        return transitions

    return [build_layer(*turn) for turn in batched(shape, 2)]


class EditPathSearch:
    """IDA* search for paths that traverse all ``layers`` and end in the ``goal`` state.

    ``_needs`` is the transposition table: a lower bound on the remaining cost for each position and state.
    It is initialized to the heuristic, the sum of each remaining layer's cheapest advancing transition, and
    raised when the search from a state fails. A failed state is therefore revisited only with a larger budget.
    """

    def __init__(self, layers: Sequence[Layer], goal: int):
        self._moves = [
            [[move for move in layer if move.entry == state] for state in STATES]
            for layer in layers
        ]
        lower_bounds, min_cost, live_states = (
            [[0 if state == goal else inf for state in STATES]],
            0,
            {goal},
        )
        for layer in reversed(layers):
            min_cost += min(move.cost for move in layer if move.advance)
            live_states = {
                move.entry
                for move in layer
                if move.advance and move.exit in live_states
            }
            while (
                new_states := {
                    move.entry
                    for move in layer
                    if not move.advance and move.exit in live_states
                }
                - live_states
            ):
                live_states |= new_states
            lower_bounds.append(
                [min_cost if state in live_states else inf for state in STATES]
            )
        self._needs = lower_bounds[::-1]

    def cheapest(self, start: int) -> list[Transition] | None:
        """Return the minimum-cost path from ``start``, or ``None`` if none exists. Transition order breaks ties."""
        while (bound := self._needs[0][start]) < inf:
            if (path := self._within(bound, start)) is not None:
                return path
        return None

    def _within(self, bound: int, start: int) -> list[Transition] | None:
        """Run a depth-first search and return the first path that costs at most ``bound``, if any."""
        path = []
        stack = [(0, start, bound, iter(self._moves[0][start]))]
        while stack:
            position, state, budget, untried = stack[-1]
            move = next(
                (move for move in untried if self._estimate(position, move) <= budget),
                None,
            )
            if move is None:
                self._needs[position][state] = min(
                    self._estimate(position, move)
                    for move in self._moves[position][state]
                )
                del stack[-1], path[-1:]
                continue
            path.append(move)
            position += move.advance
            if position == len(self._moves):
                return path
            stack.append(
                (
                    position,
                    move.exit,
                    budget - move.cost,
                    iter(self._moves[position][move.exit]),
                )
            )
        return None

    def _estimate(self, position: int, move: Transition) -> float:
        return move.cost + self._needs[position + move.advance][move.exit]


def compose_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse ``layers`` into one, with a transition for the best path between each state pair, in search order."""
    ranked_transitions = []
    for goal in STATES:
        search = EditPathSearch(layers, goal)
        for start in STATES:
            if path := search.cheapest(start):
                ranks, position = [], 0
                for move in path:
                    ranks.append(layers[position].index(move))
                    position += move.advance
                ranked_transitions.append(
                    (ranks, Transition(start, goal, sum(move.cost for move in path)))
                )
    return [move for _, move in sorted(ranked_transitions)]
