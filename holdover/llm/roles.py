"""Minimum-cost repair of chat role sequences, using dynamic programming over a state machine."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

START_STATE = ""

# Maps each state (the role of the previous turn) to the roles that may follow it.
ALLOWED_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}


class TurnEdit(NamedTuple):
    """An edit to one turn: its new ``role``, and any empty turns ``inserted`` before it or whether it is ``merged`` into the previous turn."""

    cost: int
    role: str
    inserted: tuple[str, ...] = ()
    merged: bool = False


class Repair(NamedTuple):
    cost: int
    moves: list[TurnEdit]


@dataclass(frozen=True)
class RoleGrammar:
    """The allowed role transitions, the roles that may end a conversation, and the cost of each edit.

    Merging into a turn with a different role also counts as relabelling. A turn with a null or
    unknown role can be assigned any role at ``name_cost``.
    """

    legal: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: ALLOWED_TRANSITIONS
    )
    final: tuple[str, ...] = ("assistant",)
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 5
    name_cost: int = 1

    def fillers(
        self, state: str, target_roles: Iterable[str]
    ) -> tuple[str, ...] | None:
        """Return the shortest path from ``state`` to any target role, including that role, or None if unreachable."""
        paths = [(role,) for role in self.legal[state]]
        visited = set(self.legal[state])
        for path in paths:
            if path[-1] in target_roles:
                return path
            paths += [
                (*path, role) for role in self.legal[path[-1]] if role not in visited
            ]
            visited.update(self.legal[path[-1]])
        return None

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the roles of the empty turns needed to end a conversation from ``state``."""
        turns = () if state in self.final else self.fillers(state, self.final)
        if turns is None:
            raise ValueError(
                f"no conversation can be finished after the role {state!r}"
            )
        return turns

    def moves(self, state: str, input_role: str | None) -> list[TurnEdit]:
        """Return the candidate edits for a turn with ``input_role`` in ``state``, sorted by ascending cost."""

        def label_cost(role: str) -> int:
            return (
                0
                if role == input_role
                else self.name_cost if input_role is None else self.relabel_cost
            )

        edits = [
            TurnEdit(
                label_cost(role) + self.insert_cost * (len(path) - 1), role, path[:-1]
            )
            for role in self.legal
            if (path := self.fillers(state, [role]))
        ]
        if state != START_STATE:
            edits.append(
                TurnEdit(label_cost(state) + self.merge_cost, state, merged=True)
            )
        return sorted(edits, key=lambda edit: edit.cost)


class RoleRepairer:
    """Finds minimum-cost repairs. Ties go to the repair with the cheaper edit at the first turn where they differ."""

    def __init__(self, grammar: RoleGrammar):
        self.states = list(grammar.legal)
        self.endings = {state: grammar.ending(state) for state in self.states}
        self.ending_costs = {
            state: grammar.insert_cost * len(turns)
            for state, turns in self.endings.items()
        }
        input_roles = [None, *(role for role in self.states if role != START_STATE)]
        self._moves = {
            input_role: {
                state: grammar.moves(state, input_role) for state in self.states
            }
            for input_role in input_roles
        }

    def repairs(
        self, entry_state: str, roles: Iterable[str | None]
    ) -> dict[str, Repair]:
        """Return the minimum-cost repair for each exit state reachable from ``entry_state``, in tie-breaking order."""
        best = {entry_state: (0, None)}
        for role in roles:
            edits_by_state, prev_best, best = (
                self._moves.get(role, self._moves[None]),
                best,
                {},
            )
            for state, (cost, backpointer) in prev_best.items():
                for edit in edits_by_state[state]:
                    if edit.role not in best or cost + edit.cost < best[edit.role][0]:
                        best.pop(edit.role, None)
                        best[edit.role] = (cost + edit.cost, (backpointer, edit))
        return {
            state: Repair(cost, _backtrack_edits(backpointer))
            for state, (cost, backpointer) in best.items()
        }

    def junctions(self, chunk_costs: list[dict[str, dict[str, int]]]) -> list[str]:
        """Return the optimal states before, between and after consecutive chunks, given their costs by entry and exit state."""
        remaining_costs, exits_by_chunk = self.ending_costs, []
        for costs in reversed(chunk_costs):
            best_exits = {
                entry_state: _min_cost_state(exit_costs, remaining_costs)
                for entry_state, exit_costs in costs.items()
            }
            remaining_costs = {
                entry_state: costs[entry_state][state] + remaining_costs[state]
                for entry_state, state in best_exits.items()
            }
            exits_by_chunk.append(best_exits)
        states = [START_STATE]
        for best_exits in reversed(exits_by_chunk):
            states.append(best_exits[states[-1]])
        return states


def _min_cost_state(
    costs: Mapping[str, int], remaining_costs: Mapping[str, int]
) -> str:
    return min(costs, key=lambda state: costs[state] + remaining_costs[state])


def _backtrack_edits(backpointer: tuple | None) -> list[TurnEdit]:
    edits = []
    while backpointer is not None:
        backpointer, edit = backpointer
        edits.append(edit)
    return edits[::-1]
