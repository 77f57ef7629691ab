"""Minimum-cost edits that make turns alternate, using Wagner-Fischer alignment with banding (Ukkonen, 1985).

Turns are encoded as a pattern with one letter each: s, u or a for system, user and assistant, x for any other role, in
upper case if the turn is truncated, or ``DROPPED`` if it must be deleted. The roles of a valid conversation match
``(s?(ua)+)?``, which has one string per length. The pattern is aligned to each target length that could still match
the best cost so far, evaluating only the diagonals within that cost bound.

Long patterns are aligned in chunks. The only state carried between chunks is the last role, and insertions are
attributed to the following turn, so neither the cost nor the audit depends on the chunk boundaries.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import inf
from typing import NamedTuple

INSERT_COST = 3
REROLE_COST = 3
DELETE_COST = 4
TRUNCATED_COST = 3

DROPPED = "-"
START, END = "^", "$"

_STATES = f"{START}sua"
_PIECE_TURNS = 24


class Alignment(NamedTuple):
    """An alignment, compared in field order (lower is better). ``audit`` codes: Delete, Insert, Keep or Rerole."""

    cost: float
    audit: str
    roles: str


TransitionFn = Callable[[str, str], Alignment]

_INFEASIBLE_ALIGNMENT = Alignment(inf, "", "")


def align(pattern: str, before: str = START, after: str = END) -> Alignment:
    """Return the minimum-cost alignment between two states, breaking ties lexicographically by audit."""
    best = _chain_alignments(_pieces(pattern), before, after)[after]
    # Deletions sort before all other edits, so place forced deletions as early as possible.
    edits, audit = iter(best.audit), []
    for letter in pattern:
        audit.append("D" if letter == DROPPED else next(edits))
        while audit[-1] == "I":
            audit.append(next(edits))
    return Alignment(
        best.cost + DELETE_COST * pattern.count(DROPPED),
        "".join([*audit, *edits]),
        best.roles,
    )


def crossings(pattern: str) -> list[tuple[str, str, int]]:
    """Return ``(before, after, cost)`` for each feasible transition over a conversation section, sorted by audit."""
    chunks = _pieces(pattern)
    paths = (
        (before, *path)
        for before in _STATES
        for path in _chain_alignments(chunks, before, _STATES + END).items()
    )
    feasible = sorted(
        (result.audit, before, after, result.cost)
        for before, after, result in paths
        if result.cost < inf
    )
    return [path[1:] for path in feasible]


def route(sections: Iterable[list[tuple[str, str, int]]]) -> str:
    """Return each section's end state on the optimal path through a conversation, given their ``crossings``."""

    def make_transition_fn(paths: list[tuple[str, str, int]]) -> TransitionFn:
        ranked = {
            (before, after): Alignment(cost, chr(rank), after)
            for rank, (before, after, cost) in enumerate(paths)
        }
        return lambda *states: ranked.get(states, _INFEASIBLE_ALIGNMENT)

    return _chain_alignments(list(map(make_transition_fn, sections)), START, END)[
        END
    ].roles


def _pieces(pattern: str) -> list[TransitionFn]:
    turns = pattern.replace(DROPPED, "")
    return [
        partial(_align_to_best_target, turns[i : i + _PIECE_TURNS])
        for i in range(0, len(turns) or 1, _PIECE_TURNS)
    ]


def _chain_alignments(
    steps: list[TransitionFn], initial_state: str, final_states: str
) -> dict[str, Alignment]:
    def concat(prefix: Alignment, suffix: Alignment) -> Alignment:
        return Alignment(
            prefix.cost + suffix.cost,
            prefix.audit + suffix.audit,
            prefix.roles + suffix.roles,
        )

    best = {initial_state: Alignment(0, "", "")}
    for step_number, step in enumerate(steps, 1):
        reachable = {
            state: alignment
            for state, alignment in best.items()
            if alignment.cost < inf
        }
        best = {
            after: min(
                concat(alignment, step(before, after))
                for before, alignment in reachable.items()
            )
            for after in (_STATES if step_number < len(steps) else final_states)
        }
    return best


def _align_to_best_target(turns: str, before: str, after: str) -> Alignment:
    """Try the targets closest in length to ``turns`` first, as they are most likely to give a tight cost bound."""
    best = _INFEASIBLE_ALIGNMENT
    num_truncated = sum(map(str.isupper, turns))

    def cost_lower_bound(deletions: int, length_diff: int) -> int:
        truncation_cost = TRUNCATED_COST * max(num_truncated - deletions, 0)
        return (
            DELETE_COST * deletions
            + INSERT_COST * (deletions + length_diff)
            + truncation_cost
        )

    for target in sorted(
        _targets(before, after, 2 * len(turns) + 2),
        key=lambda roles: abs(len(roles) - len(turns)),
    ):
        length_diff = len(target) - len(turns)
        deletions = max(-length_diff, 0)
        if cost_lower_bound(deletions, length_diff) <= best.cost:
            while (
                deletions < len(turns)
                and cost_lower_bound(deletions + 1, length_diff) <= best.cost
            ):
                deletions += 1
            best = min(
                best, _align_banded(turns, target, deletions, may_append=after == END)
            )
    return best


def _targets(before: str, after: str, max_length: int) -> Iterator[str]:
    """Yield the valid role sequences that lead from state ``before`` to state ``after``."""
    alternating = ("au" if before == "u" else "ua") * max_length
    final_states = f"{START}a" if after == END else after
    for prefix in ("", "s") if before == START else ("",):
        candidates = (prefix + alternating[:length] for length in range(max_length + 1))
        yield from (
            roles for roles in candidates if (roles[-1:] or before) in final_states
        )


def _align_banded(
    turns: str, target: str, max_deletions: int, may_append: bool
) -> Alignment:
    """Run Wagner-Fischer on the diagonals reachable with at most ``max_deletions`` deletions.

    The matrix stores suffix costs, so the backtrace runs forwards and can always pick the edit that sorts first.
    """
    num_rows = len(turns)
    num_cols = len(target)
    roles = turns.lower()
    max_insertions = max_deletions + num_cols - num_rows
    # A system turn can be kept, but not created by an insertion or a role change.
    insert_costs, rerole_costs = (
        [inf if role == "s" else cost for role in target]
        for cost in (INSERT_COST, REROLE_COST)
    )
    costs = [[inf] * (num_cols + 1) for _ in range(num_rows + 1)]
    for col in range(
        num_rows - max_deletions if may_append else num_cols, num_cols + 1
    ):
        costs[num_rows][col] = sum(insert_costs[col:])
    for row in reversed(range(num_rows)):
        current_row, next_row, role = costs[row], costs[row + 1], roles[row]
        truncation_cost = TRUNCATED_COST * (role != turns[row])
        current_row[num_cols] = next_row[num_cols] + DELETE_COST
        for col in reversed(
            range(max(row - max_deletions, 0), min(row + max_insertions + 1, num_cols))
        ):
            match_cost = (
                next_row[col + 1]
                + truncation_cost
                + (0 if role == target[col] else rerole_costs[col])
            )
            current_row[col] = min(
                next_row[col] + DELETE_COST,
                current_row[col + 1] + insert_costs[col],
                match_cost,
            )
    if costs[0][0] == inf:
        return _INFEASIBLE_ALIGNMENT
    row, col, audit = 0, 0, ""
    while row < num_rows or col < num_cols:
        if row < num_rows and costs[row][col] == costs[row + 1][col] + DELETE_COST:
            audit += "D"
        elif costs[row][col] == costs[row][col + 1] + insert_costs[col]:
            audit += "I"
        else:
            audit += "K" if roles[row] == target[col] else "R"
        row = row + (audit[-1] != "I")
        col = col + (audit[-1] != "D")
    return Alignment(costs[0][0], audit, target)
