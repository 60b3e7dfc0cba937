"""Minimum-cost edits that make conversation turns alternate, solved as a shortest path with packed integer weights.

A weight's high bits hold the cost. Its low bits hold the audit string: one octal digit per edit code, left-aligned and
zero-padded. The smallest integer is therefore the cheapest path, with ties broken by the audit string's ASCII order.

Each turn is encoded as a *mark*: the first letter of its role (``x`` for anything other than ``s``, ``u`` and ``a``),
uppercased if the turn is truncated, or ``-`` if it must be dropped.
"""

from collections.abc import Iterator, Sequence

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
END = 4
"""The goal for a conversation's final turns: any valid terminal state."""

DROP_MARKER = "-"
EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATION_COST = 5

_EDIT_CODES = "".join(sorted(EDIT_COSTS))
_DIGIT_TO_EDIT_CODE = str.maketrans("1234", _EDIT_CODES, "0")
_DIGIT_BITS = 3
_INFINITE_COST = 1 << 56


def get_expected_role(state: int) -> str:
    """Return the role assigned to an inserted or relabelled turn in this state."""
    return "assistant" if state == AFTER_USER else "user"


def get_next_state(role: str) -> int:
    """Return the state after a turn with this role or mark, assuming the turn is in a valid position."""
    return {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}[role[0].lower()]


def _iter_transitions(state: int, mark: str) -> Iterator[tuple[str, int, int]]:
    """Yield the edit code, cost and next state of each valid edit for the turn."""
    yield "D", EDIT_COSTS["D"], state
    if mark == DROP_MARKER:
        return
    truncation_penalty = TRUNCATION_COST * mark.isupper()
    expected_role = get_expected_role(state)
    yield "R", EDIT_COSTS["R"] + truncation_penalty, get_next_state(expected_role)
    if mark.lower() == expected_role[0] or (mark.lower(), state) == ("s", START):
        yield "K", EDIT_COSTS["K"] + truncation_penalty, get_next_state(mark)


def best_edits(marks: str, goal: int = END) -> list[tuple[int, str]]:
    """Return the cost and audit string of the shortest path through the turns to the goal, for each start state.

    At most one turn is inserted per position, since consecutive insertions are never optimal. This keeps the graph
    acyclic.
    """
    audit_bits = _DIGIT_BITS * (2 * len(marks) + 1)
    audit_mask = (1 << audit_bits) - 1

    def prepend_edit(edit: str, cost: int, suffix_weight: int) -> int:
        audit = (
            ((_EDIT_CODES.index(edit) + 1) << audit_bits) | (suffix_weight & audit_mask)
        ) >> _DIGIT_BITS
        return (((suffix_weight >> audit_bits) + cost) << audit_bits) | audit

    goal_states = (START, AFTER_ASSISTANT) if goal == END else (goal,)
    weights = [
        0 if state in goal_states else _INFINITE_COST << audit_bits for state in STATES
    ]
    if goal == END:
        weights[AFTER_USER] = prepend_edit("I", EDIT_COSTS["I"], 0)
    for mark in reversed(marks):
        without_insert = [
            min(
                prepend_edit(edit, cost, weights[next_state])
                for edit, cost, next_state in _iter_transitions(state, mark)
            )
            for state in STATES
        ]
        with_insert = [
            prepend_edit(
                "I",
                EDIT_COSTS["I"],
                without_insert[get_next_state(get_expected_role(state))],
            )
            for state in STATES
        ]
        weights = list(map(min, without_insert, with_insert))
    return [
        (
            weight >> audit_bits,
            f"{weight & audit_mask:o}".translate(_DIGIT_TO_EDIT_CODE),
        )
        for weight in weights
    ]


def compute_transition_weights(marks: str) -> list[list[int]]:
    """Return the shortest-path weights through a block of turns, indexed by entry state and then by exit state.

    Two paths from the same state diverge within the block, so an audit string's rank can replace its digits regardless
    of what follows.
    """
    table = []
    for paths in zip(*(best_edits(marks, goal) for goal in STATES)):
        audits = sorted(audit for _, audit in paths)
        table.append(
            [(cost << _DIGIT_BITS) | audits.index(audit) for cost, audit in paths]
        )
    return table


def find_best_entry_states(
    block_weights: Sequence[Sequence[Sequence[int]]],
) -> list[int]:
    """Return each block's entry state on the shortest path through the whole conversation.

    Takes the output of ``compute_transition_weights`` for each block.
    """
    remaining_costs, exit_states = [cost for cost, _ in best_edits("")], []
    for table in reversed(block_weights):
        best = [
            min(
                (
                    weights[next_state] + (remaining_costs[next_state] << _DIGIT_BITS),
                    next_state,
                )
                for next_state in STATES
            )
            for weights in table
        ]
        remaining_costs = [weight >> _DIGIT_BITS for weight, _ in best]
        exit_states.append([next_state for _, next_state in best])
    entry_states = [START]
    for exit_by_entry in reversed(exit_states):
        entry_states.append(exit_by_entry[entry_states[-1]])
    return entry_states[:-1]
