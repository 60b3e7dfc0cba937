"""Reference conversation repair by exhaustive search over edit sequences, used to verify the dynamic program."""

import hashlib
import heapq
import re
from itertools import pairwise


def find_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif any(earlier_turn[1:] == (role, text) for earlier_turn in turns[:index]):
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(
    turns: list[tuple], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Run a uniform-cost search. Partial repairs expand in (cost, audit) order, so the first complete one is optimal."""
    frontier = [(0, "", 0, ())]
    while True:
        cost, audit, position, lines = heapq.heappop(frontier)
        role_initials = "".join(role[:1] or "?" for role, _ in lines)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, lines
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        edits = [(5, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if position < len(turns):
            (_, original_role, text), fault = turns[position], faults[position]
            edits.append((2, "D", 1, ()))
            if fault not in ("blank", "duplicate"):
                role_options = [
                    (0, "K", original_role),
                    (1, "R", "user"),
                    (1, "R", "assistant"),
                ]
                edits += [
                    (edit_cost + 5 * bool(fault), op, 1, ((role, text),))
                    for edit_cost, op, role in role_options
                ]
        for edit_cost, op, consumed, new_lines in edits:
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + op, position + consumed, lines + new_lines),
            )


def reference_repair(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return the report and repaired ``(role, text)`` lines for one conversation's ``(turn, role, text)`` rows."""
    filled_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    turns = sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    faults = find_faults(turns)
    cost, audit, lines = find_min_cost_repair(turns, faults)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        first[1][:1] + second[1][:1] not in ("su", "ua", "au")
        for first, second in pairwise(turns)
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in lines).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
        digest,
    ), lines
