"""Synthetic test conversations and a brute-force reference implementation of conversation repair."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

from slipcast.llm.role_edits import EditCosts

ROLES = ("user", "assistant")
WHITESPACE = " \t\n\x0b\x0c\r"


def make_random_turns(conv_id, n_turns, seed):
    """Generate same-role runs of turns with every fault type, unknown and null roles, and turn number ties and gaps."""
    rng, rows = random.Random(seed), []
    while len(rows) < n_turns:
        role = rng.choice([*ROLES * 4, "system", "system", "tool", "agent", "", None])
        ending = rng.choice([".", ".", "!", "? \n", "", "。", ". "])
        for _ in range(rng.choice([1, 1, 1, 1, 2, 7])):
            text = rng.choice(
                [f"line {len(rows)}{ending}"] * 8 + ["Again.", "", " \t\x0b", None]
            )
            turn = rng.choice([len(rows)] * 8 + [len(rows) + 1, len(rows) - 3, None])
            rows.append((conv_id, turn, role, text))
    return rows[:n_turns]


def brute_force_min_cost_edits(turns, costs=EditCosts()):
    """Return the cost, audit string and repaired turns for a list of (role, text, fault) triples.

    Uses uniform-cost search over all edit sequences, breaking ties by audit string.
    """
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)
        edits = [(costs.insert, "I", 0, [(new_role, "")]) for new_role in ROLES]
        for role, text, fault in turns[position : position + 1]:
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ROLES
                ]
        for edit_cost, op_code, step, added in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + step,
                    (*repaired, *added),
                ),
            )


def reference_reports(rows):
    """Return the expected gap, fault and illegal transition counts, cost, audit and digest for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, *fields in rows:
        conversations[conv_id].append(
            (
                turn is not None,
                turn,
                *(" " if value is None else value for value in fields),
            )
        )
    return {
        conv_id: _reference_report([row[1:] for row in sorted(turns)])
        for conv_id, turns in conversations.items()
    }


def _reference_report(rows):
    turns, seen = [], set()
    for _, role, text in rows:
        is_truncated = not text.rstrip(WHITESPACE).endswith((".", "!", "?"))
        fault_flags = {
            "blank": not text.strip(WHITESPACE),
            "duplicate": (role, text) in seen,
            "truncated": is_truncated,
        }
        turns.append((role, text, next(filter(fault_flags.get, fault_flags), None)))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(fault == name for _, _, fault in turns)
        for name in ("blank", "duplicate", "truncated")
    ]
    n_illegal = sum(
        first[0][:1] + second[0][:1] not in ("su", "ua", "au")
        for first, second in pairwise(turns)
    )
    cost, audit, repaired = brute_force_min_cost_edits(turns)
    rendered = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (
        n_gaps,
        *fault_counts,
        n_illegal,
        cost,
        audit,
        hashlib.sha256(rendered.encode()).hexdigest(),
    )
