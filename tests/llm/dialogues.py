"""Brute-force reference implementation of conversation repair, used to verify the edit search."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

WELL_FORMED = re.compile("(s?(ua)+)?")
WELL_FORMED_PREFIX = re.compile("s?(ua)*u?")

Turn = tuple[int | None, str, str]


def first_faults(turns: list[Turn]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif any((role, text) == earlier_turn[1:] for earlier_turn in turns[:index]):
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def best_repair(turns: list[Turn], exhaustive: bool) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired lines of the minimum-cost edit script.

    Unless ``exhaustive`` is set, each step prunes the candidates to the best script for each final role.
    """

    def encode_roles(lines: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in lines)

    def filter_valid_prefixes(scripts: list[tuple]) -> list[tuple]:
        return [
            script
            for script in scripts
            if WELL_FORMED_PREFIX.fullmatch(encode_roles(script[2]))
        ]

    def with_insertions(scripts: list[tuple]) -> list[tuple]:
        extended = scripts
        for _ in range(2):
            extended = filter_valid_prefixes(
                [
                    (cost + 3, audit + "I", (*lines, (role, "")))
                    for cost, audit, lines in extended
                    for role in ("user", "assistant")
                ]
            )
            scripts = scripts + extended
        return scripts

    scripts = [(0, "", ())]
    for (_, role, text), fault in zip(turns, first_faults(turns)):
        edits = [(4, "D", ())]
        if fault in (None, "truncated"):
            role_edits = [(0, "K", role), (3, "R", "user"), (3, "R", "assistant")]
            edits += [
                (edit_cost + 3 * bool(fault), edit, ((new_role, text),))
                for edit_cost, edit, new_role in role_edits
            ]
        scripts = filter_valid_prefixes(
            [
                (cost + edit_cost, audit + edit, lines + line)
                for cost, audit, lines in with_insertions(scripts)
                for edit_cost, edit, line in edits
            ]
        )
        if not exhaustive:
            scripts = list(
                {
                    encode_roles(script[2][-1:]): script
                    for script in sorted(scripts, reverse=True)
                }.values()
            )
    return min(
        script
        for script in with_insertions(scripts)
        if WELL_FORMED.fullmatch(encode_roles(script[2]))
    )


def summary(turns: list[Turn]) -> dict:
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2])
    )
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    faults = first_faults(turns)
    cost, audit, lines = best_repair(turns, exhaustive=len(turns) <= 3)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, lines)).encode()
        ).hexdigest(),
    }
