"""Plain-Python versions of the conversation operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import cache

WHITE = " \t\n\x0b\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_conversation(rows):
    """Turns per conversation as (turn, role, text), nulls first and null texts empty."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[conv_id].append((turn, role or "", text or ""))
    return {c: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode())) for c, turns in found.items()}


def cheapest(kinds: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The least (cost, letters) over all edits of turns given as (role initial, fault)."""
    expected = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, before: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(kinds) and before in ("", "a") else []

        def way(cost, letter, *rest):
            after = best(*rest)
            ways.append((cost + after[0], letter + after[1]))

        if inserted < 2:
            way(5, "I", i, expected[before], inserted + 1)
        if i < len(kinds):
            role, fault = kinds[i]
            way(2, "D", i + 1, before, 0)
            if fault not in ("blank", "duplicate"):
                late = 5 if fault else 0
                if role == expected[before] or (role == "s" and before == ""):
                    way(late, "K", i + 1, role, 0)
                way(late + 1, "R", i + 1, expected[before], 0)
        return min(ways, default=(10 ** 9, ""))

    return best(0, "", 0)


def repair(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, hash) of one conversation."""
    seen, faults = set(), []
    for _, role, text in turns:
        core = text.rstrip(WHITE)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest(tuple(zip(initials, faults)))
    out, rest = [], iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)[1:]
        if letter in "IR":
            role = "assistant" if out and out[-1].startswith("u") else "user"
        if letter != "D":
            out.append(f"{role}:{text}")
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, sha("\n".join(out))


def trie(conversations):
    """{(conv_id, depth): the other columns} of the prefix trie of {conv_id: turns}."""
    members = defaultdict(list)
    for c in sorted(conversations):
        said = tuple((role, text) for _, role, text in conversations[c])
        for depth in range(len(said) + 1):
            members[said[:depth]].append((c, len(said) == depth))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(n) for n in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return {(m[0][0], len(node)): (members[node[:-1]][0][0] if node else None, len(m), len(children[node]), *totals(node),
                                   sha(",".join(str(c) for c, ends in m if ends))) for node, m in members.items()}


def chat(turns):
    """(n_turns, hash of all turns, learned characters and their hash) of one conversation."""
    learned = "".join(text for _, role, text in turns if role == "assistant")
    return len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), sha(learned)
