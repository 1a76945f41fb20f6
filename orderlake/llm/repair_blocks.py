"""The cheapest repair of a conversation's role order, found several turns at a time through block tables.

A repaired conversation is empty, or an optional system turn followed by user and assistant
turns in pairs. Edits and their costs: Keep 0, Rerole to user or assistant 1, Delete 2,
Insert a user or assistant turn 5; a truncated turn that is not deleted adds 5.

For every place between two turns, the costs of repairing all that follows form a vector
with one entry per role that may have come before. Less its smallest entry, such a vector
is one of a few dozen, so what BLOCK turns do to it is tabled once for every block and vector.
A conversation is then read block by block from its end, one lookup each. The edits are traced
from its start; a block is expanded only then, into the vectors between its turns, and among
edits of equal cost the first letter decides. This gives the least edit string of all cheapest ones.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np

BLOCK = 4

START, SYSTEM, USER, ASSISTANT = range(4)
"""The role before a place: none yet, system, user or assistant."""

NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, **{(before, "u"): USER for before in (START, SYSTEM, ASSISTANT)}, (USER, "a"): ASSISTANT}

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

SYMBOLS = [None, "D", *[role + cut for role in "sua?" for cut in ("", "!")]]
"""What matters of a turn: None is padding, D must be deleted, else its role's initial, and ``!`` if truncated."""

END = (0, 2 * INSERT, INSERT, 0)


def _edits(symbol: str | None, after: tuple[int, ...], before: int) -> list[tuple[int, str, int]]:
    """(cost of all that follows, letter, role before the next turn) of every edit of one turn except insertion."""
    if symbol is None:
        return [(after[before], "", before)]
    found = [(DELETE + after[before], "D", before)]
    if symbol != "D":
        extra = TRUNCATED * symbol.endswith("!")
        if kept := KEPT.get((before, symbol[0])):
            found.append((extra + after[kept], "K", kept))
        role = NEXT_ROLE[before]
        found.append((extra + RETYPE + after[role], "R", role))
    return found


def _costs(symbol: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a turn, from the one after it; turns may be inserted before the turn."""
    costs = [min(_edits(symbol, after, before))[0] for before in range(4)]
    for _ in range(3):
        costs = [min(costs[before], INSERT + costs[NEXT_ROLE[before]]) for before in range(4)]
    return tuple(costs)


class BlockTables:
    """Cost vectors, and for each vector and block of BLOCK symbols the vector and cost before the block."""

    def __init__(self) -> None:
        self.vectors = [END]
        numbers, steps = {END: 0}, []
        for vector in self.vectors:
            row = []
            for symbol in SYMBOLS:
                costs = _costs(symbol, vector)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in numbers:
                    numbers[normal] = len(self.vectors)
                    self.vectors.append(normal)
                row.append((numbers[normal], least))
            steps.append(row)
        self.step = np.array(steps)

    @cached_property
    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Vector numbers and added costs, by vector after the block and block number (first symbol in the highest digit)."""
        vector, cost = np.arange(len(self.vectors))[:, None], np.zeros((len(self.vectors), 1), int)
        for _ in range(BLOCK):
            step = self.step[vector]
            vector = step[..., 0].swapaxes(1, 2).reshape(len(self.vectors), -1)
            cost = (cost[..., None] + step[..., 1]).swapaxes(1, 2).reshape(len(self.vectors), -1)
        return vector, cost

    @lru_cache(maxsize=1 << 16)
    def expand(self, after: int, block: int, before: int) -> tuple[str, int]:
        """The least letters of the cheapest edits of one block, and the role that they end with."""
        symbols = [block // len(SYMBOLS) ** place % len(SYMBOLS) for place in range(BLOCK)]
        vectors = [after]
        for symbol in symbols[:-1]:
            vectors.append(self.step[vectors[-1], symbol, 0])
        letters = ""
        for symbol, vector in zip(reversed(symbols), reversed(vectors)):
            if SYMBOLS[symbol] is None:
                continue
            behind = self.vectors[vector]
            costs = _costs(SYMBOLS[symbol], behind)
            letter = "I"
            while letter == "I":
                inserted = (INSERT + costs[NEXT_ROLE[before]], "I", NEXT_ROLE[before])
                choices = [*_edits(SYMBOLS[symbol], behind, before), inserted]
                _, letter, before = min((c for c in choices if c[0] == costs[before]), key=lambda c: c[1])
                letters += letter
        return letters, before

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """Cost and edit letters of the cheapest repair of a conversation, given as numbers of SYMBOLS."""
        padded = np.zeros(-(-len(symbols) // BLOCK) * BLOCK, int)
        padded[:len(symbols)] = symbols
        numbers = (padded.reshape(-1, BLOCK) @ (len(SYMBOLS) ** np.arange(BLOCK)[::-1])).tolist()
        vector_before, cost_before = self.blocks
        after, vector, cost = [], 0, 0
        for number in reversed(numbers):
            after.append(vector)
            cost += int(cost_before[vector, number])
            vector = int(vector_before[vector, number])
        cost += self.vectors[vector][START]
        letters, before = [], START
        for number, vector in zip(numbers, reversed(after)):
            part, before = self.expand(vector, number, before)
            letters.append(part)
        return cost, "".join(letters) + "I" * (END[before] // INSERT)
