"""Conversations as training examples: one text per conversation, its token ids, and which tokens to learn from.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. The three marks are single tokens. Inside roles and
texts every ``<|`` gets a backslash between its two characters (and one more where there are some already),
so no text can pass for a mark and the original can be read back exactly.

The whole conversation is encoded once. Its tokens and the texts of the learned role are both sorted
by place, so the tokens of a text are found by binary search on the tokens' byte offsets. As marks
are tokens of their own, no token reaches over the edge of a text.

Null roles and texts are empty, turns without a number come first, equal rows are repeated turns,
and columns other than conv_id, turn, role and text are ignored. No turns give no rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from .turns import ORDER, onward, plain_turns, stream

TURN, TEXT, END = MARKS = "<|turn|>", "<|text|>", "<|end|>"
PART_CHARS = 1 << 20

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the public byte-level vocabularies split a text before their merges apply."""


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ChatTokens:
    """A byte-level vocabulary, given as the lines of its rank file, with the three marks as further tokens."""

    def __init__(self, ranks: bytes) -> None:
        pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.marks = {mark: max(pieces.values()) + 1 + i for i, mark in enumerate(MARKS)}
        self.encoding = tiktoken.Encoding("chat", pat_str=WORDS, mergeable_ranks=pieces, special_tokens=self.marks)
        self.sizes = np.zeros(max(self.marks.values()) + 1, np.int64)
        for piece, rank in [*pieces.items(), *self.marks.items()]:
            self.sizes[rank] = len(piece)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each token starts and ends in the text's UTF-8 bytes."""
        ends = np.cumsum(self.sizes[ids])
        return ends - self.sizes[ids], ends


@cache
def chat_tokens(ranks: bytes) -> ChatTokens:
    """One vocabulary per Python worker."""
    return ChatTokens(ranks)


def token_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by their sorted offsets, share a byte with one of the sorted ``spans``."""
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, np.searchsorted(ends, first, side="right"), 1)
    np.add.at(change, np.searchsorted(starts, last, side="left"), -1)
    return np.cumsum(change[:-1]) > 0


FORMATTED = "conv_id bigint, part int, formatted string, token_ids array<int>, learned array<boolean>"


def format_conversations(turns: DataFrame, ranks: bytes, learned_role: str = "assistant", part_chars: int = PART_CHARS) -> DataFrame:
    """Every conversation as text, token ids and a flag per token that is true inside texts of ``learned_role``.

    ``ranks`` is the content of a byte-level vocabulary's rank file. A conversation of more than ``part_chars`` characters
    is cut between turns into rows numbered by ``part``; since marks are tokens, its token ids are the same as
    in one piece. Parts of a conversation lie in order in one partition.
    """
    def write(conv_id: int, part: int, pieces: list[str], spans: list[tuple[int, int]]) -> tuple:
        text, tokens = "".join(pieces), chat_tokens(ranks)
        ids = tokens.encode(text)
        return conv_id, part, text, ids, token_mask(*tokens.offsets(ids), spans)

    def visit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, said in groupby(rows, key=lambda row: row[0]):
            part, pieces, spans, chars, at = 0, [], [], 0, 0
            for _, _, role, text in said:
                if chars > part_chars:
                    yield write(conv_id, part, pieces, spans)
                    part, pieces, spans, chars, at = part + 1, [], [], 0, 0
                before, inner = f"{TURN}{escape(role)}{TEXT}", escape(text)
                pieces += [before, inner, END]
                start = at + len(before.encode())
                at = start + len(inner.encode())
                if role == learned_role and inner:
                    spans.append((start, at))
                at += len(END)
                chars += len(before) + len(inner) + len(END)
            yield write(conv_id, part, pieces, spans)

    return stream(plain_turns(turns), "conv_id", ORDER, visit, FORMATTED)


def read_tokens(tokens: ChatTokens, ids: np.ndarray, learned: np.ndarray) -> tuple[list[tuple[str, str]], list[str]]:
    """The (role, text) of every turn and the texts that ``learned`` marks, decoded from token ids."""
    said = tokens.encoding.decode_bytes(ids.tolist())
    starts, ends = tokens.offsets(ids)

    def between(first: np.ndarray, last: np.ndarray) -> list[str]:
        return [unescape(said[a:b].decode()) for a, b in zip(first.tolist(), last.tolist())]

    turn, text, end = (np.flatnonzero(ids == tokens.marks[mark]) for mark in MARKS)
    first, after = np.flatnonzero(np.diff(np.concatenate(([0], learned.astype(np.int8), [0])))).reshape(-1, 2).T
    return list(zip(between(ends[turn], starts[text]), between(ends[text], starts[end]))), between(starts[first], ends[after - 1])


DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def read_back(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """What the token ids of :func:`format_conversations` say, one row per conversation.

    n_turns; turns_sha256 over role, newline, text, newline of every turn; loss_chars and loss_sha256 of all
    text to learn from, with nothing between; formatted_chars. Hashes are SHA-256 in hex.
    """
    def visit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            n_turns, loss_chars, chars, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for _, _, text, ids, learned in parts:
                said, to_learn = read_tokens(chat_tokens(ranks), ids, learned)
                turns.update("".join(f"{role}\n{text}\n" for role, text in said).encode())
                loss.update("".join(to_learn).encode())
                n_turns += len(said)
                loss_chars += sum(map(len, to_learn))
                chars += len(text)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return onward(formatted, visit, DIGESTS)
