"""Repair, prefix trie and chat format of conversations against plain-Python versions. All chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain_conversations as plain
from orderlake.llm.chat_format import ChatTokens, escape, format_conversations, read_back, token_mask, unescape
from orderlake.llm.conversation_repair import repair_report, repaired_turns, repair_plan
from orderlake.llm.prefix_trie import prefix_trie
from orderlake.llm.repair_blocks import SYMBOLS, BlockTables
from orderlake.llm.tree_totals import subtree_totals

TURNS = "conv_id bigint, turn bigint, role string, text string"


def made_up_turns(seed: int, conversations: int = 60):
    """Conversations with few distinct turns, so that many repeat, with nulls, ties, blanks and cut texts."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "É, dear.", "<|end|> <\\|text|> ok."]
    roles = ["user", "assistant", "system", "tool", None]
    return [(c, rng.choice([None, *range(5)]), rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choice(texts))
            for c in range(conversations) for _ in range(rng.choice([1, 2, 3, 5, 9]))]


@pytest.fixture(scope="module")
def rows():
    return made_up_turns(3) + [(900, t, "assistant", f"Turn {t}.") for t in range(300)]


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame(rows, TURNS).withColumns({"place": F.lit("odd"), "audit": F.lit(1), "node": F.lit(2)})


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def test_repairs_equal_a_search_over_all_edits(spark, rows, turns):
    asked = turns.select("conv_id").unionByName(spark.createDataFrame([(-5,)], "conv_id bigint"))
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, asked).collect()}
    want = {c: plain.repair(said) for c, said in plain.by_conversation(rows).items() if c != 900}
    assert {c: got[c] for c in want} == want
    assert got[-5] == (0, 0, 0, 0, 0, 0, "", plain.sha(""))
    assert got[900] == (0, 0, 0, 0, 299, 150, "RK" * 150, got[900][-1]) and len(got) == len(want) + 2


def test_block_tables_find_the_least_letters():
    tables, rng = BlockTables(), random.Random(5)
    faults = {"": "", "!": "truncated"}
    for _ in range(500):
        symbols = [rng.randrange(1, len(SYMBOLS)) for _ in range(rng.randrange(11))]
        kinds = tuple(("u", "blank") if SYMBOLS[s] == "D" else (SYMBOLS[s][0], faults[SYMBOLS[s][1:]]) for s in symbols)
        assert tables.repair(np.array(symbols, int)) == plain.cheapest(kinds)


def test_repaired_turns_alternate(turns):
    said = repaired_turns(turns, repair_plan(turns)).orderBy("conv_id", "place").collect()
    for _, group in itertools.groupby(said, key=lambda r: r.conv_id):
        roles = "".join(r.role[0] for r in group)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_trie_equals_a_dictionary_of_prefixes(spark, rows, turns):
    idle = spark.createDataFrame([(-9,), (3,)], "conv_id bigint")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(turns, idle).collect()}
    assert got == plain.trie({**plain.by_conversation(rows), -9: []})


def test_subtree_totals_of_chains_stars_and_random_trees(spark):
    rng = random.Random(1)
    parents = {0: None, 2000: None} | {i: i - 1 for i in range(1, 70)} | {i: 40 for i in range(70, 200)}
    parents |= {i: rng.choice([i - 1, rng.randrange(200, i)]) if i > 200 else 199 for i in range(200, 500)}
    want = {i: [0, 0] for i in parents}
    for i in parents:
        up = i
        while up is not None:
            want[up][0], want[up][1] = want[up][0] + 1, want[up][1] + i
            up = parents[up]
    children = [sum(p == i for p in parents.values()) for i in parents]
    tree = spark.createDataFrame([(i, p, n, 1, i) for (i, p), n in zip(parents.items(), children)], "node int, parent int, children bigint, size bigint, ids bigint")
    assert {r.node: [r.size, r.ids] for r in subtree_totals(tree, ["size", "ids"]).collect()} == want


def test_formatted_conversations_read_back(rows, turns, ranks):
    want = {c: plain.chat(said) for c, said in plain.by_conversation(rows).items()}
    for most in (1 << 20, 50):
        formatted = format_conversations(turns, ranks, part_chars=most)
        got = {r.conv_id: r for r in read_back(formatted, ranks).collect()}
        assert {c: tuple(r)[1:5] for c, r in got.items()} == want
    assert formatted.where("conv_id = 900").count() > 50


def test_parts_have_the_tokens_of_the_whole(turns, ranks):
    def tokens(most):
        parts = format_conversations(turns.where("conv_id >= 50"), ranks, part_chars=most).orderBy("conv_id", "part").collect()
        return {c: [(i, m) for p in ps for i, m in zip(p.token_ids, p.learned)] for c, ps in itertools.groupby(parts, key=lambda p: p.conv_id)}
    assert tokens(40) == tokens(1 << 20)


def test_mask_covers_the_tokens_that_touch_a_span():
    starts, ends = np.array([0, 2, 4, 4, 7]), np.array([2, 4, 7, 7, 9])
    assert token_mask(starts, ends, [(2, 4), (8, 9)]).tolist() == [False, True, False, False, True]
    assert token_mask(starts, ends, [(5, 6)]).tolist() == [False, False, True, True, False]
    assert not token_mask(starts, ends, []).any()


def test_escaped_texts_hold_no_mark_and_come_back():
    for letters in itertools.product("<\\|x", repeat=6):
        text = "".join(letters)
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_a_very_long_word_is_encoded_in_time(ranks):
    tokens = ChatTokens(ranks)
    ids = tokens.encode("x" * 2_000_000)
    assert tokens.offsets(ids)[1][-1] == 2_000_000


def test_no_conversations(spark, ranks):
    none = spark.createDataFrame([], TURNS)
    assert repair_report(none, none).count() == prefix_trie(none).count() == 0
    assert read_back(format_conversations(none, ranks), ranks).count() == 0
