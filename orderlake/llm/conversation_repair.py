"""Repair of conversations whose turns were lost, emptied, cut short, repeated or given to the wrong role.

Faults, the first that applies counting for a turn: blank (white space only), duplicate (role
and text of an earlier turn) and truncated (the text does not end in ``.``, ``!`` or ``?``).
``repair_plan`` finds the cheapest edits of each conversation (see ``repair_blocks``) and
``repaired_turns`` applies them.

Null roles and texts are empty, turns without a number come first, equal rows are repeated turns,
and columns other than conv_id, turn, role and text are ignored. No turns give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repair_blocks import SYMBOLS, BlockTables
from .shared_tables import stored
from .turns import ORDER, plain_turns, stream

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = [".", "!", "?"]

ROLES = "sua?"
FAULTS = ["", "blank", "duplicate", "truncated"]
LEGAL_PAIRS = [ROLES.index(a) * 4 + ROLES.index(b) for a, b in ("su", "ua", "au")]

STRETCH_BITS = 12
"""Turns are gathered in stretches of at most 2 ** STRETCH_BITS, each turn as one character, before a conversation's stretches are joined."""


def _placed(turns: DataFrame) -> DataFrame:
    """A slim row per turn with its place among all turns; a long conversation may lie in several partitions."""
    order = ["conv_id", *ORDER]
    core = F.rtrim("text", F.lit(WHITE_SPACE))
    role = F.position(F.left("role", F.lit(1)), F.lit(ROLES[:3])) - 1
    return stored(
        plain_turns(turns).repartitionByRange(*order).sortWithinPartitions(*order).select(
            "conv_id", "turn", F.monotonically_increasing_id().alias("place"),
            F.when((role < 0) | (F.col("role") == ""), 3).otherwise(role).alias("role"),
            F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("content"),
            (core == "").alias("blank"), (~F.right(core, F.lit(1)).isin(SENTENCE_ENDS)).alias("truncated")), "placed_turns")


def _marks(placed: DataFrame) -> DataFrame:
    """conv_id and marks: one character per turn, in order, that tells its role and fault."""
    first = placed.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(F.col("truncated"), 3).otherwise(0)
    mark = F.char(65 + 4 * F.col("role") + fault)
    stretches = (placed.join(first, "place", "left")
                 .groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch"))
                 .agg(F.array_sort(F.collect_list(F.struct("place", mark.alias("mark")))).alias("m")))
    whole = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", F.array_join("m.mark", "").alias("m")))).alias("m"))
    return whole.select("conv_id", F.array_join("m.m", "").alias("marks"))


def _symbols() -> np.ndarray:
    """The number in SYMBOLS of every mark."""
    kinds = [f"{role}!" if fault == "truncated" else "D" if fault else role for role in ROLES for fault in FAULTS]
    return np.array([SYMBOLS.index(kind) for kind in kinds])


PLAN = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _plan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    tables, symbols = BlockTables(), _symbols()
    for batch in batches:
        rows = []
        for marks in batch:
            codes = np.frombuffer(marks.encode(), np.uint8) - 65
            role = codes // 4
            illegal = ~np.isin(4 * role[:-1] + role[1:], LEGAL_PAIRS)
            rows.append((*np.bincount(codes % 4, minlength=4)[1:], illegal.sum(), *tables.repair(symbols[codes])))
        yield pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def repair_plan(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    conv_id; gaps, the turn numbers missing between the least and the greatest; blank, duplicate
    and truncated turns; illegal, the neighbouring turns that are not system and user, user and
    assistant, or assistant and user; cost and audit, the edits' initials (Keep, Rerole,
    Delete, Insert) in order, the least of all cheapest ones.
    """
    placed = _placed(turns)
    span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = placed.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"))
    plans = _marks(placed).select("conv_id", F.pandas_udf(_plan, PLAN)("marks").alias("plan"))
    return gaps.join(plans, "conv_id").select("conv_id", "gaps", "plan.*")


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns from each conversation's edits, which come first, and its turns."""
    for conv_id, is_turn, _, role, text in rows:
        if not is_turn:
            edits, at, turns_left = text, 0, len(text) - text.count("I")
            place, before, digest = 0, "", hashlib.sha256()
            continue
        turns_left -= 1
        end = next(i for i in range(at, len(edits)) if edits[i] != "I") + 1 if turns_left else len(edits)
        for letter in edits[at:end]:
            if letter == "D":
                continue
            new_role = role if letter == "K" else "assistant" if before == "u" else "user"
            new_text = "" if letter == "I" else text
            digest.update(f"{chr(10) if place else ''}{new_role}:{new_text}".encode())
            place, before = place + 1, new_role[:1]
            yield conv_id, place, new_role, new_text, digest.hexdigest()
        at = end


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of its ``plan``.

    conv_id; place, counted from 1; role and text; digest, the SHA-256 (hex) of the
    conversation up to here, written as ``role:text`` joined by newlines. It is one running
    hash, so a conversation passes through one task, a batch of turns at a time.
    """
    none = F.lit(None).cast("string")
    edits = plan.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("bigint").alias("turn"), none.alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(plain_turns(turns).withColumn("is_turn", F.lit(True)))
    return stream(both, "conv_id", ["is_turn", *ORDER], _apply, "conv_id bigint, place int, role string, text string, digest string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation in ``conversations``, and repaired_sha256 over its repaired turns.

    A conversation that has no turns in ``turns`` gets zeros, an empty audit and the hash of nothing.
    """
    plan = stored(repair_plan(turns), "repair_plan")
    digests = repaired_turns(turns, plan).groupBy("conv_id").agg(F.max_by("digest", "place").alias("repaired_sha256"))
    report = conversations.select("conv_id").distinct().join(plan, "conv_id", "left").join(digests, "conv_id", "left")
    return report.fillna(0).fillna("", ["audit"]).fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])
