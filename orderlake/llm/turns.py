"""Conversations as streams of turns.

Turns are sorted inside partitions and read one Arrow batch at a time, so a conversation
of any length needs no more memory than a few of its turns. Turns of a conversation follow
each other by turn number (nulls first), then role, then text; null roles and texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ["turn", "role", "text"]
MOST_ROWS = 1000
MOST_CHARS = 1 << 22


def plain_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of every row, without null roles and texts. Other columns are left out."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def stream(rows: DataFrame, key: str, order: list[str], visit: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Bring the rows of each key together in order and pass every partition's rows to ``visit``, which yields new rows.

    Rows arrive as an iterator, so nothing is held but what ``visit`` keeps. Lists arrive as numpy arrays.
    """
    sorted_rows = rows.repartition(key).sortWithinPartitions(key, *order)
    return onward(sorted_rows, visit, schema)


def onward(rows: DataFrame, visit: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Pass every partition's rows to ``visit`` in the order they are in, without a shuffle."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in zip(*map(_values, batch.columns)))
        held, chars = [], 0
        for row in visit(given):
            held.append(row)
            chars += sum(len(v) for v in row if isinstance(v, (str, bytes, np.ndarray)))
            if len(held) >= MOST_ROWS or chars >= MOST_CHARS:
                yield _batch(held, names, types)
                held, chars = [], 0
        if held:
            yield _batch(held, names, types)

    types = _arrow_types(rows.sparkSession.createDataFrame([], schema))
    return rows.mapInArrow(run, schema)


def _values(column: pa.Array) -> list:
    """Python values of a column; lists as numpy arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    start = column.offsets.to_numpy() - column.offsets[0].as_py()
    return np.split(column.flatten().to_numpy(zero_copy_only=False), start[1:-1]) if len(column) else []


def _arrow_types(empty: DataFrame) -> list[pa.DataType]:
    return [field.type for field in empty.toArrow().schema]


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
