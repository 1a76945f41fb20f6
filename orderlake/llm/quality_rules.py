"""Quality rules: counts that a plain text must satisfy, and its divergence from language references.

A document's characters fall into classes (lower case, upper case, digits, white
space, punctuation, symbols, other ASCII, non-ASCII) and its words into the most
common words of the corpus and the rest. For each language both histograms are
summed over all documents that pass the counts, and twice more with a weight that
falls with a document's distance from the last sum of its own language, so that
junk counts little; the final sums are the references. Every language with such documents
has one, however unlike the rest of the corpus it is. A document is rejected when
its Jensen-Shannon distance to the closest reference is above a limit, for either
histogram. A short text has noisy histograms, so each comparison has a minimum
length and does not count below it.

Null and empty texts have counts of zero and fail the counts. Documents without a
language are judged like any other but add nothing to the references; without
any reference the counts alone decide. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .flat_text import as_binary
from .shared_tables import stored

SYMBOLS = b"#*$%&|<>"
CLASSES = 8
_CLASS = np.full(256, 7, np.uint8)
_CLASS[:128] = 6
_CLASS[33:127] = 4
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[list(SYMBOLS)] = 5

FULL_WEIGHT = 1000
NEAR = 0.05
"""Up to this distance from its language's last sum a document has full weight; then it falls with the fourth power."""

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; distances are between 0 and 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    class_distance: float = 0.2
    class_min_bytes: int = 200
    word_distance: float = 0.4
    word_min_words: int = 200
    words_per_language: int = 50


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words covered by windows of three words that occur at least twice."""
    if len(codes) < 4:
        return 0
    _, pairs = np.unique(codes[:-1] * distinct + codes[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * distinct + codes[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(codes), bool)
    for i in range(3):
        covered[i:len(codes) - 2 + i] |= again
    return int(covered.sum())


def measure(text: bytes, common: dict[bytes, int]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The counts of a text, its character classes, and how often each common word occurs."""
    words = text.split()
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    data = np.frombuffer(text, np.uint8)
    classes = np.bincount(_CLASS[data], minlength=CLASSES)
    characters = len(data) - int(((data & 0xC0) == 0x80).sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    found = np.zeros(len(common), np.int64)
    known = number.keys() & common.keys()
    if known:
        times = np.bincount(codes, minlength=len(number))
        found[[common[w] for w in known]] = times[[number[w] for w in known]]
    counts = [len(words), characters - int(classes[3]), int(classes[5]), len(lines) - len(set(lines)),
              repeated_words(codes, len(number))]
    return counts, classes, found


def measures(docs: DataFrame, common: list[str]) -> Column:
    """A column with the counts, ``classes`` and ``common`` histograms of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast({w.encode(): i for i, w in enumerate(common)})
    fields = ", ".join(f"{c} long" for c in COUNTS)

    @F.arrow_udf(f"{fields}, classes array<long>, common array<long>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py(), shared.value) for t in as_binary(texts)]
        counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(COUNTS))
        columns = [pa.array(counts[:, i]) for i in range(len(COUNTS))]
        for k in (1, 2):
            columns.append(pa.array([r[k] for r in rows], pa.list_(pa.int64())))
        return pa.StructArray.from_arrays(columns, [*COUNTS, "classes", "common"])

    return measured(F.col("text"))


def common_words(docs: DataFrame, per_language: int) -> list[str]:
    """Words among the most frequent of some language, found by a frequent-items sketch over all texts."""
    words = docs.where("lang is not null").select(
        "lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {per_language}, 10000)").alias("top"))
    return [r.word for r in top.select(F.explode("top.item").alias("word")).distinct().orderBy("word").collect()]


def distance(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row to the reference, or to its own row of several; an empty histogram is at 1."""
    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(axis=-1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _histograms(lists: pa.Array, total: np.ndarray | None = None) -> np.ndarray:
    """Lists of equal length as rows; with ``total``, a last column holds what the others leave of it."""
    rows = np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)
    return rows if total is None else np.column_stack([rows, total - rows.sum(axis=1)])


def _references(facts: DataFrame, common: int, weight: Column | int = 1) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The summed class and word histograms of every language; each document counts ``weight`` times."""
    sums = [F.sum(F.col("n_words") * weight).alias("words")]
    sums += [F.array(*[F.sum(F.col(c)[i] * weight) for i in range(n)]).alias(c) for c, n in (("classes", CLASSES), ("common", common)) if n]
    rows = [r.asDict() for r in facts.groupBy("_lang").agg(*sums).collect()]
    return {r["_lang"]: (np.array(r["classes"], float), np.append(r.get("common", []), r["words"] - sum(r.get("common", []))))
            for r in rows}


def closeness(far: np.ndarray) -> np.ndarray:
    """Whole weights from ``FULL_WEIGHT`` down to 1 for distances; being whole, they sum alike in any order."""
    return np.maximum(1, np.rint(FULL_WEIGHT * (NEAR / np.maximum(far, NEAR)) ** 4)).astype(np.int64)


def _weights(references: dict[str, tuple[np.ndarray, np.ndarray]]):
    """A function from languages and class histograms to weights by the distance from the language's reference."""
    place = {lang: i for i, lang in enumerate(references)}
    sums = np.array([classes for classes, _ in references.values()]).reshape(-1, CLASSES)

    @F.arrow_udf("long")
    def weights(langs: pa.Array, classes: pa.Array) -> pa.Array:
        own = np.array([place[x] for x in langs.to_pylist()], np.int64)
        return pa.array(closeness(distance(_histograms(classes), sums[own])) if len(own) else own)

    return weights.asNondeterministic()


def _distances(references: dict[str, tuple[np.ndarray, np.ndarray]]):
    """A function from histograms to their distances from the closest reference; 0 without references."""

    @F.arrow_udf("class_distance double, word_distance double")
    def distances(classes: pa.Array, words: pa.Array, total: pa.Array) -> pa.Array:
        near = [np.zeros(len(total)), np.zeros(len(total))]
        if references and len(total):
            own = _histograms(classes), _histograms(words, np.asarray(total, np.float64))
            near = [np.min([distance(h, r) for r in sums], axis=0) for h, sums in zip(own, zip(*references.values()))]
        return pa.StructArray.from_arrays([pa.array(x) for x in near], ["class_distance", "word_distance"])

    return distances.asNondeterministic()


def _judged(docs: DataFrame, rules: Rules, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document as own_0, own_1 and so on, with all that the rules find."""
    common = common_words(docs, rules.words_per_language)
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    own = [F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(keep)]
    facts = stored(docs.select(*own, F.col("lang").alias("_lang"), measures(docs, common).alias("m"))
                   .select(*[f"own_{i}" for i in range(len(keep))], "_lang", "m.*")
                   .withColumn("base_failed", failed), "quality-facts")
    usable = facts.where("not base_failed and _lang is not null")
    references = _references(usable, 0)
    for words in (0, len(common)):
        references = _references(usable.withColumn("weight", _weights(references)("_lang", "classes")), words, F.col("weight"))
    distances = _distances(references)
    size = F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b)
    odd_classes = (size >= rules.class_min_bytes) & (F.col("d.class_distance") > rules.class_distance)
    odd_words = (F.col("n_words") >= rules.word_min_words) & (F.col("d.word_distance") > rules.word_distance)
    judged = facts.withColumn("d", distances("classes", "common", "n_words"))
    return judged.select(*[f"own_{i}" for i in range(len(keep))], *COUNTS, "base_failed",
                         (~F.col("base_failed") & ~odd_classes & ~odd_words).alias("kept"), "d.*")


def judge(docs: DataFrame, rules: Rules = Rules(), key: str = "doc_id") -> DataFrame:
    """The key of every document with its counts, ``base_failed``, ``kept`` and distances."""
    return _judged(docs, rules, [key]).withColumnRenamed("own_0", key)


def keep_regular(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass the rules, with their own columns, whatever their names."""
    kept = _judged(docs, rules, docs.columns).where("kept")
    return kept.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(docs.columns)])
