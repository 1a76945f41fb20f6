"""Language identification of texts that may mix languages.

Each language is a smoothed distribution over hashed byte n-grams. A document is
seen as a mixture: every word comes from one language, and the document has one
share per language. Expectation-maximisation finds the shares from the words'
n-gram likelihoods. It runs for the most likely language alone, then with the
next one added, and so on; a language is added only while the likelihood gains
more than a penalty that grows with the logarithm of the number of words.

The distributions are counted over at most ``per_language`` hash-chosen documents
of each language. A text that is null or has no letter is ``und`` with score 0,
and so is every text when no labelled document exists. Repeated rows get equal
results; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .flat_text import LOWER, Run, flat_runs
from .shared_tables import bounded_sample

BITS = 15
SIZES = range(3, 5)
UNKNOWN = "und"
ROUNDS = 6
FLOOR = 1e-9
"""Least likelihood of a word in a language, relative to its best language: leaves room for foreign words."""


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram buckets of each language that occur in a task, with their counts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch.column("label").unique().to_pylist():
            own = batch.filter(pc.equal(batch.column("label"), language))
            total = counts.setdefault(language, np.zeros(1 << BITS, np.int64))
            for run in flat_runs(own.column("text")):
                for _, buckets in run.ngrams(SIZES, BITS, LOWER):
                    total += np.bincount(buckets, minlength=1 << BITS)
    for language, total in counts.items():
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(bucket), pa.string()), pa.array(bucket.astype(np.int32)), pa.array(total[bucket])],
            ["label", "bucket", "count"])


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets, one row per language."""

    languages: list[str]
    logs: np.ndarray
    penalty: float = 2.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's main language, and that language's share of the words."""
        best, share = [np.zeros(0, int)], [np.zeros(0)]
        for run in flat_runs(texts):
            shares = self.mixtures(run)
            best.append(shares.argmax(axis=1))
            share.append(shares.max(axis=1))
        return np.concatenate(best), np.concatenate(share)

    def mixtures(self, run: Run) -> np.ndarray:
        """Shares of the selected languages in each document; documents without a word have none."""
        shares = np.zeros((len(run.sizes), len(self.languages)))
        words = np.diff(run.word_bounds)
        full = np.flatnonzero(words)
        if len(full):
            shares[full] = self._select(self._word_likelihoods(run), words[full])
        return shares

    def _word_likelihoods(self, run: Run) -> np.ndarray:
        """Likelihood of every word (column) in every language (row), relative to the word's best language."""
        total = np.zeros((len(self.languages), len(run.word_starts)))
        for at, buckets in run.ngrams(SIZES, BITS, LOWER):
            cuts = np.append(np.searchsorted(at, run.word_starts - 1), len(at))
            for row, logs in zip(total, self.logs):
                sums = np.concatenate(([0], np.cumsum(logs[buckets])))
                row += sums[cuts[1:]] - sums[cuts[:-1]]
        total -= total.max(axis=0)
        return np.maximum(np.exp(total, out=total), FLOOR, out=total)

    def _select(self, likelihood: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Add languages one by one to the documents that gain enough from another."""
        starts = np.cumsum(words) - words
        single = np.add.reduceat(np.log(likelihood), starts, axis=1)
        chosen = (np.arange(len(self.languages))[:, None] == single.argmax(axis=0)).astype(float)
        value, live = single.max(axis=0), np.arange(len(words))
        for _ in range(1, len(self.languages)):
            # the language that best explains what the present mixture explains badly comes next
            present = chosen[:, live]
            explained = (likelihood * np.repeat(present, words, axis=1)).sum(axis=0)
            gain = np.add.reduceat(np.minimum(likelihood / explained, 1 / FLOOR), np.cumsum(words) - words, axis=1)
            gain[present > 0] = -np.inf
            present[gain.argmax(axis=0), np.arange(len(live))] = 1
            shares, fit = self._maximise(likelihood, words, present > 0)
            better = fit - value[live] > self.penalty * np.log(words + 1)
            if not better.any():
                break
            likelihood, words, live = likelihood[:, np.repeat(better, words)], words[better], live[better]
            chosen[:, live], value[live] = shares[:, better], fit[better]
        return chosen.T

    @staticmethod
    def _maximise(likelihood: np.ndarray, words: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the allowed languages that make each document likeliest, and its log-likelihood."""
        starts = np.cumsum(words) - words
        shares = allowed / allowed.sum(axis=0)
        for _ in range(ROUNDS):
            part = np.repeat(shares, words, axis=1)
            part *= likelihood
            part /= part.sum(axis=0)
            shares = np.add.reduceat(part, starts, axis=1) / words
        part = (np.repeat(shares, words, axis=1) * likelihood).sum(axis=0)
        return shares, np.add.reduceat(np.log(part), starts)


def fit(docs: DataFrame, usable: Column, per_language: int = 1000, key: str = "doc_id") -> LanguageModel:
    """Count n-grams over at most ``per_language`` usable documents of every ``lang`` value."""
    known = usable & F.col("text").isNotNull()
    chosen = bounded_sample(docs.where(known), key, F.col("lang"), per_language)
    parts = (docs.where(known).select(key, "text", F.col("lang").alias("label")).join(F.broadcast(chosen), [key, "label"])
             .select("label", "text").mapInArrow(_count_batches, "label string, bucket int, count long"))
    sums = parts.groupBy("label", "bucket").agg(F.sum("count").alias("count")).toArrow()
    names, buckets, counts = (sums.column(c).to_numpy() for c in ("label", "bucket", "count"))
    totals = {x: np.bincount(buckets[names == x], counts[names == x], 1 << BITS) for x in set(names)}
    languages = sorted(totals)
    smooth = [np.log((totals[x] + 0.5) / (totals[x].sum() + 0.5 * (1 << BITS))) for x in languages]
    return LanguageModel(languages, np.stack(smooth) if smooth else np.zeros((0, 1 << BITS)))


def detect(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column (language, share): the text's main language and its share of the words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    none = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("share"))
    if not model.languages:
        return none

    @F.arrow_udf("language string, share double")
    def main_language(texts: pa.Array) -> pa.Array:
        best, share = shared.value.predict(texts)
        names = pa.array(shared.value.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(share)], ["language", "share"])

    return F.when(F.col(text).rlike(r"\p{L}"), main_language(F.col(text))).otherwise(none)
