"""Toxicity by a chain of linear classifiers over the words of a text.

Categories are predicted in a fixed order. Each has a logistic model over the words
and word beginnings that a text contains (lower case, without punctuation) and over
the probabilities of the categories before it. Beginnings of a few lengths stand for
the stems of words with many endings. In training these probabilities are out of fold: they
come from models that saw neither the document nor a copy of it, so later models learn
how far the earlier ones can be trusted on new texts.

Models are trained on at most ``per_label`` documents with and without the last
category, chosen by hash; they use the words whose frequency differs beyond chance
between the classes of some category. Null and empty texts contain no words and get
the base rate. Repeated rows get equal scores; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .flat_text import LOWER, Run, flat_runs
from .shared_tables import bounded_sample

LETTERS = LOWER.copy()
LETTERS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32
FOLDS = 3
STEMS = (5, 6, 7)
STEPS = 600


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of texts: the codes of words and their beginnings, and where each text's codes begin and end."""
    for run in flat_runs(texts):
        plain = Run(LETTERS[run.data], run.bounds)
        codes = [plain.word_codes(), *(plain.word_codes(first_bytes=n) for n in STEMS)]
        yield np.stack(codes, axis=1).ravel(), plain.word_bounds * len(codes)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [np.unique(codes[a:b]).view(np.int64) for codes, cut in _words(batch.column("text"))
                 for a, b in zip(cut[:-1], cut[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("marks"), pa.array(words, pa.list_(pa.int64()))], ["marks", "words"])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class WordPresence:
    """Which words of a vocabulary each text contains, as pairs (text, word)."""

    def __init__(self, text: np.ndarray, word: np.ndarray, texts: int, words: int):
        self.text, self.word, self.texts, self.words = text, word, texts, words

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.word], self.texts)

    def transposed(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values[self.text], self.words)

    def only(self, keep: np.ndarray) -> WordPresence:
        """The same texts, of which only those marked in ``keep`` contain words."""
        own = keep[self.text]
        return WordPresence(self.text[own], self.word[own], self.texts, self.words)


def _train_one(present: WordPresence, earlier: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic weights (words, earlier categories, bias) by gradient descent with adaptive steps."""
    present, weight = present.only(weight > 0), weight / max(1e-9, weight.sum())
    theta = np.zeros(present.words + earlier.shape[1] + 1)
    square = np.full_like(theta, 1e-12)
    for _ in range(STEPS):
        error = (_logistic(_logits(present, earlier, theta)) - target) * weight
        slope = np.concatenate([present.transposed(error), error @ earlier, [error.sum()]]) + 1e-5 * theta
        square += slope ** 2
        theta -= 0.5 * slope / np.sqrt(square)
    return theta


def _logits(present: WordPresence, earlier: np.ndarray, theta: np.ndarray) -> np.ndarray:
    n = present.words
    return present.times(theta[:n]) + earlier @ theta[n:-1] + theta[-1]


class ToxicityChain:
    """One weight vector per category, in the order of prediction."""

    def __init__(self, vocabulary: np.ndarray, weights: list[np.ndarray]):
        self.vocabulary = vocabulary
        self.weights = weights

    def _present(self, codes: np.ndarray, cut: np.ndarray) -> WordPresence:
        words, texts = len(self.vocabulary), len(cut) - 1
        if not words:
            return WordPresence(np.zeros(0, int), np.zeros(0, int), texts, 0)
        at = np.minimum(np.searchsorted(self.vocabulary, codes), words - 1)
        hit = np.flatnonzero(self.vocabulary[at] == codes)
        pairs = np.unique((np.searchsorted(cut, hit, side="right") - 1) * words + at[hit])
        return WordPresence(pairs // words, pairs % words, texts, words)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per category."""
        out = [np.zeros((0, len(self.weights)))]
        for codes, cut in _words(texts):
            present = self._present(codes, cut)
            chances = np.zeros((present.texts, 0))
            for theta in self.weights:
                chances = np.column_stack([chances, _logistic(_logits(present, chances, theta))])
            out.append(chances)
        return np.concatenate(out)


def train(words: list[np.ndarray], marks: np.ndarray, weight: np.ndarray, most_words: int = 5000) -> ToxicityChain:
    """Train the chain on the distinct word codes of each text and its 0/1 marks, one column per category.

    ``weight`` says how many documents of the corpus each text stands for.
    """
    texts, categories = marks.shape
    codes = np.concatenate(words or [np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(texts), [len(w) for w in words])
    distinct, word = np.unique(codes, return_inverse=True)
    seen = np.bincount(word, minlength=len(distinct))
    signal = np.zeros(len(distinct))
    for k in range(categories):
        rate = marks[:, k].mean() if texts else 0
        with_mark = np.bincount(word, marks[owner, k], len(distinct))
        signal = np.maximum(signal, np.abs(with_mark - rate * seen) / np.sqrt(seen * rate * (1 - rate) + 1))
    chosen = np.sort(np.argsort(-signal, kind="stable")[:most_words])
    chosen = chosen[signal[chosen] > 6]
    chain = ToxicityChain(distinct[chosen], [])
    cut = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(int)
    present = chain._present(codes, cut)
    fold = np.array([crc32(w.tobytes()) % FOLDS for w in words], int)
    earlier = np.zeros((texts, 0))
    for k in range(categories):
        unseen = np.zeros(texts)
        for f in range(FOLDS):
            theta = _train_one(present, earlier, marks[:, k], weight * (fold != f))
            unseen[fold == f] = _logistic(_logits(present, earlier, theta))[fold == f]
        chain.weights.append(_train_one(present, earlier, marks[:, k], weight))
        earlier = np.column_stack([earlier, unseen])
    return chain


def fit(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], key: str = "doc_id",
        per_label: int = 4000) -> ToxicityChain:
    """Train on labelled documents; ``categories`` maps names to 0/1 columns over ``text`` and the label columns.

    The last category must be a column of ``labels`` alone; it balances the sample.
    ``text`` is always that of ``docs``.
    """
    final = list(categories.values())[-1]
    chosen = bounded_sample(labels, key, final, per_label).select(key)
    unique = labels.groupBy(key).agg(*[F.max(c).alias(c) for c in labels.columns if c not in (key, "text")])
    marks = F.array(*[F.coalesce(c.cast("int"), F.lit(0)) for c in categories.values()]).alias("marks")
    sample = (docs.select(key, "text").join(F.broadcast(unique.join(chosen, key)), key).select("text", marks)
              .mapInArrow(_distinct_words, "marks array<int>, words array<long>").toArrow())
    words = [codes.values.to_numpy().view(np.uint64) for part in sample.column("words").chunks for codes in part]
    drawn = np.array(sample.column("marks").to_pylist(), float).reshape(len(words), len(categories))
    order = sorted(range(len(words)), key=lambda i: (len(words[i]), words[i].tobytes(), drawn[i].tobytes()))
    words, drawn = [words[i] for i in order], drawn[order]
    shares = {int(r.label): r["count"] for r in unique.select(final.cast("int").alias("label")).groupBy("label").count().collect()
              if r.label is not None}
    weight = np.array([shares[int(m)] / (drawn[:, -1] == m).sum() for m in (0, 1) if m in shares and (drawn[:, -1] == m).any()] or [1.0])
    kinds = np.unique(drawn[:, -1]) if len(drawn) else np.zeros(0)
    return train(words, drawn, weight[np.searchsorted(kinds, drawn[:, -1])] if len(drawn) else np.zeros(0))


def score(docs: DataFrame, chain: ToxicityChain, categories: list[str]) -> Column:
    """A column with the probability of every category, as fields of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf(", ".join(f"`{c}` double" for c in categories))
    def chances(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in shared.value.probabilities(texts).T.copy()], categories)

    return chances.asNondeterministic()(F.col("text"))
