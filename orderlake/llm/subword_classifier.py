"""A supervised text classifier over averaged embeddings of words and character n-grams.

Every word, every pair of neighbouring words and every run of three to five
characters is hashed into a bucket that holds a learned vector. A pair's hash is
taken from the difference of its words' codes, so that all words repeated at once
share one bucket and the model can learn what repetition means. A document is the average of its buckets' vectors,
and a softmax layer over that average gives the class probabilities. Vectors and
softmax weights are learned together by stochastic gradient descent in numpy.

Training reads a bounded, hash-chosen sample of labelled documents (``per_label``
documents of each class); scoring runs in Spark tasks over whole texts. As the
output layer is linear in the average, scoring needs one number per bucket: the
difference of the two classes' logits.

Nulls and texts without a word or n-gram get the score of an empty average, which
is the bias alone. Repeated rows get equal scores; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .flat_text import Run, flat_runs
from .shared_tables import bounded_sample

BITS = 16
SIZES = range(3, 6)


def _features(run: Run) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield from ((run.character_starts[at], codes) for at, codes in run.characters().ngrams(SIZES, BITS))
    codes = run.word_codes()
    yield run.word_starts, (codes >> np.uint64(64 - BITS)).astype(np.uint32)
    inside = np.ones(len(codes) + 1, bool)
    inside[run.word_bounds] = False
    inside = np.flatnonzero(inside[:-1])
    yield run.word_starts[inside], ((codes[inside] - codes[inside - 1]) >> np.uint64(64 - BITS)).astype(np.uint32)


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each document with their share of its features."""
    for batch in batches:
        buckets, shares = [], []
        for run in flat_runs(batch.column("text")):
            found = list(_features(run))
            cuts = [np.searchsorted(at, run.bounds) for at, _ in found]
            for i in range(len(run.sizes)):
                own = np.concatenate([codes[cut[i]:cut[i + 1]] for (_, codes), cut in zip(found, cuts)] or [[]])
                distinct, counts = np.unique(own.astype(np.int32), return_counts=True)
                buckets.append(distinct)
                shares.append((counts / max(1, len(own))).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").cast(pa.int32()), pa.array(buckets, pa.list_(pa.int32())),
             pa.array(shares, pa.list_(pa.float32()))], ["label", "buckets", "shares"])


class SubwordModel:
    """The difference of the classes' logits per bucket, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights = weights
        self.bias = bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for every text."""
        out = [np.zeros(0)]
        for run in flat_runs(texts):
            total, features = np.zeros(len(run.sizes)), np.zeros(len(run.sizes))
            for at, codes in _features(run):
                cut = np.searchsorted(at, run.bounds)
                sums = np.concatenate(([0], np.cumsum(self.weights[codes], dtype=np.float64)))
                total += sums[cut[1:]] - sums[cut[:-1]]
                features += np.diff(cut)
            out.append(1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(features, 1), -60, 60))))
        return np.concatenate(out)


def train(labels: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray], dims: int = 16,
          epochs: int = 5, rate: float = 2.0, seed: int = 1) -> SubwordModel:
    """Learn bucket vectors and a two-class softmax by stochastic gradient descent.

    Without examples of both classes every text gets the share of class 1 seen.
    """
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(1 << BITS, np.float32), 20.0 * (2 * float(labels.mean()) - 1) if len(labels) else 0.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << BITS, dims)).astype(np.float32)
    output, bias = np.zeros((2, dims), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(labels), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            own, share = buckets[i], shares[i]
            average = share @ vectors[own]
            logits = output @ average + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            now = rate * (1 - step / steps)
            inward = error @ output
            output -= now * np.outer(error, average)
            bias -= now * 0.1 * error
            vectors[own] -= (now * len(own) ** 0.5) * share[:, None] * inward
            step += 1
    return SubwordModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str, usable: Column, key: str = "doc_id",
        per_label: int = 1000) -> SubwordModel:
    """Train on at most ``per_label`` documents of each class (0 and 1) among the ``usable`` labelled rows."""
    chosen = bounded_sample(labels.where(usable & F.col(label).isin(0, 1)), key, F.col(label), per_label)
    examples = (docs.select(key, "text").join(F.broadcast(chosen), key).select("label", "text")
                .mapInArrow(_document_features, "label int, buckets array<int>, shares array<float>").toArrow())
    rows = [examples.column(c).combine_chunks() for c in ("buckets", "shares")]
    own = [[np.asarray(x.values)[a:b] for a, b in zip(x.offsets.to_numpy()[:-1], x.offsets.to_numpy()[1:])]
           if isinstance(x, pa.ListArray) else [] for x in rows]
    order = sorted(range(examples.num_rows), key=lambda i: (len(own[0][i]), own[0][i].tobytes(), own[1][i].tobytes()))
    targets = examples.column("label").to_numpy()
    return train(targets[order], [own[0][i] for i in order], [own[1][i] for i in order])


def score(docs: DataFrame, model: SubwordModel, text: str = "text") -> Column:
    """A column with the probability that each text is of class 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return chance.asNondeterministic()(F.col(text))
