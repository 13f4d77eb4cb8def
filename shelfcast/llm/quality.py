"""Score the quality of documents with a Gaussian-kernel ridge model over text statistics.

Random Fourier features turn the kernel into a linear model of fixed size.  Its
normal equations are sums over rows, so every task adds up its own and Spark
sums the tasks.  An isotonic fit on rows that the ridge has not seen turns the
raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import hashing, learning
from shelfcast.storage import stored

_KINDS = np.zeros(256, np.int64)  # 0: other symbols
_KINDS[[32, 9, 10, 11, 12, 13]] = 1
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 2, 3, 4, 5
_KINDS[[ord(c) for c in ".,;:'\"?-()"]] = 6
N_STATISTICS = 15
_STEPS = 2000


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of size, character and repetition statistics per text; an empty or null text has zeros."""
    out = [np.zeros((0, N_STATISTICS))]
    for part in hashing.slices(hashing.as_binary(texts)):
        docs = len(part)
        size = np.diff(part.offsets)
        owner = np.repeat(np.arange(docs), size)
        kinds = np.bincount(owner * 7 + _KINDS[part.data], minlength=docs * 7).reshape(docs, 7)
        starts, ends, doc = part.words()
        words = np.bincount(doc, minlength=docs)
        length = ends - starts
        hashes = hashing.byte_hash(part.data).of(starts, ends)
        again = np.zeros(len(doc), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        _, first = np.unique(hashes + hashing.mix(doc.astype(np.uint64)), return_index=True)
        last = _KINDS[part.data[ends - 1]] if len(ends) else ends
        per_word = [np.bincount(doc, w, docs) for w in (length, length * length, again, last == 0, last == 6)]
        per_word.append(np.bincount(doc[first], minlength=docs))
        out.append(np.column_stack([
            np.log1p(size), np.log1p(words), *(kinds / np.maximum(size, 1)[:, None]).T,
            *(x / np.maximum(words, 1) for x in per_word)]))
    return np.concatenate(out)


@dataclass
class QualityModel:
    """A fitted model; ``score`` maps statistics to the probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x).round(9), *self.steps)  # equal texts score alike in any batch


def isotonic(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to those of consecutive groups, by merging violators."""
    merged: list[list[float]] = []
    for t, n in zip(total, count):
        merged.append([t, n, 1])
        while len(merged) > 1 and merged[-2][0] * merged[-1][1] >= merged[-1][0] * merged[-2][1]:
            t, n, k = merged.pop()
            merged[-1] = [merged[-1][0] + t, merged[-1][1] + n, merged[-1][2] + k]
    return np.concatenate([np.full(k, t / n) for t, n, k in merged])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
        n_features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn from every labelled row; rows with a null label are left out.

    A quarter of the rows, chosen by a hash of the id, serves the calibration
    alone.  ``width`` is the kernel's width in standard deviations.  Without
    labelled rows every text scores 0.5.
    """
    def measure(batches):
        for batch in batches:
            x = statistics(batch.column(0))
            flat = pa.ListArray.from_arrays(np.arange(0, x.size + 1, N_STATISTICS, dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([flat, batch.column(1), batch.column(2)], ["x", "y", "calibrate"])

    calibrate = F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(4)) == 0
    rows = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("double").alias("y"),
                                                           calibrate.alias("calibrate"))
    rows = learning.few_tasks(stored(rows.mapInArrow(measure, "x array<double>, y double, calibrate boolean")))

    def moments(batches):
        total = np.zeros(2 * N_STATISTICS + 1)
        for batch in batches:
            x = _matrix(batch.column(0))
            total += np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])
        yield learning.blocks(total)

    n, *rest = learning.summed(rows.mapInArrow(moments, learning.BLOCK), 2 * N_STATISTICS + 1)
    mean, square = np.array(rest).reshape(2, -1) / max(n, 1)
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-3,
                         rng.normal(0, 1 / width, (N_STATISTICS, n_features)), rng.uniform(0, 2 * np.pi, n_features),
                         np.zeros(n_features + 1), (np.array([0.0]), np.array([0.5])))
    if not n:
        return model

    def equations(batches):
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            z, y = model.features(_matrix(batch.column(0))), np.asarray(batch.column(1))
            total += z.T @ np.column_stack([z, y])
        yield learning.blocks(total.ravel())

    size = (n_features + 1) * (n_features + 2)
    solved = learning.summed(rows.where("not calibrate").mapInArrow(equations, learning.BLOCK), size)
    solved = solved.reshape(n_features + 1, n_features + 2)
    penalty = ridge * max(n, 1) / n_features * np.eye(n_features + 1)
    model.weights = np.linalg.solve(solved[:, :-1] + penalty, solved[:, -1])

    def histogram(batches):
        total = np.zeros((2, _STEPS))
        for batch in batches:
            step = np.clip((model.raw(_matrix(batch.column(0))) + 0.5) * _STEPS / 2, 0, _STEPS - 1).astype(int)
            total += [np.bincount(step, w, _STEPS) for w in (np.asarray(batch.column(1)), np.ones(len(step)))]
        yield learning.blocks(total.ravel())

    good, seen = learning.summed(rows.where("calibrate").mapInArrow(histogram, learning.BLOCK),
                                 2 * _STEPS).reshape(2, -1)
    at = np.flatnonzero(seen)
    if len(at):
        model.steps = ((at + 0.5) * 2 / _STEPS - 0.5, isotonic(good[at], seen[at]))
    else:
        model.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the calibrated probability of good quality; null texts score like empty ones."""
    return learning.with_scores(docs, text, lambda texts: model.score(statistics(texts)))
