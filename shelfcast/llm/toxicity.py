"""Score the toxicity of documents with a linear model over character n-grams.

Every labelled text is counted: how many toxic and how many other texts hold
each hashed n-gram.  A logistic model then weighs all n-grams that are not
too rare to judge, each scaled by its naive Bayes log-count ratio.  So an insult
that few texts hold counts too, however many commoner ones there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import hashing, learning
from shelfcast.storage import stored

BUCKET_BITS = 19


def _present(part: hashing.Slice, sizes: tuple[int, ...], wanted: np.ndarray | None = None):
    """Bucket and document of the n-grams of lower-cased bytes, each pair once; of ``wanted`` buckets only."""
    hashes = hashing.byte_hash(part.data, lower=True)
    owner = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    pairs = []
    for size in sizes:
        bucket = (hashes.windows(size) + np.uint64(size)) >> np.uint64(64 - BUCKET_BITS)
        doc = owner[: len(bucket)]
        keep = doc == owner[size - 1 : size - 1 + len(bucket)]
        if wanted is not None:
            keep &= wanted[bucket]
        pairs.append(doc[keep] << BUCKET_BITS | bucket[keep].astype(np.int64))
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs & (1 << BUCKET_BITS) - 1, pairs >> BUCKET_BITS


@dataclass
class ToxicityModel:
    """Weights of the n-gram buckets; ``score`` maps texts to the probability of label 1."""

    sizes: tuple[int, ...]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for part in hashing.slices(hashing.as_binary(texts)):
            bucket, doc = _present(part, self.sizes, self.weights != 0)
            total = self.bias + np.bincount(doc, self.weights[bucket], len(part))
            out.append(1 / (1 + np.exp(-np.clip(total, -50, 50))))
        return np.concatenate(out)


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", sizes: tuple[int, ...] = (4, 5),
        least_texts: int = 4, penalty: float = 1e-4) -> ToxicityModel:
    """Learn from every labelled row; rows with a null label are left out.

    Every bucket that at least ``least_texts`` texts hold enters the logistic
    model.  When one class is missing, every text scores that class's label (0
    without any labelled row).
    """
    rows = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("double").alias("y"))
    buckets = 1 << BUCKET_BITS

    def count(batches):
        total = np.zeros((2, buckets + 1))
        for batch in batches:
            toxic = np.asarray(batch.column(1)) > 0
            total[:, -1] += np.sum(~toxic), np.sum(toxic)
            for part in hashing.slices(hashing.as_binary(batch.column(0))):
                bucket, doc = _present(part, sizes)
                of = toxic[part.rows][doc]
                total[0, :-1] += np.bincount(bucket[~of], minlength=buckets)
                total[1, :-1] += np.bincount(bucket[of], minlength=buckets)
        seen = np.flatnonzero(total.any(0))  # a task sends only what its labelled texts hold
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (seen, *total[:, seen].astype(np.int64))], ["bucket", "clean", "toxic"])

    found = rows.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, buckets + 1))
    counts[:, np.asarray(found["bucket"])] = np.asarray(found["clean"]), np.asarray(found["toxic"])
    (clean, toxic), n = counts[:, :-1] + 1, counts[:, -1]
    if not n.all():
        return ToxicityModel(sizes, np.zeros(buckets), 50.0 if n[1] else -50.0)
    ratio = np.log(toxic / n[1]) - np.log(clean / n[0])
    chosen = np.flatnonzero(counts[:, :-1].sum(0) >= least_texts)
    column = np.full(buckets, -1)
    column[chosen] = np.arange(len(chosen))
    ratio = ratio[chosen]

    def measure(batches):
        for batch in batches:
            for part in hashing.slices(hashing.as_binary(batch.column(0))):
                bucket, doc = _present(part, sizes, column >= 0)
                steps = np.diff(doc << BUCKET_BITS | column[bucket], prepend=0).astype(np.uint32)
                toxic = np.asarray(batch.column(1)[part.rows]) > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic.tobytes()], pa.binary()), pa.array([len(steps)], pa.int64()),
                     pa.array([pa.compress(steps.tobytes(), "zstd", asbytes=True)], pa.binary())], ["toxic", "n", "steps"])

    points = learning.few_tasks(stored(rows.mapInArrow(measure, "toxic binary, n long, steps binary")))

    def loss(x):
        weights, bias = x[:-1] * ratio, x[-1]

        def add(batches):
            total = np.zeros(len(x) + 1)
            for batch in batches:
                for toxic, size, steps in zip(*(c.to_pylist() for c in batch.columns)):
                    toxic = np.frombuffer(toxic, bool)
                    pairs = np.cumsum(np.frombuffer(pa.decompress(steps, 4 * size, "zstd"), np.uint32), dtype=np.int64)
                    at, doc = pairs & buckets - 1, pairs >> BUCKET_BITS
                    odds = bias + np.bincount(doc, weights[at], len(toxic))
                    wrong = 1 / (1 + np.exp(-np.clip(odds, -50, 50))) - toxic
                    total[:-2] += np.bincount(at, wrong[doc], len(weights))
                    total[-2:] += wrong.sum(), np.logaddexp(0, np.where(toxic, -odds, odds)).sum()
            yield learning.blocks(total)

        total = learning.summed(points.mapInArrow(add, learning.BLOCK), len(x) + 1) / n.sum()
        slope = np.append(total[:-2] * ratio + penalty * x[:-1], total[-2])
        return total[-1] + penalty / 2 * (x[:-1] @ x[:-1]), slope

    fitted = learning.minimum(loss, np.append(np.zeros(len(chosen)), np.log(n[1] / n[0])))
    weights = np.zeros(buckets)
    weights[chosen] = fitted[:-1] * ratio
    return ToxicityModel(sizes, weights, fitted[-1])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the text is toxic; null texts score like empty ones."""
    return learning.with_scores(docs, text, model.score)
