"""Pieces that the trained text classifiers share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.relational import bounded_broadcast

BLOCK = "block int, total binary"


def blocks(totals: np.ndarray, size: int = 1 << 15) -> pa.RecordBatch:
    """One task's vector of sums, cut into blocks for ``summed``."""
    parts = [totals[i:i + size].astype(np.float64).tobytes() for i in range(0, len(totals), size)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                      ["block", "total"])


def _add(parts):
    total = sum(np.frombuffer(x.as_py()) for x in parts["total"])
    return pa.table({"block": parts["block"][:1], "total": pa.array([total.tobytes()], pa.binary())})


def summed(parts: DataFrame, length: int) -> np.ndarray:
    """Add up the blocks of all tasks on the executors; only the sum, of fixed size, reaches the driver."""
    rows = parts.groupBy("block").applyInArrow(_add, BLOCK).orderBy("block").collect()
    return np.concatenate([np.frombuffer(r.total) for r in rows]) if rows else np.zeros(length)


def few_tasks(stored_rows: DataFrame, most: int = 64) -> DataFrame:
    """Stored rows in a bounded number of tasks, for jobs in which every task returns a whole vector of sums."""
    return stored_rows.coalesce(min(most, stored_rows.sparkSession.sparkContext.defaultParallelism))


def minimum(measure, x: np.ndarray, memory: int = 8, tolerance: float = 1e-3) -> np.ndarray:
    """Where a smooth convex function is least, by L-BFGS; ``measure(x)`` returns its value and gradient.

    Ends when a round lowers the value by less than ``tolerance`` of it.  Raises
    ``ArithmeticError`` if not even a tiny step down the slope lowers the value.
    """
    (value, slope), steps = measure(x), []
    while True:
        way, shares = slope.copy(), []
        for s, y in reversed(steps):
            shares.append(s @ way / (s @ y))
            way -= shares[-1] * y
        way *= steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]) if steps else 1 / max(1e-12, np.linalg.norm(way))
        for (s, y), share in zip(steps, reversed(shares)):
            way += s * (share - y @ way / (s @ y))
        size, (now, after) = 1.0, measure(x - way)
        while not now <= value - 1e-4 * size * (way @ slope) and size > 1e-6:
            size /= 4
            now, after = measure(x - size * way)
        if not now <= value:
            if not steps:
                raise ArithmeticError("the fit does not converge: the function may not be smooth, or its slope is wrong")
            steps = []  # start again straight down the slope
            continue
        s, y = -size * way, after - slope
        if s @ y > 0:
            steps = [*steps, (s, y)][-memory:]
        done = value - now < tolerance * value
        x, value, slope = x + s, now, after
        if done:
            return x


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable fold for each document id; fold 0 is held out from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", most: int = 100_000) -> DataFrame:
    """Documents with their non-null labels, to fit a classifier on.

    Beyond ``most`` labels, a hash of the id picks about so many of them.  The
    labels are therefore small enough to be broadcast, and the texts stay where
    they are instead of being shuffled.
    """
    known = labels.select(doc_id, label).where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    share = most / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(F.col(doc_id), F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.join(bounded_broadcast(known, 2 * most), doc_id)


def with_scores(docs: DataFrame, text: str, score, name: str = "score") -> DataFrame:
    """Add ``score(binary text array) -> float array`` as a column; one of that name is replaced."""
    names = [c for c in docs.columns if c != name]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))

    def add(batches):
        for batch in batches:
            row = batch.column(0)
            found = pa.array(score(row.field(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([row, found], ["row", name])

    schema = T.StructType([rows.schema["row"], T.StructField(name, T.DoubleType())])
    return rows.mapInArrow(add, schema).select("row.*", name)
