"""Exact search for the vectors with the largest inner products, by distance to pivots.

Every vector gets one more component that makes all lengths equal; then the
largest inner product is the smallest distance.  Vectors are keyed by their
nearest pivot and their distance to it.  For a query at distance ``d`` from a
pivot, the triangle inequality leaves only the ring of vectors whose own
distance lies within ``d`` plus or minus the best distance so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.storage import stored

_STEP = 1024
_BINS = 1024
_VECTOR = "id long, vector array<double>"
_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", factor: int = 256) -> DataFrame:
    """``id`` and ``vector`` with every component times ``factor`` rounded down.

    Rows without an id, and vectors that are null or empty or hold a null or
    non-finite component, are left out.
    """
    x = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * factor).cast("double"))
    finite = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col(vec_id).cast("long").alias("id"), x.alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if len(column) and np.ptp(np.diff(column.offsets)):
        raise ValueError("all vectors must have the same length")
    return np.asarray(column.flatten()).reshape(len(column), -1)


def choose_pivots(sample: np.ndarray, pivots: int, seed: int = 3, rounds: int = 8) -> np.ndarray:
    """Centres of a few k-means rounds over the sample."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(pivots, len(sample)), replace=False)]
    for _ in range(rounds):
        near = _distances(sample, centres).argmin(1)
        centres = np.stack([sample[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def search_ring(ids, vectors, radii, query_id, query, to_pivot, longest, best, k):
    """The ``k`` best of one shard for one query, as (-score, id) pairs in order.

    ``radii`` are sorted.  The ring around ``to_pivot`` grows in steps to both
    sides until the triangle inequality rules out all that is left.  ``best``
    is a score that at least ``k`` vectors are known to reach, or None.
    """
    found: list[tuple[float, int]] = []
    squares = query @ query + longest
    reach = np.inf if best is None else np.sqrt(max(squares - 2 * best, 0)) + 1e-3
    low = high = int(np.searchsorted(radii, to_pivot))
    while True:
        down = low > 0 and to_pivot - radii[low - 1] <= reach
        up = high < len(radii) and radii[high] - to_pivot <= reach
        if not (down or up):
            return found
        a, b = (max(0, low - _STEP) if down else low), (min(len(radii), high + _STEP) if up else high)
        rows = np.r_[a:low, high:b]
        low, high = a, b
        scores = vectors[rows] @ query
        scores[ids[rows] == query_id] = -np.inf
        if len(rows) > k:
            rows = rows[scores >= np.partition(scores, -k)[-k]]
            scores = vectors[rows] @ query
        found = sorted(found + [(-s, i) for s, i in zip(scores.tolist(), ids[rows].tolist()) if i != query_id])[:k]
        if len(found) == k:
            reach = min(reach, np.sqrt(max(squares + 2 * found[-1][0], 0)) + 1e-3)


def rings(counts: dict[tuple[int, int], int], most: int) -> list[tuple[int, int, int, int]]:
    """Cut each pivot's vectors into rings of neighbouring distance bins with about ``most`` vectors.

    ``counts`` holds the vectors of each (pivot, bin).  A ring is (pivot, first
    bin, last bin, parts); only a single bin that is too large has several parts.
    """
    out: list[tuple[int, int, int, int]] = []
    size = most
    for (pivot, at), n in sorted(counts.items()):
        if size + n > most or out[-1][0] != pivot:
            out.append((pivot, at, at, -(-n // most)))
            size = n
        else:
            out[-1] = (pivot, out[-1][1], at, 1)
            size += n
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 48, sample_rows: int = 5000,
                       shard_rows: int = 20_000) -> DataFrame:
    """For each query, the ``k`` vectors with the largest inner product, exactly.

    Both inputs have ``id`` and ``vector`` (whole numbers, one length for all;
    see ``integer_vectors``).  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and vectors with the
    query's own id are no candidates.  The pivots are fitted on at most
    ``sample_rows`` vectors; every vector is indexed.  Each pivot's vectors are
    cut by distance into rings of about ``shard_rows``.  A query first searches
    the ring it lies in, and then only those that could hold a better vector.
    """
    spark = vectors.sparkSession
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = vectors.orderBy(F.xxhash64("id", "vector")).limit(sample_rows).collect()
    sample = np.array([r.vector for r in rows])
    level = lambda x: np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))])
    centres = choose_pivots(level(sample), pivots)

    def assign(batches):
        for batch in batches:
            away = _distances(level(_matrix(batch.column(1))), centres)
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)),
                                              pa.array(away[np.arange(len(near)), near])], ["id", "vector", "pivot", "radius"])

    width = max(2 * np.sqrt(longest) / _BINS, 1e-9)
    index = stored(vectors.mapInArrow(assign, f"{_VECTOR}, pivot int, radius double").withColumn(
        "bin", F.floor(F.col("radius") / width).cast("int")))
    cut = rings({(r.pivot, r.bin): r["count"] for r in index.groupBy("pivot", "bin").count().collect()}, shard_rows)
    pivot, first_bin, last_bin, parts = np.array(cut, np.int64).T
    inner, outer = first_bin * width, (last_bin + 1) * width
    bins = [(int(p), int(b), i, int(n)) for i, (p, a, z, n) in enumerate(cut) for b in range(a, z + 1)]  # bounded by pivots and bins
    index = index.join(F.broadcast(spark.createDataFrame(bins, "pivot int, bin int, ring int, parts int")), ["pivot", "bin"])
    index = index.select("id", "vector", "radius", "ring", F.pmod(F.xxhash64("id", "vector"), F.col("parts")).alias("part"))
    by_ring = index.groupBy("ring", "part")

    def route(first: bool):
        """Send each query to the ring that it lies in or next to, or to all others that can hold a better vector."""
        def send(batches):
            for whole in batches:
                for batch in (whole.slice(at, 256) for at in range(0, len(whole), 256)):
                    q = _matrix(batch.column(1))
                    away = _distances(np.column_stack([q, np.zeros(len(q))]), centres)[:, pivot]
                    gap = np.maximum(np.maximum(inner - away, away - outer), 0)
                    home = np.lexsort((away, gap))[:, 0] if len(q) else np.zeros(0, int)
                    at_home = np.arange(len(cut)) == home[:, None]
                    best = np.asarray(batch.column(2).fill_null(-np.inf))
                    reach = np.sqrt(np.maximum((q * q).sum(1) + longest - 2 * best, 0)) + 1e-3
                    i, ring = np.nonzero(at_home if first else ~at_home & (gap <= reach[:, None]))
                    copies = parts[ring]
                    part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    i, ring = np.repeat(i, copies), np.repeat(ring, copies)
                    columns = [*(c.take(pa.array(i)) for c in batch.columns), pa.array(ring.astype(np.int32)), pa.array(part), pa.array(away[i, ring])]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "best", "ring", "part", "away"])
        return send

    def search(_, candidates, asked):
        out = [(), (), ()]
        if candidates.num_rows and asked.num_rows:
            order = np.argsort(np.asarray(candidates["radius"]), kind="stable")
            ids, radii = np.asarray(candidates["id"])[order], np.asarray(candidates["radius"])[order]
            x, q = _matrix(candidates["vector"])[order], _matrix(asked["vector"])
            found = [(i, v, -s) for i, query, away, best in zip(asked["id"].to_pylist(), q, asked["away"].to_pylist(),
                                                                asked["best"].to_pylist())
                     for s, v in search_ring(ids, x, radii, i, query, away, longest, best, k)]
            out = list(zip(*found)) or out
        return pa.table([pa.array(map(int, c), pa.int64()) for c in out], ["query_id", "vec_id", "score"])

    def ask(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInArrow(route(first), f"{_VECTOR}, best double, ring int, part long, away double")
        return by_ring.cogroup(sent.groupBy("ring", "part")).applyInArrow(search, _FOUND)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = stored(ask(queries.withColumn("best", F.lit(None).cast("double")), True))
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    known = queries.join(ranked.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("best")), "id", "left")
    found = near.unionByName(ask(known.select("id", "vector", "best"), False))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
