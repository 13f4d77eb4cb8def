import math
import random

import pytest

from shelfcast.llm.nearest import integer_vectors, rings, top_inner_products


def brute_force(rows, queries, k):
    out = []
    for i, q in queries:
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)[:k]
        out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scored)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows, k", [(60, 5), (10_000, 3)])
def test_matches_brute_force(spark, shard_rows, k):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    raw = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(700)]
    raw += [(1000 + i, raw[0][1]) for i in range(200)] + [(2000, [0.0] * 6)]  # one vector many times over
    raw += [(3000, None), (3001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3002, [math.nan] * 6), (3003, [math.inf] * 6), (None, [1.0] * 6)]
    vectors = integer_vectors(spark.createDataFrame(raw, "vec_id long, embedding array<float>")).cache()
    rows = [(r.id, [int(x) for x in r.vector]) for r in vectors.collect()]
    assert len(rows) == 901
    found = top_inner_products(vectors, vectors.where("id % 25 = 0"), k, pivots=8, shard_rows=shard_rows)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, [r for r in rows if r[0] % 25 == 0], k)


def test_few_and_no_vectors(spark):
    vectors = integer_vectors(spark.createDataFrame([(0, [1.0]), (1, [-0.5])], "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, top_inner_products(vectors, vectors).collect())) == [(0, 1, 1, -32768), (1, 1, 0, -32768)]
    assert top_inner_products(vectors.where("false"), vectors).count() == 0
    assert top_inner_products(vectors, vectors.where("false")).count() == 0


def test_rings_are_bounded_unless_one_bin_is_large():
    counts = {(0, 1): 40, (0, 2): 50, (0, 3): 30, (1, 0): 10, (1, 7): 350, (1, 8): 5}
    assert rings(counts, 100) == [(0, 1, 2, 1), (0, 3, 3, 1), (1, 0, 0, 1), (1, 7, 7, 4), (1, 8, 8, 1)]


def test_vectors_of_different_lengths_are_refused(spark):
    vectors = integer_vectors(spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>"))
    with pytest.raises(Exception, match="same length|inhomogeneous"):
        top_inner_products(vectors.coalesce(1), vectors).count()
