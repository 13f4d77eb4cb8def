import random

import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.llm.fingerprints import add_fingerprints, contained, containment, fingerprints


def text(seed, n=3000):
    rng = random.Random(seed)
    return "".join(rng.choice("abcdefgh é\n") for _ in range(n))


def test_measures_containment_after_shifts_and_cuts():
    a, b = text(1), text(2)
    one, shifted, half, other, both = fingerprints(pa.array([a, "new " + a, a[:1500], b, a + b]))
    assert contained(one, shifted) > 0.97
    assert 0.45 < contained(one, half) < 0.55 and contained(half, one) > 0.95
    assert contained(one, other) < 0.02 and contained(one, both) > 0.97


def test_does_not_depend_on_neighbours():
    texts = [None, "", "a", text(3, 100), text(4, 3_000_000), text(3, 100), "x" * 100_000]
    together = fingerprints(pa.array(texts))
    assert together == [fingerprints(pa.array([t], pa.string()))[0] for t in texts]
    assert together[0] == together[1] == "" and contained("", "") == 1 and contained("", together[2]) == 0
    assert all(contained(x, x) == 1 for x in together)


def test_weighs_long_repetitive_texts():
    one, edited = fingerprints(pa.array(["x" * 150_000, "x" * 100_000 + text(5, 50_000)]))
    assert 0.66 < contained(one, edited) < 0.67


def test_columns(spark):
    docs = spark.createDataFrame([(1, "some text", "old", None), (2, None, "old", "b")], "id int, text string, f string, g string")
    out = add_fingerprints(docs, {"f": "text", "h": "g"}).withColumn("c", containment(F.col("f"), F.col("h")))
    assert out.columns == ["id", "text", "g", "f", "h", "c"]
    assert [r.c for r in out.orderBy("id").collect()] == [0, 0]
    assert add_fingerprints(docs.where("false"), {"f": "text"}).count() == 0
