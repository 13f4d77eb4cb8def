import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import learning, quality, toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "x", "é" * 50_000, "word " * 40_000]


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the test: junk has symbols after each word, rude ones hold the word zorkface."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice("aeilnorst") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(5, 80))]
        good, rude = int(rng.random() < 0.7), int(rng.random() < 0.3)
        if not good:
            words = [w + rng.choice(["$$", "##"]) for w in words]
        if rude:
            words[rng.randrange(len(words))] = "Zorkface"
        rows.append((i, " ".join(words), good, rude))
    rows += [(1000, None, 1, 0), (1001, "", None, None), (1002, "a b", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(4).cache()


@pytest.mark.parametrize("operator, label", [(quality, "quality"), (toxicity, "toxic")])
def test_held_out_accuracy_and_odd_texts(spark, labelled, operator, label):
    model = operator.fit(labelled.where("doc_id % 3 > 0"), label=label)
    held_out = operator.score(labelled.where(f"doc_id % 3 = 0 and text <> '' and {label} is not null"), model)
    right = held_out.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(t, "old", i) for i, t in enumerate(ODD_TEXTS)], "text string, score string, i int")
    rows = operator.score(odd, model).orderBy("i").collect()
    assert [r.text for r in rows] == ODD_TEXTS and all(0 <= r.score <= 1 for r in rows)
    assert rows[0].score == rows[1].score
    assert operator.score(odd.where("false"), model).count() == 0


def test_finds_many_rare_toxic_words(spark):
    """Texts and insults are made up for the test: one insult is common, a hundred are in eight texts each."""
    rng = random.Random(6)
    word = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    plain, rare = [word("aeilnorst", rng.randint(2, 9)) for _ in range(2000)], [word("bcdfguvwxyz", 8) for _ in range(100)]
    rude = ["zorkface"] * 800 + rare * 9 + [None] * 4000
    rows = []
    for i, insult in enumerate(rude):
        words = rng.choices(plain, k=30)
        if insult:
            words[rng.randrange(30)] = insult
        rows.append((" ".join(words), int(insult is not None), 1600 <= i < 1700))
    texts = spark.createDataFrame(rows, "text string, toxic int, held_out boolean")
    model = toxicity.fit(texts.where("not held_out"))
    scored = toxicity.score(texts, model).groupBy("held_out", "toxic").agg(F.avg((F.col("score") >= 0.5).cast("int"))).collect()
    found = {(r[0], r[1]): r[2] for r in scored}
    assert found[True, 1] > 0.95 and found[False, 0] < 0.01


def test_without_labels(labelled):
    none = labelled.where("false")
    assert set(quality.score(labelled, quality.fit(none)).select("score").distinct().toPandas().score) == {0.5}
    assert toxicity.score(labelled, toxicity.fit(none)).agg(F.max("score")).first()[0] < 0.01
    only_rude = toxicity.fit(labelled.where("toxic = 1"))
    assert toxicity.score(labelled, only_rude).agg(F.min("score")).first()[0] > 0.99


def test_labels_are_sampled_only_beyond_the_bound(labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality")
    assert learning.labelled(docs, labels, "quality").count() == 601
    some = learning.labelled(docs, labels, "quality", most=200)
    assert 140 < some.count() < 260
    assert "BroadcastHashJoin" in some._jdf.queryExecution().executedPlan().toString()


def test_isotonic_means():
    rng = np.random.default_rng(0)
    count = rng.integers(1, 9, 40)
    total = count * rng.random(40)
    fitted = quality.isotonic(total, count)
    assert (np.diff(fitted) >= -1e-12).all() and np.isclose((fitted * count).sum(), total.sum())
    for level in np.unique(fitted):  # each step is the mean of its groups
        at = fitted == level
        assert np.isclose(level, total[at].sum() / count[at].sum())


def test_statistics_do_not_depend_on_neighbours():
    texts = [t or "" for t in ODD_TEXTS] + ["A b. C$ d d\nE"]
    together = quality.statistics(pa.array(texts))
    alone = np.concatenate([quality.statistics(pa.array([t])) for t in texts])
    assert np.allclose(together, alone)


def test_sums_do_not_follow_the_number_of_input_parts(spark):
    rows = spark.range(0, 1000, 1, 300)
    assert learning.few_tasks(rows, 3).rdd.getNumPartitions() == 3


def test_fit_ends_by_its_tolerance_or_fails():
    scale = np.geomspace(1, 1e5, 40)
    found = learning.minimum(lambda x: (1 + (scale * (x - 1) ** 2).sum(), 2 * scale * (x - 1)), np.zeros(40), tolerance=1e-12)
    assert np.allclose(found, 1, atol=1e-3)
    with pytest.raises(ArithmeticError):
        learning.minimum(lambda x: (float((x * x).sum()), -2 * x), np.ones(3))
