import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.filter_audit import audit


def failures(rows):
    """The filters that each (doc_id, text) fails, by their definitions."""
    out = []
    for doc, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any(i is not None and (doc is None or i < doc) for i, t in rows if (t or "") == text)
        found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": earlier}
        out.append({name for name, failed in found.items() if failed})
    return out


def run_every_order(rows):
    """``rows`` are (part, failed filters, good, toxic); filters run one after another in each order."""
    want, removals = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                failing = [r for r in rows if r[0] == part and name in r[1]]
                left = [r for r in left if name not in r[1]]
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(len(r[1]) == 1 for r in failing),
                                                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
    return {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}


def test_job_matches_filters_run_in_every_order(spark, tmp_path):
    """The texts and labels are made up for the test."""
    rng = random.Random(4)
    texts = [None, "", " \n\x0b", "one", "ONE TWO", "#" * 30, "a b " * 150, "É" * 5]
    texts += [" ".join(rng.choice(["w%d", "W%d", "w&%d"] if rng.random() < 0.1 else ["w%d"]) % rng.randrange(rng.choice([50, 5000]))
                       for _ in range(rng.choice([150, 199, 200, 260]))) for _ in range(40)]
    texts += rng.choices(texts, k=60) + ["long " * 300_000]
    rows = [*zip(rng.sample(range(900), len(texts)), texts), (None, "one"), (None, "alone"), (None, "alone")]
    rows.append(rows[20])
    langs = [rng.choice(["en", "de", "", None]) for _ in rows]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _ in rows if i is not None and rng.random() < 0.7}
    spark.createDataFrame([(i, t, lang, "x") for (i, t), lang in zip(rows, langs)],
                          "doc_id long, text string, lang string, content string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *both) for i, both in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    want = run_every_order([(lang or "", failed, *labels.get(i, (None, None)))
                            for (i, _), lang, failed in zip(rows, langs, failures(rows))])
    got = jobs.filter_interactions(spark, str(tmp_path)).collect()
    assert len(got) == len(want) == 3 * 120 * 5
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_no_documents_and_odd_conditions(spark):
    docs = spark.createDataFrame([("x", None), ("x", True)], "state string, n boolean")
    assert audit(docs.limit(0), F.col("state"), {"A": F.col("n")}, {}).count() == 0
    row, = audit(docs, F.col("state"), {"A": F.col("n")}, {}).collect()
    assert (row.kept, row.removed, row.shapley) == (1, 1, 1)
    with pytest.raises(ValueError):
        audit(docs, F.col("state"), {}, {})
