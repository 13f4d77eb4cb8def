from collections import Counter

import pytest

from shelfcast.llm.mixing import mix, shares


def test_shortages_go_to_siblings_first():
    room = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    got = shares(200, room, {("a",): 1, ("b",): 1})
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100})
    room[("a", "y")] = 20  # now the branch as a whole is short
    assert shares(200, room, {}) == pytest.approx({("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 170})
    assert shares(9999, room, {}) == pytest.approx(room)
    assert shares(30, room, {("a",): 0})[("b", "z")] == pytest.approx(30)
    assert shares(5, {}, {}) == {}


def test_mix_reaches_the_shares(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i % 3 else "small", None if i % 7 else "de", "old") for i in range(3000)]
    rows += [(1, "w " * 2, "big", None, "old")] * 5 + [(None, None, None, "", "old"), (9999, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, epoch string").repartition(3)
    out = mix(docs, ["source", "lang"], {("big",): 1, ("small",): 3, ("",): 0}, budget=12_000, max_epochs=3, seed=5)
    assert out.columns == ["doc_id", "text", "source", "lang", "epoch"]
    got = out.collect()
    tokens = Counter()
    for r in got:
        tokens[r.source] += len(r.text.split())
    assert tokens["small"] == pytest.approx(9000, abs=20) and tokens["big"] == pytest.approx(3000, abs=20)
    # A document's copies are consecutive epochs, and no epoch starts before the last one is complete.
    copies = Counter(r.doc_id for r in got if r.source == "small" and r.lang is None)
    assert max(copies.values()) - min(copies.values()) <= 1 and max(copies.values()) <= 3
    assert len({(r.doc_id, r.epoch) for r in got if r.source == "small"}) == sum(r.source == "small" for r in got)
    again = mix(docs.repartition(5), ["source", "lang"], {("big",): 1, ("small",): 3, ("",): 0}, 12_000, 3, 5).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mix(docs.where("false"), ["source"], {}).count() == 0
