import random
import re

import numpy as np
import pytest

from shelfcast.llm import jobs, similarity
from shelfcast.llm.components import connected
from shelfcast.llm.near_copies import group_near_copies, similar_pairs
from shelfcast.llm.sketches import SketchJoin, chance, estimates, group_by_sketches, registers


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in set(group)}
    return [(doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("the of and x y z".split()) if rng.random() < 0.5 else str(rng.random())
    return words


def sample_rows(seed):
    """Texts made up for the test: families of edited copies, exact copies, short and blank texts."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "Is", "é"] + ["w%d" % i for i in range(40)]
    rows = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([4, 12, 40, 150, 600]))]
        rows += [" ".join(edited(rng, words, rng.randint(0, 1 + len(words) // 25))) for _ in range(rng.randint(1, 25))]
    rows += rng.choices(rows, k=40) + [None, "", " \n", "One", "one ", "one two", "ONE\ttwo", "a a a a", "a a a a a a"]
    ids = rng.sample(range(1000), len(rows))
    return [*zip(ids, rows), (None, rows[0]), (None, "nothing like it"), (ids[3], rows[3])]


@pytest.mark.parametrize("ngram, percent, seed, block", [(3, 90, 1, 2000), (5, 80, 2, 2000), (3, 90, 3, 4), (1, 60, 4, 2000)])
def test_matches_brute_force(spark, monkeypatch, ngram, percent, seed, block):
    monkeypatch.setattr(similarity, "BLOCK", block)
    monkeypatch.setattr(similarity, "PIVOTS", 2)
    rows = sample_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = group_near_copies(docs, ngram, percent, chunk_bytes=20_000).select("doc_id", "n_shingles", "component_id").collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(rows, ngram, percent), key=key)


@pytest.mark.parametrize("ngram, percent, seed, block", [(4, 80, 1, 2000), (4, 80, 5, 5), (2, 90, 6, 3)])
def test_sketches_match_brute_force(spark, monkeypatch, ngram, percent, seed, block):
    monkeypatch.setattr(similarity, "BLOCK", block)
    monkeypatch.setattr(similarity, "PIVOTS", 2)
    rows = sample_rows(seed) + [(2000, "very long " * 100_000 + "text"), (1999, "very long " * 100_000 + "texts")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, grams string").repartition(4)
    got = group_by_sketches(docs, ngram, percent, chunk_bytes=20_000).select("doc_id", "n_shingles", "component_id").collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(rows, ngram, percent), key=key)
    assert group_by_sketches(docs.limit(0), ngram, percent).count() == 0


def test_estimates_are_close_and_free_of_chance():
    rng = np.random.default_rng(1)
    for shared, own in ((800, 100), (300, 300), (0, 500)):
        found = []
        for _ in range(40):
            grams = rng.integers(0, 1 << 63, shared + 2 * own, dtype=np.uint64) * np.uint64(2)
            sets = [np.sort(np.concatenate([grams[:shared], grams[shared + i * own:shared + (i + 1) * own]])) for i in (0, 1)]
            both = registers(np.concatenate(sets), np.repeat([0, 1], len(sets[0])), 2)
            found.append(estimates(both[0], both[1:], len(sets[0]), np.array([len(sets[1])]))[0][0])
        assert abs(np.mean(found) - shared / (shared + 2 * own)) < 0.02
    assert 0 < chance(np.float64(500), np.float64(500)) < 2**-26


def test_large_family_with_a_hub_is_joined(monkeypatch):
    """Sets that are each similar to one set only, and not to each other."""
    hub = np.sort(np.random.default_rng(2).integers(0, 1 << 63, 1000, dtype=np.uint64) * np.uint64(2))
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.permutation(hub)[:850]) for _ in range(60)]
    assert len(SketchJoin(4, 80).links(sets, None)) == 0
    assert len(SketchJoin(4, 80).links([*sets[:30], hub, *sets[30:]], None)) == 60
    assert len(SketchJoin(4, 80).links([hub], sets)) == 60


def test_job_keeps_the_first_of_each_group(spark, tmp_path):
    rows = sample_rows(8)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.sketched_copy_groups(spark, str(tmp_path)).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r) for r in got), key=key) == sorted(((*r, r[0] == r[2]) for r in brute_force(rows, 4, 80)), key=key)


def test_trie_finds_every_link():
    rng = np.random.default_rng(9)
    core = rng.choice(10_000, 80, replace=False)
    sets = [np.unique(np.concatenate([rng.choice(core, 80 - rng.integers(12), replace=False), rng.integers(0, 10_000, rng.integers(6))]))
            .astype(np.uint64) for _ in range(150)]

    def groups(links):
        of = list(range(150))
        for i, j in links:
            of = [of[j] if g == of[i] else g for g in of]
        return {frozenset(i for i in range(150) if of[i] == g) for g in of}

    pairs = [(i, j) for i in range(150) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
    across = [(i, j) for i, j in pairs if j < 60 <= i]
    assert 1 < len(groups(pairs)) < 150
    assert groups(similar_pairs(sets, None, 85)) == groups(pairs)
    assert groups(similar_pairs(sets[:60], sets[60:], 85)) == groups(across)


def test_long_patterned_words_differ(spark):
    """Two words made up for the test: a pattern of 4096 letters, and the same with its letters swapped."""
    word = "a"
    for _ in range(12):
        word += word.translate(str.maketrans("ab", "ba"))
    rows = [(1, f"one two {word}"), (2, f"one two {word.translate(str.maketrans('ab', 'ba'))}"), (3, f"One TWO {word.upper()}")]
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), ngram=3, percent=90)
    assert sorted(tuple(r) for r in got.select("doc_id", "n_shingles", "component_id").collect()) == [(1, 1, 1), (2, 1, 2), (3, 1, 1)]


def test_small_families_take_few_jobs(spark):
    rows = [(i, " ".join(f"w{i // 2}x{j}" for j in range(40 + i % 2))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.sparkContext.setJobGroup("grouping", "near copies")
    try:
        out = group_near_copies(docs)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("grouping")) <= 45
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.doc_id: r.component_id for r in out.collect()} == {i: i - i % 2 for i in range(40)}


def test_whole_rows_move_once(spark, capsys):
    rows = [(i, " ".join(f"w{i // 2}x{j}" for j in range(40 + i % 2))) for i in range(40)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = capsys.readouterr().out.split("\n\n")
    assert sum("Exchange\n" in step and "row#" in step for step in steps) == 1


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_other_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", 1, "x")], "doc_id long, text string, n_shingles int, id string")
    out = group_near_copies(docs)
    assert out.columns == ["doc_id", "text", "id", "n_shingles", "component_id"]
    assert tuple(out.first()) == (5, "a b c d e f", "x", 2, 5)
    assert group_near_copies(docs.where("false")).count() == 0
