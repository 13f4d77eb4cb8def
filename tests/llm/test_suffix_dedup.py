import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import hashing, suffix_dedup
from shelfcast.llm.suffix_dedup import merge, remove_repeated_strings
from tests.llm.test_substring_dedup import sample_rows


def brute_force(rows, window):
    last = float("inf")
    texts = [((last if doc is None else doc), (t or "").encode()) for doc, t in rows]
    first = {}
    for doc, t in texts:
        for i in range(len(t) - window + 1):
            first[t[i:i + window]] = min(first.get(t[i:i + window], last), doc)
    out = []
    for (doc, t), (original, _) in zip(texts, rows):
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if first[t[i:i + window]] < doc:
                gone[i:i + window] = b"\1" * window
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((original, bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans))
    return out


@pytest.mark.parametrize("window, seed", [(50, 1), (20, 2), (9, 3)])
def test_matches_brute_force(spark, window, seed):
    rows = sample_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = remove_repeated_strings(docs, window, whole_characters=False, chunk_bytes=3000)
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in out.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(got, key=key) == sorted(brute_force(rows, window), key=key)


def test_keeps_whole_characters_and_other_columns(spark):
    rows = [(1, "ab" + "é" * 5, 7), (2, "xb" + "é" * 4 + "è", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    out = remove_repeated_strings(docs, 9)
    assert out.columns == ["doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans"]
    assert {r.doc_id: bytes(r.kept).decode() for r in out.collect()} == {1: "ab" + "é" * 5, 2: "xè"}
    assert remove_repeated_strings(docs.where("false")).count() == 0


def test_loser_tree_merges_with_common_prefixes():
    rng = random.Random(2)
    prefix = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    for count in (1, 2, 5, 8):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(9)) for _ in range(rng.randint(0, 60))) for _ in range(count)]
        shared = [[prefix(a, b) if i else 0 for i, (a, b) in enumerate(zip([b""] + r, r))] for r in runs]
        order, prefixes = merge(runs, shared)
        heads = [iter(r) for r in runs]
        merged = [next(heads[run]) for run in order]
        assert merged == sorted(x for r in runs for x in r)
        assert prefixes[1:] == [prefix(a, b) for a, b in zip(merged, merged[1:])]


def test_merging_a_range_needs_memory_for_its_suffixes_only():
    class Everything:
        def has(self, strings):
            return np.ones(len(strings), bool)

    window, rng = 100, np.random.default_rng(5)
    texts = pa.array([bytes(rng.integers(97, 123, 5000, np.uint8)) for _ in range(100)], pa.large_binary())
    sent = suffix_dedup._runs(0, hashing.slices(texts), np.arange(100), Everything(), window, np.zeros(0, np.uint64))
    suffixes = len(sent["lengths"][0].as_py()) // 4
    tracemalloc.start()
    suffix_dedup._merger(window)(sent)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * window * suffixes
