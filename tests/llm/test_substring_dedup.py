import random
import re

from pyspark.sql import functions as F

from shelfcast.llm.substring_dedup import level_lengths, remove_repeated_passages


def brute_force(rows, window):
    """Kept text, words and removed words per document, straight from the definition."""
    words = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for _, t in rows]
    first = {}
    for (doc, _), w in zip(rows, words):
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc is None else doc)
    out = []
    for (doc, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < (float("inf") if doc is None else doc):
                gone.update(range(i, i + window))
        out.append((doc, b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


def sample_rows(seed):
    """Texts made up for the test: random words, shared passages, copies, and odd cases."""
    rng = random.Random(seed)
    words = ["a", "b", "cc", "é", "the", " x", "zz."]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t "]) for _ in range(n))
    shared = [text(20) for _ in range(5)]
    rows = [(i, text(rng.randint(0, 60)) + rng.choice(shared) + text(rng.randint(0, 9))) for i in range(60)]
    rows += [(100 + i, rows[i % 7][1]) for i in range(30)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "same " * 300), (204, "same " * 40), (205, "one")]
    rows += [(None, rows[0][1]), (None, text(30)), (3, rows[3][1]), (3, rows[5][1])]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(spark):
    for window, seed in ((13, 1), (5, 2), (2, 3)):
        rows = sample_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        out = remove_repeated_passages(docs, window=window, chunk_bytes=2000)
        got = [(r.doc_id, r.text, r.n_words, r.n_removed) for r in out.collect()]
        key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
        assert sorted(got, key=key) == sorted(brute_force(rows, window), key=key)


def test_keeps_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, "x"), (2, "a b c", 6, "y")],
                                 "doc_id long, text string, n_words int, chunk string")
    out = remove_repeated_passages(docs, window=3)
    assert out.columns == ["doc_id", "text", "chunk", "n_words", "n_removed"]
    assert sorted(map(tuple, out.collect())) == [(1, "a b c", "x", 3, 0), (2, "", "y", 3, 3)]
    assert remove_repeated_passages(docs.where(F.lit(False)), window=3).count() == 0


def test_levels_double_up_to_the_window():
    assert level_lengths(13, 5) == [7, 13]
    assert level_lengths(52, 5) == [7, 13, 26, 52]
    assert level_lengths(3, 5) == [3]
