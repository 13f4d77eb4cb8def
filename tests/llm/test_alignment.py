import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.alignment import align


def spans(parts):
    """Start and end of each token in the text's bytes."""
    end, out = 0, []
    for part in parts:
        out.append((end, end := end + len(part)))
    return out


def brute_force(texts):
    """Counts and groups of each text, comparing every token with every other."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The bytes behind the printable characters of a byte-level vocabulary.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in byte_level.id_to_token(i)) for i in a]
        b_names = [pieces.id_to_piece(i) for i in b]
        b_bytes = [bytes.fromhex(n[3:5]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, b_names)]
        if not b"".join(a_bytes) == whole == b"".join(b_bytes):
            found.append(([], [], [], ""))
            continue
        a_at, b_at = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, (s, e) in zip(a, a_at) for j, (t, f) in zip(b, b_at) if s < f and t < e]
        ends = sorted({e for _, e in a_at} & {e for _, e in b_at})
        groups = ["|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if first <= s and e <= last) for ids, at in ((a, a_at), (b, b_at)))
                  for first, last in zip([0, *ends], ends)]
        found.append((a, b, links, ";".join(groups)))
    held_by = Counter(pair for _, _, links, _ in found for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in held_by.items():
        most[i] = max(most[i], n)
    return [(len(a), len(b), groups.count("|"), len(links), sum(held_by[p] == most[p[0]] for p in links), sum(held_by[p] for p in links), groups)
            for a, b, links, groups in found]


def test_matches_comparing_all_tokens(spark):
    """The texts are made up for the test: odd spaces, other scripts, names of control tokens, and texts that cannot be given back."""
    rng = random.Random(2)
    words = ["the", "Übung", "naïve", "日本語", "12345", "don't", "\n", "\t", "  ", "x" * 40, "🙂", "<0x41>", "<|endoftext|>", "</s>", "é", "\x00"]
    texts = [None, "", " ", "   ", "a", "▁", "one ▁ two", "the end", "the end"]
    texts += [rng.choice([" ", ""]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    rows = [*zip(range(len(texts)), texts, texts), (None, "the end", "x"), (3, "the end", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    model = jobs.vocabulary_file(name="piece_bpe_32k.model")
    got = align(docs, jobs.vocabulary_file(), model, chunk_bytes=2000).collect()
    want = [(doc, *found) for (doc, *_), found in zip(rows, brute_force([text for _, text, _ in rows]))]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert align(docs.limit(0), jobs.vocabulary_file(), model).count() == 0


def test_job_returns_digests_and_takes_very_long_texts(spark, tmp_path):
    text = "a long text, " * 100_000
    spark.createDataFrame([(1, text), (2, ""), (3, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    long, empty, short = jobs.aligned_vocabularies(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(empty) == (2, 0, 0, 0, 0, 0, 0, "")
    assert short.groups_sha256 == hashlib.sha256(brute_force(["a b"])[0][-1].encode()).hexdigest()
    assert long.n_a == long.n_best - long.n_b + long.n_groups > 300_000
