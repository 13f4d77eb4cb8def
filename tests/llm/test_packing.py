import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import tokens
from shelfcast.llm.packing import pack, place, tokenized_pieces


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


ODD_TEXTS = ["", " ", "a", "  two  spaces \n\n lines", "don't", "<|endoftext|> é 中文", "word " * 5000, None]


def test_ids_equal_those_of_the_tokenizers_library(folder, ranks):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    for text in filter(None, ODD_TEXTS):
        assert list(tokens.ids(ranks, text)) == other.encode(text, add_special_tokens=False).ids


def test_pieces_rejoin_to_the_document(spark, ranks):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")]
    pieces = tokenized_pieces(spark.createDataFrame(rows, "doc_id long, text string"), ranks, 100).collect()
    for doc, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4")
        assert list(ids) == [*tokens.ids(ranks, text or ""), 0]
        assert [p.piece for p in own] == list(range(len(own)))
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert all(p.length == 100 for p in own[1:]) and 1 <= own[0].length <= 100


def test_sequences_are_gapless_and_nearly_full(spark):
    rng = random.Random(4)
    sizes = [min(200, int(rng.lognormvariate(4, 1)) + 1) for _ in range(5000)] + [200] * 50
    pieces = spark.createDataFrame([(i % 4000, s, "old") for i, s in enumerate(sizes)],
                                   "doc_id long, length long, offset string")
    rows = pack(pieces, 200, group_rows=2000).collect()
    assert sorted(r.length for r in rows) == sorted(sizes)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 200
    assert len(by_sequence) <= 1.01 * sum(sizes) / 200 + 3


def test_each_step_takes_the_least_sum_of_squares():
    lengths = np.array([7, 7, 6, 5, 4, 4, 3, 3, 2, 2, 1, 1, 1])
    bins, offsets = place(lengths, 10)
    gaps = {}
    squares = lambda g: sum(list(g.values()).count(x) ** 2 for x in range(1, 10))
    for size, chosen in zip(lengths, bins):
        options = [squares({**gaps, b: g - size}) for b, g in gaps.items() if g >= size]
        after = {**gaps, chosen: gaps.get(chosen, 10) - size}
        assert squares(after) == min(options) if options else chosen not in gaps
        gaps = after


def test_empty_table_and_bad_lengths(spark):
    pieces = spark.createDataFrame([(1, 11)], "doc_id long, length long")
    assert pack(pieces.where(F.lit(False)), 10).count() == 0
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack(pieces, 10).collect()
