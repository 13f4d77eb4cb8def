"""Remove passages of words that an earlier document already holds.

A window of ``window`` consecutive words is a repeat when the same words also
start in a document with a smaller id.  Comparing all windows at their full
length would shuffle one key per word, so the search goes level by level:
lengths double from a few words up to the window.  At each level a window is
represented by the smallest hash among its shorter windows, which equal
windows share and neighbours mostly have in common.  Only windows whose
representative occurs in another document go on to twice the length, and the
search stops at full length or when no candidates survive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm import exchange, hashing


def level_lengths(window: int, shortest: int) -> list[int]:
    """Window lengths of the levels: halves of ``window`` down to ``shortest``, ascending."""
    lengths = [window]
    while (half := -(-lengths[0] // 2)) >= shortest and half < lengths[0]:
        lengths.insert(0, half)
    return lengths


def _ids(rows: pa.StructArray, name: str) -> np.ndarray:
    return np.asarray(rows.field(name).cast(pa.int64()).fill_null(exchange.NO_ID))


def _rows(table: pa.Table) -> pa.StructArray:
    return table["row"].combine_chunks() if table["row"].num_chunks != 1 else table["row"].chunk(0)


def _windows(part: hashing.Slice, window: int, lengths: list[int]):
    """Words of a slice, the document of each full window, and its key at each length."""
    starts, ends, doc = part.words()
    words = hashing.RangeHash(hashing.word_hash(part.data, starts, ends))
    n = max(0, len(starts) - window + 1)
    inside = doc[:n] == doc[len(doc) - n :] if n else np.zeros(0, bool)
    keys = [hashing.sliding_min(words.windows(length), window - length + 1) for length in lengths]
    return starts, ends, doc, inside, keys


def _sender(text: str, doc_id: str, window: int, lengths: list[int], buckets: int) -> Callable:
    """Send the keys of the last of ``lengths``; after the first level only where the one before has an answer."""

    def send(key, docs, answered):
        if not docs.num_rows:
            return exchange.deal(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), buckets)
        rows = _rows(docs)
        ids, answers = _ids(rows, doc_id), exchange.Answers(answered) if answered is not None else None
        keys, owners = [], []
        for part in hashing.slices(hashing.as_binary(rows.field(text))):
            _, _, doc, alive, found = _windows(part, window, lengths[-2:] if answers else lengths[-1:])
            if answers:
                alive &= answers.has(found[0])
            at = np.flatnonzero(alive)
            own, of = found[-1][at], ids[part.rows][doc[at]]
            new = np.ones(len(at), bool)
            new[1:] = (own[1:] != own[:-1]) | (of[1:] != of[:-1])
            keys.append(own[new])
            owners.append(of[new])
        return exchange.deal(key[0].as_py(), np.concatenate(keys), np.concatenate(owners), buckets,
                             named=lengths[-1] == window)

    return send if len(lengths) > 1 else lambda key, docs: send(key, docs, None)


def _remover(text: str, doc_id: str, window: int, schema: T.StructType) -> Callable:
    def remove(key, docs, answered):
        if not docs.num_rows:
            return pa.table({"row": docs["row"], "kept": pa.array([], pa.string()),
                             "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        rows = _rows(docs)
        ids, answers = _ids(rows, doc_id), exchange.Answers(answered)
        kept, n_words, n_removed = [], [], []
        for part in hashing.slices(hashing.as_binary(rows.field(text))):
            starts, ends, doc, inside, (full,) = _windows(part, window, [window])
            repeated = inside & (answers.first_owner(full) < ids[part.rows][doc[: len(full)]])
            cover = np.zeros(len(starts) + 1, np.int64)
            at = np.flatnonzero(repeated)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + window, -1)
            gone = np.cumsum(cover[:-1]) > 0
            n_words.append(np.bincount(doc, minlength=len(part)))
            n_removed.append(np.bincount(doc[gone], minlength=len(part)))
            kept.append(_joined(part, starts[~gone], ends[~gone], doc[~gone]))
        return pa.table({"row": docs["row"], "kept": pa.concat_arrays(kept),
                         "n_words": np.concatenate(n_words), "n_removed": np.concatenate(n_removed)})

    return remove


def _joined(part: hashing.Slice, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> pa.Array:
    """The given words of each document, joined by one space."""
    last = np.ones(len(doc), bool)
    last[:-1] = doc[1:] != doc[:-1]
    sizes = ends - starts + ~last
    to = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    source = np.arange(total) + np.repeat(starts - to, sizes)
    out = np.append(part.data, np.uint8(32))[np.minimum(source, len(part.data))]
    out[(to + sizes - 1)[~last]] = 32
    offsets = np.concatenate(([0], np.cumsum(np.bincount(doc, sizes, len(part)).astype(np.int64))))
    return hashing.binary_array(out, offsets, pa.string())


def remove_repeated_passages(docs: DataFrame, window: int = 13, shortest: int = 5, text: str = "text",
                             doc_id: str = "doc_id", chunk_bytes: int = 8 << 20) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller id.

    Returns the input columns with the text replaced by the kept words joined
    by one space, plus ``n_words`` and ``n_removed`` (columns of those names in
    the input are replaced).  A null or empty text has no words and becomes
    empty.  Rows with equal ids count as one document and never remove each
    other's words; a null id counts as larger than any other.  Windows are
    judged on the input, never on what is left.
    """
    packed, chunks = exchange.in_chunks(docs, F.col(text), chunk_bytes)
    by_chunk = packed.groupBy("chunk")
    lengths, answered = level_lengths(window, shortest), None
    for level in range(len(lengths)):
        send = _sender(text, doc_id, window, lengths[: level + 1], chunks)
        rows = by_chunk if answered is None else by_chunk.cogroup(answered.groupBy("chunk"))
        sent = rows.applyInArrow(send, exchange.SENT)
        answered = exchange.shared_keys(sent)
    schema = T.StructType([packed.schema["row"], T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    out = by_chunk.cogroup(answered.groupBy("chunk")).applyInArrow(_remover(text, doc_id, window, schema), schema)
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return out.select(*[F.col("kept" if c == text else f"row.`{c}`").alias(c) for c in names], "n_words", "n_removed")
