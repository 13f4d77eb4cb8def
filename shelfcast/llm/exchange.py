"""Find keys that several documents share, with one bounded message per pair of tasks.

Documents are dealt into chunks of similar size.  A chunk sends each of its
distinct keys to the bucket that owns the key's range, together with the
smallest and largest document holding it; the bucket answers with the keys
that more than one document holds and the smallest such document.  A key that
a third of all documents hold is thus one entry per chunk, so no bucket is hot.
Keys are often the smallest of several hashes, so most are small numbers; they
are mixed before they are dealt, which gives every bucket its share.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import hashing

NO_ID = np.iinfo(np.int64).max

SENT = "bucket long, chunk long, keys binary, owners binary"
ANSWERED = "chunk long, keys binary, owners binary"
COUNTED = f"{ANSWERED}, counts binary"


def in_chunks(docs: DataFrame, text: Column, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Pack each row into the column ``row`` and give it a ``chunk`` by its content.

    Returns the rows and the number of chunks, which follows the total size of
    the texts.  Whole rows travel in one struct, so no input name can clash.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, -(-total // chunk_bytes))
    spread = F.xxhash64(text, *[F.col(f"`{c}`") for c, kind in docs.dtypes if kind in ("bigint", "int")])
    return docs.select(F.pmod(spread, F.lit(chunks)).alias("chunk"), F.struct("*").alias("row")), chunks


def deal(chunk: int, keys: np.ndarray, owners: np.ndarray, buckets: int, named: bool = True) -> pa.Table:
    """Messages with the chunk's distinct keys, each with its first and last owner.

    Where it only matters that a key is shared, not ``named`` owners save their
    bytes: the chunk stands for one owner and its complement for another.
    """
    keys = hashing.mix(keys)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    last = np.append(first[1:], True)[: len(keys)]
    least = np.repeat(owners[first], np.diff(np.append(np.flatnonzero(first), len(keys))))
    ends = first | (last & (owners != least))
    keys, owners = keys[ends], owners[ends] if named else np.where(first[ends], chunk, ~chunk)
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(keys) else np.zeros(0, int)
    parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(keys)])]
    return pa.table({
        "bucket": pa.array(bucket[cuts].astype(np.int64)),
        "chunk": pa.array(np.full(len(cuts), chunk)),
        "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
        "owners": pa.array([owners[p].tobytes() for p in parts], pa.binary()),
    })


def gathered(parts: Iterable, kind: type) -> np.ndarray:
    """All values of a binary column as one array."""
    return np.frombuffer(b"".join(x.as_py() for x in parts), kind)


def _answer(sent: pa.Table, counted: bool) -> pa.Table:
    keys, owners = gathered(sent["keys"], np.uint64), gathered(sent["owners"], np.int64)
    sizes = np.array([len(x.as_py()) // 8 for x in sent["keys"]])
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
    counts = np.diff(np.append(firsts, len(keys)))
    least = np.minimum.reduceat(owners[order], firsts)
    most = np.maximum.reduceat(owners[order], firsts)
    best, shared, entries = np.empty_like(owners), np.empty(len(keys), bool), np.empty(len(keys), np.int64)
    best[order], shared[order], entries[order] = (np.repeat(x, counts) for x in (least, least < most, counts))
    ends = np.cumsum(sizes)
    columns = {"keys": keys, "owners": best, **({"counts": entries} if counted else {})}
    return pa.table({"chunk": sent["chunk"], **{
        name: pa.array([x[a:b][shared[a:b]].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()) for name, x in columns.items()}})


def shared_keys(sent: DataFrame, counted: bool = False) -> DataFrame:
    """Answers to the messages of ``deal``: the keys held by documents with different ids.

    If ``counted``, also how many entries all chunks sent for each key, which grows with how common it is.
    """
    return sent.groupBy("bucket").applyInArrow(lambda messages: _answer(messages, counted), COUNTED if counted else ANSWERED)


class Answers:
    """The answers to one chunk: for a key, the smallest document that shares it."""

    def __init__(self, answered: pa.Table):
        keys, owners = gathered(answered["keys"], np.uint64), gathered(answered["owners"], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.uint64(0))
        self._owners = np.append(owners[order], NO_ID)
        if "counts" in answered.column_names:
            self._counts = np.append(gathered(answered["counts"], np.int64)[order], 0)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key stands or would stand, and the keys as they were dealt."""
        keys = hashing.mix(keys)
        return np.searchsorted(self._keys[:-1], keys), keys

    def first_owner(self, keys: np.ndarray) -> np.ndarray:
        """Smallest document id holding each key; the largest long where no other document does."""
        at, keys = self._find(keys)
        return np.where(self._keys[at] == keys, self._owners[at], NO_ID)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at, keys = self._find(keys)
        return (self._keys[at] == keys) & (at < len(self._keys) - 1)

    def entries(self, keys: np.ndarray) -> np.ndarray:
        """How common each key is, if the answers are counted; 0 where no other document holds it."""
        at, keys = self._find(keys)
        return np.where(self._keys[at] == keys, self._counts[at], 0)
