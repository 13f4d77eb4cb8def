"""Fingerprint documents by content-defined chunks, and measure how much of one another holds.

A gear hash of the last 16 bytes decides where a chunk ends, so an insertion
moves only the boundaries near it.  Boundaries are normalised: up to the normal
size a stricter test applies, beyond it a weaker one, which keeps chunk sizes
close together.  A fingerprint is the set of chunk digests, each with the bytes
it covers.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm import hashing

_GEAR = np.random.default_rng(2).integers(0, 1 << 64, 256, dtype=np.uint64)
_LEAST, _NORMAL, _MOST = 16, 40, 160
_STRICT, _WEAK = 63, 7
_ENTRY = np.dtype([("digest", ">u4"), ("bytes", ">u4")])


def _cuts(part: hashing.Slice) -> tuple[np.ndarray, np.ndarray]:
    """End of every chunk in a slice, and its document."""
    gear = _GEAR[part.data]
    for step in (1, 2, 4, 8):
        gear[step:] = gear[step:] + (gear[:-step] << np.uint64(step))
    test = gear >> np.uint64(40)
    strict, weak = (np.flatnonzero(test & np.uint64(m) == 0).tolist() for m in (_STRICT, _WEAK))
    ends, docs, offsets = [], [], part.offsets.tolist()
    s = w = 0
    for doc, (at, end) in enumerate(zip(offsets, offsets[1:])):
        while at < end:
            s = bisect_left(strict, at + _LEAST, s)
            cut = strict[s] if s < len(strict) else end
            if cut >= at + _NORMAL:
                w = bisect_left(weak, at + _NORMAL, w)
                cut = min(weak[w] if w < len(weak) else end, at + _MOST)
            at = min(cut, end)
            ends.append(at)
            docs.append(doc)
    return np.array(ends, np.int64), np.array(docs, np.int64)


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; a null or empty text has an empty one."""
    out = []
    for part in hashing.slices(hashing.as_binary(texts)):
        ends, docs = _cuts(part)
        starts = np.concatenate(([0], ends[:-1]))
        digest = hashing.byte_hash(part.data).of(starts, ends) >> np.uint64(32)
        order = np.lexsort((digest, docs))
        digest, docs, size = digest[order], docs[order], (ends - starts)[order]
        first = np.flatnonzero(np.concatenate(([True], (digest[1:] != digest[:-1]) | (docs[1:] != docs[:-1])))[: len(docs)])
        entries = np.empty(len(first), _ENTRY)
        entries["digest"] = digest[first]
        entries["bytes"] = np.add.reduceat(size, first) if len(first) else 0
        data, bounds = entries.tobytes(), np.searchsorted(docs[first], np.arange(len(part) + 1)) * _ENTRY.itemsize
        out += [b64encode(data[a:b]).decode() for a, b in zip(bounds, bounds[1:])]
    return out


def contained(one: str, other: str) -> float:
    """Share of the bytes behind ``one`` whose chunks ``other`` holds too; empty ones contain only each other."""
    if not one or not other:
        return float(one == other)
    a, b = (np.frombuffer(b64decode(x), _ENTRY) for x in (one, other))
    _, i, j = np.intersect1d(a["digest"], b["digest"], assume_unique=True, return_indices=True)
    return float(np.minimum(a["bytes"][i], b["bytes"][j]).sum() / a["bytes"].sum(dtype=np.int64))


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``{"fingerprint": "text"}``.

    Columns of the new names are replaced; all others stay as they are.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in columns]).alias("row"))

    def add(batches):
        for batch in batches:
            row = batch.column(0)
            found = [pa.array(fingerprints(row.field(text)), pa.string()) for text in columns.values()]
            yield pa.RecordBatch.from_arrays([row, *found], ["row", *columns])

    schema = T.StructType([rows.schema["row"], *(T.StructField(name, T.StringType()) for name in columns)])
    return rows.mapInArrow(add, schema).select("row.*", *columns)


def containment(one: Column, other: Column) -> Column:
    """``contained`` over two fingerprint columns; a null fingerprint counts as empty."""
    @F.pandas_udf("double")
    def measure(a, b):
        return a.combine(b, contained)

    return measure(F.coalesce(one, F.lit("")), F.coalesce(other, F.lit("")))
