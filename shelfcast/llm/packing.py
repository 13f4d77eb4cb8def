"""Pack tokenised documents into training sequences of a fixed length.

``tokenized_pieces`` turns each document into its token ids, closed by a
separator, and cuts only those longer than a sequence.  ``pack`` then places
the pieces by the sum-of-squares rule: of all open sequences that fit, take the
one after which the squared numbers of open sequences per remaining gap add up
to the least.  That keeps every gap size in stock, so later pieces find an
exact fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm import tokens

_NO_FIT = np.iinfo(np.int64).max


def tokenized_pieces(docs: DataFrame, ranks: bytes, length: int, separator: int = 0, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """Token ids of every document in pieces of at most ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    A document's ids end with ``separator``; a null or empty text is the
    separator alone.  Only a document longer than ``length`` is cut: into full
    pieces, before which stands the shorter remainder.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                found = []
                for doc, content in zip(*(batch.column(i)[row:row + 256].to_pylist() for i in (0, 1))):
                    ids = tokens.ids(ranks, content or "")
                    ids.append(separator)
                    first = len(ids) % length or length
                    starts = [0, *range(first, len(ids), length)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        found.append((doc, piece, a, b - a, ids[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(),) * 4 + (pa.binary(),))],
                    ["doc_id", "piece", "start", "length", "ids"])

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    out = narrow.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids binary")
    return out.withColumn("piece", F.col("piece").cast("int"))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, by the sum-of-squares rule, largest first.

    A new bin opens only where no open one fits.  ``stock[g]`` counts the open
    bins with a gap of ``g``, and ``open_bins[g]`` lists them.
    """
    stock = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for at in np.argsort(-lengths, kind="stable"):
        size = int(lengths[at])
        before = stock[size:capacity]
        gap = capacity
        if len(before):
            change = np.where(before > 0, 2 * (stock[: capacity - size] - before) + 2, _NO_FIT)
            if before[0]:
                change[0] = 1 - 2 * before[0]  # a bin that becomes full leaves the count
            best = int(change.argmin())
            if before[best]:
                gap = size + best
        if gap == capacity:
            chosen, used = used, used + 1
        else:
            chosen = open_bins[gap].pop()
            stock[gap] -= 1
        bins[at], offsets[at] = chosen, capacity - gap
        if gap > size:
            open_bins[gap - size].append(chosen)
            stock[gap - size] += 1
    return bins, offsets


def _packer(length: str, capacity: int, groups: int) -> Callable:
    def pack_group(key, rows):
        sizes = np.asarray(rows["row"].combine_chunks().field(length).cast(pa.int64()))
        order = np.lexsort((np.asarray(rows["tie"]), sizes))
        bins, offsets = np.empty_like(sizes), np.empty_like(sizes)
        bins[order], offsets[order] = place(sizes[order], capacity)
        return pa.table({"row": rows["row"], "sequence_id": bins * groups + key[0].as_py(), "offset": offsets})

    return pack_group


def pack(pieces: DataFrame, capacity: int, length: str = "length", rows: int | None = None,
         group_rows: int = 10_000) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; offsets are gapless from 0.

    Each task packs a random share of about ``group_rows`` pieces, which wastes
    a fraction of one sequence per share.  ``rows`` is about the number of
    pieces; without it they are counted, which computes them twice.  Lengths must lie between 1 and
    ``capacity``; rows with other or null lengths fail the job.  Existing
    columns named ``sequence_id`` or ``offset`` are replaced.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    groups = max(1, -(-(pieces.count() if rows is None else rows) // group_rows))
    bad = F.raise_error(F.lit(f"a piece must have 1 to {capacity} tokens"))
    fits = F.when(F.col(length).between(1, capacity), F.col(length)).otherwise(bad.cast("long"))
    fitting = pieces.select(*names).withColumn(length, fits)
    tie = F.xxhash64(*[F.col(f"`{c}`") for c, kind in fitting.dtypes if "map" not in kind])
    dealt = fitting.select(F.pmod(tie, F.lit(groups)).alias("group"), tie.alias("tie"), F.struct("*").alias("row"))
    schema = T.StructType([dealt.schema["row"], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    out = dealt.groupBy("group").applyInArrow(_packer(length, capacity, groups), schema)
    return out.select("row.*", "sequence_id", "offset")
