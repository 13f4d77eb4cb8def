"""Remove byte strings that an earlier document already holds, by sorting suffixes.

Every window of ``window`` bytes has an anchor: the start of its smallest-hashed
shorter string.  Equal windows have equal anchors, so only the suffixes at
anchors need sorting, and of those only the ones whose anchor string occurs in
another document.

The sort is a distributed merge sort.  Each chunk of documents sorts its
suffixes and sends runs of them, front-coded, to the task that owns their range
of first bytes.  There a loser tree merges the runs.  It knows from the front
coding how much every head shares with the last suffix taken, and compares
bytes only beyond that.  The merged order comes with the common prefix lengths,
from which follows what windows around each anchor occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm import exchange, hashing

_RUNS = "range long, chunk long, shared binary, rest binary, left binary, lengths binary, least binary, more binary"
_ALWAYS = np.iinfo(np.int64).min


def _anchor_length(window: int) -> int:
    return max(8, window * 3 // 8)


class _Anchors:
    """Anchors of a slice: positions, string hashes, documents, and the bytes around that windows can cover."""

    def __init__(self, part: hashing.Slice, window: int):
        size = _anchor_length(window)
        reach = window - size
        self.data, sizes = part.data, np.diff(part.offsets)
        self.hashes = hashing.byte_hash(part.data)
        strings = self.hashes.windows(size)
        least = hashing.sliding_min(strings, reach + 1)
        owner = np.repeat(np.arange(len(part)), sizes)
        least = np.where(owner[: len(least)] == owner[len(owner) - len(least) :], least, np.uint64(0))
        around = np.zeros(len(strings) + reach, np.uint64)
        around[reach : reach + len(least)] = least
        most = ~hashing.sliding_min(~around, reach + 1) if len(strings) else strings
        self.at = np.flatnonzero((most == strings) & (most > 0))
        self.strings, self.doc = strings[self.at], owner[self.at]
        self.before = np.minimum(self.at - part.offsets[self.doc], reach)
        self.after = np.minimum(part.offsets[self.doc + 1] - self.at, window)

    def contexts(self) -> np.ndarray:
        """Hash of all that the windows around each anchor cover, and of where the anchor stands in it."""
        return _placed(self.hashes.of(self.at - self.before, self.at + self.after), self.before, self.after)


def _placed(around: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return hashing.mix(around + (before * 65536 + after).astype(np.uint64))


def _front_coded(right: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before."""
    differ = np.ones((len(right), right.shape[1] + 1), bool)
    differ[1:, :-1] = right[1:] != right[:-1]
    shared = differ.argmax(1)
    shared[:1] = 0
    return shared


def _runs(chunk: int, parts: Iterator[hashing.Slice], ids: np.ndarray, answers: exchange.Answers, window: int,
          cuts: np.ndarray) -> pa.Table:
    """The chunk's suffixes at shared anchors, sorted and front-coded, one run for each range."""
    reach, found = window - _anchor_length(window), []
    for part in parts:
        anchors = _Anchors(part, window)
        context, of = anchors.contexts(), ids[part.rows][anchors.doc]
        chosen = np.flatnonzero(answers.has(anchors.strings))
        chosen = chosen[np.lexsort((of[chosen], context[chosen]))]
        new = np.ones(len(chosen) + 1, bool)
        new[1:-1] = context[chosen][1:] != context[chosen][:-1]
        first, last = chosen[new[:-1]], chosen[new[1:]]
        padded = np.concatenate([np.zeros(reach, np.uint8), anchors.data, np.zeros(window, np.uint8)])
        view = np.lib.stride_tricks.sliding_window_view(padded, reach + window)[anchors.at[first]]
        right, left = view[:, reach:].copy(), view[:, reach - 1 :: -1].copy()
        before, after = anchors.before[first], anchors.after[first]
        right[np.arange(window) >= after[:, None]] = 0
        left[np.arange(reach) >= before[:, None]] = 0
        found.append((right, left, np.column_stack([before, after]).astype(np.uint16), of[first], of[last], context[first]))
    right, left, lengths, least, most, context = (np.concatenate(x) for x in zip(*found))
    del found
    wide = np.zeros((len(right), -(-window // 8) * 8), np.uint8)
    wide[:, :window] = right
    words = [column.astype(np.uint64) for column in wide.view(">u8").T]
    del wide
    order = np.lexsort((context, *words[::-1]))
    heads = words[0]
    del words
    same = np.zeros(len(order), bool)  # contexts of one slice that another slice has too
    same[1:] = context[order][1:] == context[order][:-1]
    starts = np.flatnonzero(~same)
    if len(starts):
        least, most = np.minimum.reduceat(least[order], starts), np.maximum.reduceat(most[order], starts)
    order = order[starts]
    right, left, lengths = right[order], left[order], lengths[order]
    ranges = np.searchsorted(cuts, heads[order], "right")
    rows = []
    for at in np.unique(ranges):
        own = slice(*np.searchsorted(ranges, [at, at + 1]))
        shared = _front_coded(right[own])
        rest = right[own][np.arange(window) >= shared[:, None]]
        rows.append((int(at), chunk, shared.astype(np.uint16), rest, left[own], lengths[own], least[own],
                     most[own] - least[own]))
    kinds = [pa.int64()] * 2 + [pa.binary()] * 6
    columns = list(zip(*rows)) or [()] * 8
    return pa.table([pa.array([x if isinstance(x, int) else x.tobytes() for x in c], k) for c, k in zip(columns, kinds)],
                    [c.split()[0] for c in _RUNS.split(", ")])


def _decoded(shared: np.ndarray, rest: np.ndarray, window: int) -> np.ndarray:
    """Undo the front coding, column by column."""
    out = np.empty((len(shared), window), np.uint8)
    starts = np.cumsum(window - shared) - (window - shared)
    rows = np.arange(len(shared))
    for column in range(window):
        source = np.maximum.accumulate(np.where(shared <= column, rows, 0))
        out[:, column] = rest[starts[source] + column - shared[source]]
    return out


def merge(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of equally long strings with a loser tree.

    ``shared[r][i]`` is the prefix that string ``i`` of run ``r`` has in common
    with the one before.  Returns the run that each merged string comes from,
    and the prefix it shares with the merged string before it.  A node keeps
    the loser of its match and the prefix it shares with the last string taken;
    of two strings the one sharing more is smaller, and only on a tie are bytes
    compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [r[0] if r else None for r in runs] + [None] * (size - len(runs))
    loser, known, place = [0] * size, [0] * size, [0] * len(runs)

    def better(run: int, own: int, other: int, its: int) -> tuple[int, int, int, int]:
        """Winner and its known prefix, then loser and its."""
        if own != its:
            return (run, own, other, its) if own > its else (other, its, run, own)
        if own < 0:
            return run, own, other, its
        a, b, at = heads[run], heads[other], own
        if a[at:] == b[at:]:
            return run, own, other, len(a)
        while a[at] == b[at]:
            at += 1
        return (run, own, other, at) if a[at] < b[at] else (other, own, run, at)

    winners = [(i, 0 if heads[i] is not None else -1) for i in range(size)]
    first = size
    while first > 1:
        first //= 2
        for i in range(first):
            a, ha, b, hb = better(*winners[2 * i], *winners[2 * i + 1])
            winners[i], loser[first + i], known[first + i] = (a, ha), b, hb
    run, own = winners[0]
    order, prefixes = [], []
    while own >= 0:
        order.append(run)
        prefixes.append(own)
        place[run] += 1
        at = place[run]
        if at < len(runs[run]):
            heads[run], own = runs[run][at], shared[run][at]
        else:
            heads[run], own = None, -1
        node = (size + run) >> 1
        while node:
            its = known[node]
            if own < its:
                run, loser[node], own, known[node] = loser[node], run, its, own
            elif own == its and own >= 0:
                run, own, loser[node], known[node] = better(run, own, loser[node], its)
            node >>= 1
    return order, prefixes


def _merger(window: int):
    reach = window - _anchor_length(window)

    def column(sent: pa.Table, name: str, kind: type, *shape: int) -> list[np.ndarray]:
        return [np.frombuffer(x.as_py(), kind).reshape(-1, *shape) for x in sent[name]]

    def answer(sent):
        """The windows around each anchor that other documents hold, as ranges of offsets with their first owner."""
        shared = [x.astype(np.int64) for x in column(sent, "shared", np.uint16)]
        runs, contexts = [], []
        for lcp, rest, left, size in zip(shared, column(sent, "rest", np.uint8), column(sent, "left", np.uint8, reach),
                                         column(sent, "lengths", np.uint16, 2)):
            right = _decoded(lcp, rest, window)
            contexts.append(_placed(hashing.joined_hash(left, right, size), *size.astype(np.int64).T))
            data = right.tobytes()
            runs.append([data[i : i + window] for i in range(0, len(data), window)])
        run, prefix = merge(runs, [x.tolist() for x in shared])
        del runs
        order = np.argsort(np.argsort(np.array(run), kind="stable"), kind="stable")
        left, lengths, least, more = (np.concatenate(column(sent, *x))[order] for x in (
            ("left", np.uint8, reach), ("lengths", np.uint16, 2), ("least", np.int64), ("more", np.int64)))
        context = np.concatenate(contexts)[order]
        most, prefix, run = least + more, np.array(prefix), np.array(run)
        before, after = lengths.astype(np.int64).T
        written = np.full(len(run), 1 << 63, np.uint64)  # apart from all group numbers
        # Only the offset at hand and the one before are kept, so a wide window needs no more memory than a narrow one.
        owner, since, found = np.full(len(run), exchange.NO_ID), np.zeros(len(run), np.uint16), []
        for offset in range(reach + 2):
            first_owner = np.full(len(run), exchange.NO_ID)
            if 0 < offset <= reach:
                written = hashing.mix(written + left[:, offset - 1] + np.uint64(1))
            group = np.cumsum(prefix < window - offset).astype(np.uint64)
            fits = np.flatnonzero((before >= offset) & (after >= window - offset)) if offset <= reach else np.zeros(0, int)
            key = written[fits] + hashing.mix(group[fits])
            by = np.argsort(key)
            starts = np.flatnonzero(np.concatenate(([True], key[by][1:] != key[by][:-1]))[: len(by)])
            if len(starts):
                first_owner[fits[by]] = np.repeat(np.minimum.reduceat(least[fits][by], starts), np.diff(np.append(starts, len(by))))
            first_owner[first_owner >= most] = exchange.NO_ID
            first_owner[(first_owner < least) & (first_owner < exchange.NO_ID)] = _ALWAYS
            changed = np.flatnonzero(first_owner != owner)
            ended = changed[owner[changed] < exchange.NO_ID]
            part = np.empty(len(ended), _SPAN)
            part["context"], part["begin"], part["end"], part["owner"] = context[ended], since[ended], offset, owner[ended]
            found.append((ended, part))
            owner, since[changed] = first_owner, offset
        row, spans = (np.concatenate(x) for x in zip(*found))
        of = run[row]
        by = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[by], np.arange(sent.num_rows + 1))
        return pa.table({"chunk": sent["chunk"],
                         "spans": pa.array([spans[by[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    return answer


_SPAN = np.dtype([("context", np.uint64), ("owner", np.int64), ("begin", np.uint16), ("end", np.uint16)])


def _repeated(part: hashing.Slice, ids: np.ndarray, spans: np.ndarray, window: int) -> np.ndarray:
    """Which bytes of a slice lie in a window that starts in a document with a smaller id."""
    anchors = _Anchors(part, window)
    context = anchors.contexts()
    a, b = np.searchsorted(spans["context"], context), np.searchsorted(spans["context"], context, "right")
    anchor = np.repeat(np.arange(len(a)), b - a)
    span = spans[np.arange(len(anchor)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[anchor]]
    hit = span["owner"] < ids[part.rows][anchors.doc[anchor]]
    at, span = anchors.at[anchor[hit]], span[hit]
    cover = np.zeros(len(part.data) + 1, np.int64)
    np.add.at(cover, at - span["end"].astype(np.int64) + 1, 1)
    np.add.at(cover, at - span["begin"].astype(np.int64) + window, -1)
    return np.cumsum(cover[:-1]) > 0


def remove_repeated_strings(docs: DataFrame, window: int = 50, text: str = "text", doc_id: str = "doc_id",
                            whole_characters: bool = True, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Drop every byte covered by ``window`` bytes that also start in a document with a smaller id.

    Returns the input columns plus ``kept`` (the remaining bytes, binary),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes); columns
    of those names are replaced.  With ``whole_characters`` a character that is
    only partly covered stays, so ``kept`` is valid UTF-8.  A null text counts
    as empty.  Rows with equal ids count as one document; a null id counts as
    larger than any other.  Strings are judged on the input, not on what is left.
    ``window`` must be at least 9.
    """
    if window < 9:
        raise ValueError("window must be at least 9 bytes")
    packed, chunks = exchange.in_chunks(docs, F.col(text), chunk_bytes)
    by_chunk = packed.groupBy("chunk")

    def parts(table):
        rows = table["row"].combine_chunks() if table["row"].num_chunks != 1 else table["row"].chunk(0)
        return hashing.slices(hashing.as_binary(rows.field(text))), np.asarray(
            rows.field(doc_id).cast(pa.int64()).fill_null(exchange.NO_ID - 1))

    def send(key, table):
        slices, ids = parts(table)
        found = [(a.strings, ids[part.rows][a.doc]) for part in slices for a in [_Anchors(part, window)]]
        return exchange.deal(key[0].as_py(), *(np.concatenate(x) for x in zip(*found)), chunks, named=False)

    answered = exchange.shared_keys(by_chunk.applyInArrow(send, exchange.SENT))

    # Where ranges end only balances the tasks, so the anchors of some documents will do.
    some = docs.select(F.substring(text, 1, 4000).alias("t")).where("t <> ''").limit(1000).collect()
    heads = [part.data[at : at + 8].tobytes() for part in hashing.slices(hashing.as_binary(pa.array([r.t for r in some], pa.string())))
             for at in _Anchors(part, window).at]
    heads = np.sort(np.array([int.from_bytes(h.ljust(8, b"\0")) for h in heads], np.uint64))
    cuts = np.unique(heads[np.linspace(0, len(heads) - 1, 2 * chunks + 1).astype(int)[1:-1]]) if len(heads) else heads

    def sort(key, table, answer):
        if not table.num_rows:
            return pa.table([pa.array([], t) for t in [pa.int64()] * 2 + [pa.binary()] * 6],
                            [c.split()[0] for c in _RUNS.split(", ")])
        return _runs(key[0].as_py(), *parts(table), exchange.Answers(answer), window, cuts)

    runs = by_chunk.cogroup(answered.groupBy("chunk")).applyInArrow(sort, _RUNS)
    merged = runs.groupBy("range").applyInArrow(_merger(window), "chunk long, spans binary")

    def remove(key, table, answer):
        spans = np.frombuffer(b"".join(x.as_py() for x in answer["spans"]), _SPAN)
        spans = spans[np.argsort(spans["context"], kind="stable")]
        out = [[pa.array([], pa.binary())], [], [], []]
        slices, ids = parts(table) if table.num_rows else ((), None)
        for part in slices:
            gone = _repeated(part, ids, spans, window)
            if whole_characters:
                character = np.cumsum((part.data & 0xC0) != 0x80)
                gone = (np.bincount(character, ~gone) == 0)[character] if len(gone) else gone
            doc = np.repeat(np.arange(len(part)), np.diff(part.offsets))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1] | (doc[1:] != doc[:-1])
            out[0].append(hashing.binary_array(*hashing.joined_runs(part.data, part.offsets, ~gone), pa.binary()))
            for column, values in zip(out[1:], (np.diff(part.offsets), *(np.bincount(doc[x], minlength=len(part)) for x in (gone, begins)))):
                column.append(values)
        numbers = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in out[1:]]
        return pa.table([table["row"], pa.concat_arrays(out[0]), *numbers], ["row", "kept", *new[1:]])

    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    schema = T.StructType([packed.schema["row"], T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in new[1:])])
    out = by_chunk.cogroup(merged.groupBy("chunk")).applyInArrow(remove, schema)
    return out.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in new], *new)
