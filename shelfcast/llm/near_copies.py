"""Group documents whose sets of word n-grams have a high Jaccard similarity, by a join over prefix trees.

The join is exact.

1. N-grams have one global order, that of their hashes.  Similar sets share a
   known number of n-grams among the first ones of each, so a document whose
   first n-grams hardly occur elsewhere is done.
2. The others fall into small families.  A family's sets are stored in a trie,
   so that sets share the work on common beginnings.  A search skips every
   branch whose remaining lengths cannot reach the threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.llm.similarity import ShingleSets, group_similar

_SURE = 24  # short sets share at least so many first n-grams, or all that similar sets must share


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """Fewest n-grams that a set of ``n`` shares with a similar one."""
    return -(-n * percent // 100)


def _shared_first(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of their first n-grams similar sets of at least ``n`` are made to share."""
    return np.maximum(np.minimum(_needed(n, percent), _SURE), n // 10)


class _Node:
    __slots__ = ("run", "children", "ends", "least", "most")


def _trie(sets: list[np.ndarray]) -> _Node | None:
    """A trie over the sets, with unbranched runs in one node.

    Sets are ascending arrays; ``ends`` lists the sets that end in a node, and
    ``least`` and ``most`` bound the sizes of all sets below it.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    root = _Node()
    todo = [(root, 0, len(order), 0)]
    while todo:
        node, a, b, depth = todo.pop()
        low, high = sets[order[a]], sets[order[b - 1]]
        n = min(len(low), len(high))
        differ = np.flatnonzero(low[depth:n] != high[depth:n])
        end = depth + int(differ[0]) if len(differ) else n
        if not depth and end < 1:
            end = 0
        node.run, node.children, node.ends = low[depth:end], [], []
        sizes = [len(sets[i]) for i in order[a:b]]
        node.least, node.most = min(sizes), max(sizes)
        while a < b and len(sets[order[a]]) == end:
            node.ends.append(order[a])
            a += 1
        while a < b:
            head, c = sets[order[a]][end], a + 1
            while c < b and sets[order[c]][end] == head:
                c += 1
            child = _Node()
            node.children.append(child)
            todo.append((child, a, c, end))
            a = c
    return root


def _similar(root: _Node, wanted: np.ndarray, vocabulary: int, percent: int):
    """Every stored set similar to ``wanted``; branches that cannot hold one are skipped."""
    held = np.zeros(vocabulary + 1, np.int64)
    held[wanted + 1] = 1
    upto = np.cumsum(held)
    held, n, both = held[1:], len(wanted), 100 + percent
    todo = [(root, 0, 0, 0)]
    while todo:
        node, depth, overlap, last = todo.pop()
        if len(node.run):
            depth += len(node.run)
            overlap += int(held[node.run].sum())
            last = int(node.run[-1]) + 1
        left = n - int(upto[last])
        most = min(node.most, both * (overlap + left) / percent - n)
        least = max(node.least, (percent * n + both * (depth - overlap)) / 100)
        if least > most + 1e-6:
            continue
        if both * overlap >= percent * (n + depth):
            yield from node.ends
        todo.extend((child, depth, overlap, last) for child in node.children)


def similar_pairs(stored_sets: list[np.ndarray], asked: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets into the same groups as all similar pairs would.

    Without ``asked``, pairs among the stored sets; otherwise pairs of one
    stored and one asked set, the latter numbered after the former.
    """
    together = stored_sets + (asked or [])
    grams, place, counts = np.unique(np.concatenate(together), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.lexsort((grams, -counts))] = np.arange(len(grams))  # common n-grams first: long common beginnings
    together = [np.sort(x) for x in np.split(rank[place], np.cumsum([len(x) for x in together])[:-1])]
    root, group, links = _trie(together[: len(stored_sets)]), list(range(len(together))), []

    def leader(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i in range(len(stored_sets) if asked else 0, len(together)):
        for j in _similar(root, together[i], len(grams), percent):
            if leader(i) != leader(j):
                group[leader(i)] = leader(j)
                links.append((i, j))
    return links


class PrefixJoin:
    """Candidates share some of their first n-grams; a trie finds the similar ones."""

    weak_share = 0.5

    def __init__(self, ngram: int, percent: int):
        self.ngram, self.percent = ngram, percent

    def keys(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        reach = sets.size - _needed(sets.size, self.percent) + _shared_first(sets.size, self.percent)
        early = np.flatnonzero(np.arange(len(sets.of)) - sets.first[sets.of] < reach[sets.of])
        return sets.grams[early], sets.of[early]

    def least_shared(self, size: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return _shared_first(_needed(size, self.percent), self.percent)

    def links(self, one: list[np.ndarray], other: list[np.ndarray] | None) -> list[tuple[int, int]]:
        return similar_pairs(one, other, self.percent)


def group_near_copies(docs: DataFrame, ngram: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id",
                      columns: list[str] | None = None, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Group documents whose n-gram sets have an intersection of at least ``percent`` of their union.

    Adds ``n_shingles`` and ``component_id`` as :func:`~shelfcast.llm.similarity.group_similar` does.
    """
    return group_similar(docs, PrefixJoin(ngram, percent), text, doc_id, columns, chunk_bytes)
