"""Group near copies by HyperMinHash sketches of their word n-gram sets.

A sketch deals the hashes of a set into buckets and keeps the smallest of each
in compressed form: how many zeros it starts with, and the bits that follow.
Bands of neighbouring buckets are the keys by which similar sets meet.  Where
sets meet, their sketches estimate the Jaccard similarity, less the agreement
that chance brings, and pairs that may be similar are compared on full sets.

A band may hold a single hash of a short text, which must be telling enough to
be a key.  So buckets keep 26 bits after the zeros, 32 bits in all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.llm import hashing
from shelfcast.llm.similarity import ShingleSets, group_similar

BUCKET_BITS, MANTISSA_BITS, BAND = 8, 26, 4
BUCKETS = 1 << BUCKET_BITS


def registers(grams: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """The sketches of ``n`` sets, one row of buckets each, with 0 for an empty one.

    ``grams`` has the hashes, ascending within each set, and ``of`` their sets.
    """
    bucket = (of.astype(np.int64) << BUCKET_BITS) | (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    least = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.zeros(0, int)
    rest = grams[least] << np.uint64(BUCKET_BITS)
    zeros = np.minimum(64 - np.frexp(rest.astype(np.float64))[1], 62).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(n * BUCKETS, np.uint32)
    out[bucket[least]] = ((zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS)) | mantissa
    return out.reshape(n, BUCKETS)


def bands(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each band that is not empty, and the row it belongs to."""
    parts = sketches.reshape(len(sketches), -1, BAND).astype(np.uint64)
    keys = np.broadcast_to(hashing.mix(np.arange(1, parts.shape[1] + 1, dtype=np.uint64)), parts.shape[:2])
    for i in range(0, BAND, 2):
        keys = hashing.mix(keys ^ (parts[:, :, i] << np.uint64(32) | parts[:, :, i + 1]))
    used = parts.any(axis=2)
    return keys[used], np.nonzero(used)[0]


def chance(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Share of buckets in which unrelated sets of ``n`` and ``m`` hashes agree by chance.

    Both must have their smallest hash after the same number of zeros, and then the same mantissa.
    """
    both = 0
    for zeros in range(40):
        low, high = 2.0 ** -(zeros + 1), 2.0**-zeros
        within = [np.exp(-x / BUCKETS * low) - np.exp(-x / BUCKETS * high) for x in (n, m)]
        both = both + within[0] * within[1]
    return both / 2**MANTISSA_BITS


def estimates(one: np.ndarray, others: np.ndarray, n: int, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of a set of ``n`` hashes with others of ``m``, and the number of buckets behind it."""
    used = ((others | one) != 0).sum(axis=1)
    agree = ((others == one) & (one != 0)).sum(axis=1) / np.maximum(used, 1)
    by_chance = chance(np.float64(n), m)
    return (agree - by_chance) / (1 - by_chance), used


class SketchJoin:
    """Candidates share bands of their sketches; estimates choose the pairs to compare in full."""

    weak_share = 0.0

    def __init__(self, ngram: int, percent: int):
        self.ngram, self.percent = ngram, percent

    def keys(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        return bands(registers(sets.grams, sets.of, len(sets.size)))

    def least_shared(self, size: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Each hash that only one of two sets holds changes one band at most.

        Large sets share more bands than that tells.  At the threshold a bucket of the union agrees with the probability
        of the similarity, which gives the mean number of equal bands; fewer than 18 below it are about as rare as one in a million.
        """
        most = size * 100 / self.percent  # hashes in the union with a similar set
        filled = 1 - np.exp(-most / BUCKETS)
        mean = BUCKETS // BAND * ((1 - filled * (1 - self.percent / 100)) ** BAND - (1 - filled) ** BAND)
        return np.maximum(keys - size * (100 - self.percent) // self.percent, np.where(size >= 128, mean - 18, 1).astype(np.int64))

    def links(self, one: list[np.ndarray], other: list[np.ndarray] | None) -> list[tuple[int, int]]:
        """Compares the likeliest pairs first, and none whose sets are already joined."""
        sets = one + (other or [])
        size = np.array([len(x) for x in sets])
        sketches = registers(np.concatenate(sets), np.repeat(np.arange(len(sets)), size), len(sets))
        threshold, candidates = self.percent / 100, []
        for i in range(len(one) if other else 1, len(sets)):
            upto = len(one) if other else i
            likely, buckets = estimates(sketches[i], sketches[:upto], size[i], size[:upto])
            # Five standard deviations below the threshold; sizes alone rule out others.
            near = likely >= threshold - 5 * np.sqrt(threshold * (1 - threshold) / np.maximum(buckets, 1))
            near &= 100 * np.minimum(size[:upto], size[i]) >= self.percent * np.maximum(size[:upto], size[i])
            at = np.flatnonzero(near)
            candidates.append(np.column_stack([likely[at], at, np.full(len(at), i)]))
        group, links = list(range(len(sets))), []

        def leader(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        ranked = np.concatenate(candidates) if candidates else np.zeros((0, 3))
        for j, i in ranked[np.argsort(-ranked[:, 0], kind="stable"), 1:].astype(int).tolist():
            if leader(i) != leader(j):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= self.percent * (size[i] + size[j] - both):
                    group[leader(i)] = leader(j)
                    links.append((i, j))
        return links


def group_by_sketches(docs: DataFrame, ngram: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id",
                      columns: list[str] | None = None, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Group documents whose n-gram sets have an intersection of at least ``percent`` (80 or more) of their union.

    Adds ``n_shingles`` and ``component_id`` as :func:`~shelfcast.llm.similarity.group_similar` does.
    Reported links are always real; one at the threshold is missed about once in a million.
    """
    if percent < 80:
        raise ValueError("the bands are made for a similarity of 80 percent or more")
    return group_similar(docs, SketchJoin(ngram, percent), text, doc_id, columns, chunk_bytes)
