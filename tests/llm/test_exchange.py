import numpy as np

from shelfcast.llm import exchange, hashing


def test_smallest_hashes_are_spread_evenly_over_the_buckets():
    strings = np.random.default_rng(3).integers(0, 1 << 64, 200_000, dtype=np.uint64)
    keys = np.unique(hashing.sliding_min(strings, 64))
    sent = exchange.deal(0, keys, np.zeros(len(keys), np.int64), 50)
    sizes = [len(x.as_py()) // 8 for x in sent["keys"]]
    assert sum(sizes) == len(keys) and max(sizes) < 2 * len(keys) / 50
