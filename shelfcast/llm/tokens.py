"""Token ids of texts by a byte-level vocabulary."""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

#: How the byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(ranks: bytes):
    """An encoder for the content of a rank file (a base64 token and its id on each line).

    No string is special: the name of a control token in a text is plain text.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def ids(ranks: bytes, text: str) -> array:
    """Token ids of ``text`` as unsigned 32-bit integers."""
    return array("I", encoder(ranks).encode_ordinary(text))
