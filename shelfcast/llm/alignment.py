"""Align the tokens that two vocabularies make of the same texts.

All of a task's texts are tokenised into flat Arrow arrays.  Running sums of
the tokens' byte lengths say where each token ends; both vocabularies cover the
same bytes, so equal sums are equal places in a text.  A hash join on them
finds the places where tokens of both end, which cut a text into groups, and
between two neighbouring ends lies one pair of overlapping tokens, a link.

How many documents link a pair of ids is counted within chunks of documents,
and Spark adds these counts up.  Each chunk then gets the totals of its own
pairs back, so a pair that all documents hold is one row for each chunk.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import tokens

_ROUND_BYTES = 1 << 20
_TOKENS = "doc_id long, chunk long, a binary, b binary"
_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@lru_cache(maxsize=2)
def piece_model(model: bytes):
    """An encoder for the content of a sentencepiece model, and the bytes of each of its pieces."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return processor, [bytes([int(name[1:-1], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of each token of a rank file."""
    encoder = tokens.encoder(ranks)
    return [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]


def _both(ranks: bytes, model: bytes, texts: list[str]):
    """Ids of each text, after a space, by both vocabularies; no ids where either does not give it back."""
    (processor, pieces), byte_level, encoder = piece_model(model), token_bytes(ranks), tokens.encoder(ranks)
    for text, b in zip(texts, processor.encode(texts, num_threads=1)):
        a, whole = encoder.encode_ordinary(" " + text) if text else [], (" " + text).encode()
        same = b"".join(map(byte_level.__getitem__, a)) == whole == b"".join(map(pieces.__getitem__, b))
        yield (a, b) if same else ((), ())


def _lists(ids: pa.Array) -> pa.ListArray:
    """The ids of each document as a list, from their bytes."""
    parts = [np.frombuffer(x, np.uint16) for x in ids.to_pylist()]
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))


def _ends(lists: pa.ListArray, lengths: pa.Array, name: str) -> pa.Table:
    """The place where each token ends, and the token's number."""
    ids = pc.list_flatten(lists)
    return pa.table({"end": pc.cumulative_sum(lengths.take(ids)), name: pa.array(np.arange(len(ids), dtype=np.int32))})


def _joined(lists: pa.ListArray, ends: np.ndarray) -> pa.Array:
    """The ids of each group as text; groups end before the tokens ``ends``."""
    text = pc.list_flatten(lists).cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), text), ",")


class Links:
    """The links of some documents, given the ids by both vocabularies and the byte length of each id.

    ``pairs`` has one row for each link: the document's number and the two ids in one integer.
    """

    def __init__(self, a: pa.ListArray, b: pa.ListArray, a_lengths: pa.Array, b_lengths: pa.Array):
        self.a, self.b = a, b
        met = _ends(a, a_lengths, "a").join(_ends(b, b_lengths, "b"), "end", join_type="full outer", use_threads=False).sort_by("end")
        shared = met.filter(pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"])))
        self.ends = [np.asarray(shared[side]) + 1 for side in "ab"]
        docs = pc.list_parent_indices(a)
        self.group_doc = np.asarray(docs.take(shared["a"]))
        # Where only one vocabulary ends a token, the other's token is the next one to end.
        at, b_at = (pc.fill_null_backward(met[side].combine_chunks()) for side in "ab")
        a_id, b_id = pc.list_flatten(a).take(at).cast(pa.int64()), pc.list_flatten(b).take(b_at).cast(pa.int64())
        self.pairs = pa.table({"doc": docs.take(at), "pair": pc.bit_wise_or(pc.shift_left(a_id, 32), b_id)})

    def groups(self) -> pa.Array:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``, with the ids in order."""
        text = pc.binary_join_element_wise(_joined(self.a, self.ends[0]), _joined(self.b, self.ends[1]), "|")
        docs = np.searchsorted(self.group_doc, np.arange(len(self.a) + 1))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(docs, pa.int32()), text), ";")

    def per_document(self, values: np.ndarray | None = None) -> np.ndarray:
        """How many links each document has, or the sum of one value for each link."""
        return np.bincount(np.asarray(self.pairs["doc"]), values, len(self.a)).astype(np.int64)


def align(docs: DataFrame, ranks: bytes, model: bytes, text: str = "text", doc_id: str = "doc_id",
          chunk_bytes: int = 8 << 20) -> DataFrame:
    """Align two tokenisations of each text, and weigh the links by how many documents share them.

    ``ranks`` is the content of a byte-level rank file and ``model`` that of a
    sentencepiece model, which puts a space before each text; the former gets
    the same space.  Returns for each row its doc_id, the numbers of tokens,
    groups and links, ``n_best`` (links to the partner that most documents link
    with the first vocabulary's id, ties included), ``count_sum`` (documents that hold the
    pair, summed over links) and ``groups`` as text.  A text that is null or
    empty, or that a vocabulary does not give back byte by byte, has no tokens:
    zeros and an empty text.  Rows may repeat; each counts as a document.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, -(-total // chunk_bytes))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.pmod(F.xxhash64(doc_id, text), F.lit(chunks)).alias("chunk"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))

    def tokenise(batches):
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                found = [[np.array(ids, np.uint16).tobytes() for ids in both] for both in _both(ranks, model, part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["chunk"], *(pa.array(side, pa.binary()) for side in zip(*found))],
                                                 ["doc_id", "chunk", "a", "b"])

    def linked(table):
        """The links of a chunk, some documents at a time."""
        lengths = [pa.array([len(x) for x in pieces], pa.int64()) for pieces in (token_bytes(ranks), piece_model(model)[1])]
        size = np.cumsum(pc.binary_length(table["a"]).to_numpy())
        cuts = np.unique([0, *np.searchsorted(size, np.arange(_ROUND_BYTES, size[-1], _ROUND_BYTES)) + 1, len(size)]) if len(size) else [0]
        for start, end in zip(cuts, cuts[1:]):
            part = table.slice(start, end - start)
            yield part, Links(*(_lists(part[side]) for side in "ab"), *lengths)

    def count(key, table):
        """In how many documents of the chunk each pair is linked."""
        parts = [links.pairs.group_by(["doc", "pair"], use_threads=False).aggregate([])
                 .group_by("pair", use_threads=False).aggregate([([], "count_all")]) for _, links in linked(table)]
        counts = pa.concat_tables(parts).group_by("pair", use_threads=False).aggregate([("count_all", "sum")])
        return pa.table({"chunk": pa.array(np.full(len(counts), key[0].as_py())), "pair": counts["pair"],
                         "docs": counts["count_all_sum"].cast(pa.int64())})

    def weigh(table, totals):
        order = np.argsort(np.asarray(totals["pair"]))
        pair, held_by, best = (np.asarray(totals[c])[order] for c in ("pair", "docs", "best"))
        out = [schema.empty_table()]
        for part, links in linked(table):
            at = np.searchsorted(pair, np.asarray(links.pairs["pair"]))
            counts = [pc.list_value_length(links.a), pc.list_value_length(links.b), np.bincount(links.group_doc, minlength=len(part)),
                      links.per_document(), links.per_document(best[at]), links.per_document(held_by[at])]
            out.append(pa.table([part["doc_id"], *(pa.array(np.asarray(c), pa.int64()) for c in counts), links.groups()], schema=schema))
        return pa.concat_tables(out)

    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", *_COUNTS)] + [("groups", pa.string())])
    by_chunk = rows.mapInArrow(tokenise, _TOKENS).groupBy("chunk")
    counts = by_chunk.applyInArrow(count, "chunk long, pair long, docs long")
    totals = counts.groupBy("pair").agg(F.sum("docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))  # at most a vocabulary of partners
    totals = totals.select("pair", "docs", (F.col("docs") == most).alias("best"))
    answers = counts.select("chunk", "pair").join(totals, "pair")
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        weigh, f"doc_id long, {', '.join(f'{name} long' for name in _COUNTS)}, groups string")
