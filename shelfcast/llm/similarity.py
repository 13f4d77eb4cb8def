"""Group documents whose sets of word n-grams are similar, for any way to find and check candidates.

1. Every set gets some keys, made so that similar sets share several of them.
   A set is tied to the smallest set that holds the same key.
2. What the ties connect is a family.  A family's sets are compared in blocks
   of bounded size.  Each block also holds the same few pivots, so that a
   cluster spread over many blocks comes together without comparing them.
3. Where a large family is still apart, the sets outside its largest group are
   compared with all others.  This makes the result exact, and costs little
   where one group holds most of the family.

Identical sets count as one throughout.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm import exchange, hashing
from shelfcast.llm.components import connected
from shelfcast.storage import stored

BLOCK = 500
PIVOTS = 20


class ShingleSets:
    """The n-gram sets of a slice: hashes in order, the document of each, and sizes and ids of the sets."""

    def __init__(self, part: hashing.Slice, ngram: int):
        starts, ends, doc = part.words()
        words = hashing.RangeHash(hashing.word_hash(part.data, starts, ends, lower=True))
        count = np.bincount(doc, minlength=len(part))
        first = np.cumsum(count) - count
        grams, of = words.windows(ngram), doc[: max(0, len(doc) - ngram + 1)]
        inside = of == doc[len(doc) - len(of) :]
        short = np.flatnonzero((count > 0) & (count < ngram))
        grams = np.concatenate([grams[inside], words.of(first[short], first[short] + count[short])])
        of = np.concatenate([of[inside], short])
        order = np.lexsort((grams, of))
        grams, of = grams[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
        self.grams, self.of = grams[new], of[new]
        self.size = np.bincount(self.of, minlength=len(part))
        self.first = np.cumsum(self.size) - self.size
        total = np.concatenate(([0], np.cumsum(hashing.mix(self.grams ^ np.uint64(0x5BD1E995)), dtype=np.uint64))).astype(np.uint64)
        total = total[self.first + self.size] - total[self.first]
        self.id = hashing.mix(total + self.size.astype(np.uint64)).astype(np.int64)


class Method(Protocol):
    """How to find sets that may be similar, and how to tell whether they are."""

    ngram: int
    #: How much of the keys that similar sets share may go to weak ties, up to a half; the rest to common keys.
    weak_share: float

    def keys(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the sets, and the document of each key."""

    def least_shared(self, size: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """How many keys sets of the given sizes and numbers of keys share at least with every similar set."""

    def links(self, one: list[np.ndarray], other: list[np.ndarray] | None) -> list[tuple[int, int]]:
        """Similar pairs that join the sets as all similar pairs would, as numbers in ``one + other``.

        With ``other``, only pairs between the two lists matter.
        """


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _ties(sets: ShingleSets, method: Method, answers: exchange.Answers) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may have a similar set, each with the smallest sets that share its keys.

    Similar sets share at least n keys.  Of these, each may ignore its most
    common ones, so that a passage that many documents hold does not tie them
    all, and the ties that rest on the fewest keys, as long as one is left.
    """
    keys, doc = method.keys(sets)
    count, common = np.bincount(doc, minlength=len(sets.size)), answers.entries(keys)
    least = method.least_shared(sets.size, count)
    weak = ((least - 1) * method.weak_share).astype(np.int64)
    order = np.lexsort((keys, common, doc))
    keys, doc, common = keys[order], doc[order], common[order]
    rank = np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
    enough = np.bincount(doc[common > 0], minlength=len(count)) >= least
    keep = (common > 0) & enough[doc] & (rank <= (count - least + 2 * weak)[doc])
    doc, owner = doc[keep], answers.first_owner(keys[keep])
    order = np.lexsort((owner, doc))
    doc, owner = doc[order], owner[order]
    firsts = _runs(doc, owner)
    held = np.diff(np.append(firsts, len(doc)))
    order = np.lexsort((held, doc[firsts]))
    doc, owner, held = doc[firsts][order], owner[firsts][order], held[order]
    upto, begins = np.cumsum(held), _runs(doc)
    upto -= np.repeat((upto - held)[begins], np.diff(np.append(begins, len(doc))))
    return doc[upto > weak[doc]], owner[upto > weak[doc]]


def _stars(ids: np.ndarray, pairs: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Every id that the pairs of places join to a smaller one, and the smallest it is joined to."""
    group = list(range(len(ids)))

    def leader(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, j in pairs:
        i, j = leader(i), leader(j)
        group[i if ids[i] > ids[j] else j] = j if ids[i] > ids[j] else i
    least = ids[[leader(i) for i in range(len(ids))]]
    return ids[least < ids], least[least < ids]


def _linked(members: DataFrame, sets: DataFrame, method: Method) -> DataFrame:
    """Links among the members of each ``family`` and ``task``; if ``across``, rows of side 1 are compared with those of side 0.

    A task ties each group that it finds to the smallest id ``b``, so a family
    that is not ``large`` needs nothing more.  The sets join their tasks here
    and not before, since they are most of the bytes.
    """

    def link(key, rows):
        sets, ids, side = [np.frombuffer(x.as_py(), np.uint64) for x in rows["grams"]], np.asarray(rows["id"]), np.asarray(rows["side"])
        order = np.argsort(side, kind="stable")
        one, other = ([sets[i] for i in order if side[i] == s] for s in (0, 1))
        across = key[2].as_py()
        pairs = method.links(one, other if across else None) if one and (other or not across) else []
        a, b = _stars(ids[order], pairs)
        return pa.table({"a": a, "b": b, "large": np.full(len(a), key[3].as_py())})

    members = members.select("family", "task", "across", (F.col("count") > BLOCK).alias("large"), "side", "id")
    return members.join(sets, "id").groupBy("family", "task", "across", "large").applyInArrow(link, "a long, b long, large boolean")


def _family_links(members: DataFrame, sets: DataFrame, method: Method) -> DataFrame:
    """``node`` and ``component`` of the similar sets, given the ``id`` of each ``family`` member and the ``grams`` of each id.

    The smallest node of a component may be missing.
    """
    sizes = stored(members.groupBy("family").count().where("count > 1"))
    members = members.join(sizes, "family")
    blocks = F.ceil(F.col("count") / BLOCK)
    # Ids are hashes, so about PIVOTS of them lie in this share of their range.
    pivot = (blocks > 1) & (F.col("id") / 2.0**64 + 0.5 < PIVOTS / F.col("count"))
    own = F.array(F.pmod(F.xxhash64("id"), blocks))
    task = F.explode(F.when(pivot, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(own))
    plain = members.withColumn("task", task).withColumns({"task": F.col("task").cast("string"), "across": F.lit(False), "side": F.lit(0)})
    links = stored(_linked(plain, sets, method))
    done = links.where("not large").select(F.col("a").alias("node"), F.col("b").alias("component"))
    if (sizes.agg(F.max("count")).first()[0] or 0) <= BLOCK:
        return done

    groups = connected(links.where("large"))
    large = members.where(F.col("count") > BLOCK).join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    apart = large.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("family") \
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("total")).where("total > largest.n")
    apart = apart.select("family", F.col("largest.component").alias("home"), F.ceil(F.col("largest.n") / BLOCK).alias("homes"),
                         F.ceil((F.col("total") - F.col("largest.n")) / BLOCK).alias("guests"))
    large = large.join(apart, "family").withColumn("at_home", F.col("component") == F.col("home"))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    home = large.where("at_home").withColumns({"h": F.pmod(F.xxhash64("id"), "homes"), "g": every("guests"), "side": F.lit(0)})
    guest = large.where("not at_home").withColumn("g", F.pmod(F.xxhash64("id"), "guests"))
    visit = guest.withColumns({"h": every("homes"), "side": F.lit(1)})
    visits = home.unionByName(visit).withColumns({"task": F.concat_ws("/", "h", "g"), "across": F.lit(True)})
    among = guest.withColumn("h", every("guests")).withColumns({
        "task": F.concat_ws("-", F.least("h", "g"), F.greatest("h", "g")), "across": F.col("h") != F.col("g"),
        "side": (F.col("g") > F.col("h")).cast("int")})
    found = _linked(visits.unionByName(among, allowMissingColumns=True), sets, method).select("a", "b")
    return connected(found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))).unionByName(done)


def group_similar(docs: DataFrame, method: Method, text: str = "text", doc_id: str = "doc_id",
                  columns: list[str] | None = None, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Add ``n_shingles``, the size of each document's n-gram set, and ``component_id``.

    Words are runs of bytes other than white space, with A-Z in lower case; a
    text with fewer words than an n-gram has its whole sequence as one.
    ``component_id`` is the smallest id reachable over links.  A null or blank
    text has no n-grams, is linked with nothing and keeps its own id.  Input
    columns of the new names are replaced.  ``columns`` selects which input
    columns to return (all by default); those left out, like a text that is not
    needed any more, are not stored along the way.
    """
    kept = [c for c in columns or docs.columns if c not in ("n_shingles", "component_id")]
    packed, chunks = exchange.in_chunks(docs, F.col(text), chunk_bytes)
    by_chunk = packed.groupBy("chunk")

    def rows_of(table):
        return table["row"].combine_chunks() if table["row"].num_chunks != 1 else table["row"].chunk(0)

    def send(key, table):
        keys, owners = [], []
        for part in hashing.slices(hashing.as_binary(rows_of(table).field(text))):
            sets = ShingleSets(part, method.ngram)
            found, of = method.keys(sets)
            keys.append(found)
            owners.append(sets.id[of])
        return exchange.deal(key[0].as_py(), np.concatenate(keys), np.concatenate(owners), chunks)

    def tie(key, table, answered):
        rows = rows_of(table)
        columns = [pa.StructArray.from_arrays([rows.field(c) for c in carried.names], fields=[rows.type.field(c) for c in carried.names]),
                   [], [], [], []]
        answers = exchange.Answers(answered)
        for part in hashing.slices(hashing.as_binary(rows.field(text))) if table.num_rows else ():
            sets = ShingleSets(part, method.ngram)
            doc, owner = _ties(sets, method, answers)
            owners = np.split(owner, np.searchsorted(doc, np.arange(1, len(part))))
            bounds = np.append(sets.first, len(sets.grams))
            columns[1] += sets.size.tolist()
            columns[2] += [i if n else None for i, n in zip(sets.id.tolist(), sets.size)]
            columns[3] += [o.tolist() or None for o in owners]
            columns[4] += [sets.grams[a:b].tobytes() if len(o) else None for o, a, b in zip(owners, bounds, bounds[1:])]
        return pa.table([columns[0], *(pa.array(c, t) for c, t in zip(
            columns[1:], (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())))],
            ["row", "n_shingles", "id", "ties", "grams"])

    answered = exchange.shared_keys(by_chunk.applyInArrow(send, exchange.SENT), counted=True)
    carried = T.StructType([packed.schema["row"].dataType[c] for c in dict.fromkeys([*kept, doc_id])])
    narrow = T.StructType([T.StructField("row", carried), T.StructField("n_shingles", T.LongType()), T.StructField("id", T.LongType()),
                           T.StructField("ties", T.ArrayType(T.LongType())), T.StructField("grams", T.BinaryType())])
    rows = stored(by_chunk.cogroup(answered.groupBy("chunk")).applyInArrow(tie, narrow))

    families = connected(rows.select(F.col("id").alias("a"), F.explode("ties").alias("b")))
    sets = rows.where("grams is not null").groupBy("id").agg(F.first("grams").alias("grams"))
    members = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    groups = _family_links(members, sets, method).withColumnRenamed("node", "id")

    # Only ids are regrouped; the whole rows, which may hold texts, join once.
    first = rows.where("id is not null").groupBy("id").agg(F.min(f"row.`{doc_id}`").alias("first")).join(groups, "id", "left")
    group = F.coalesce("component", "id")
    named = first.select("id", F.min("first").over(Window.partitionBy(group)).alias("component_id"))
    return rows.drop("ties", "grams").join(named, "id", "left").select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], "n_shingles",
        F.coalesce("component_id", F.col(f"row.`{doc_id}`")).alias("component_id"))
