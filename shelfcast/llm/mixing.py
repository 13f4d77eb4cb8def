"""Mix documents of a source tree to target weights within a token budget.

Weights are propagated from the root to the leaves, for instance domain,
language, source.  A node that cannot fill its share, even repeated for the
allowed number of epochs, leaves the shortage to its siblings; only what these
cannot take either goes to the branches further up.  Each leaf then yields its
documents in seeded epochs, up to its number of tokens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Path = tuple[str, ...]

#: Equal ranges of an epoch's random order; only hashes and sizes of the range where a leaf's tokens end are sorted.
_RANGES = 4096
_BROADCAST_LEAVES = 100_000


def shares(amount: float, capacity: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Split ``amount`` over the leaves of the tree.

    ``capacity`` holds what each leaf can give at most, ``weights`` the weight
    of any node among its siblings (1 where it is missing).
    """
    children: dict[str, dict[Path, float]] = {}
    for path, most in capacity.items():
        children.setdefault(path[0], {})[path[1:]] = most
    room = {name: sum(leaves.values()) for name, leaves in children.items()}
    weight = {name: max(0.0, weights.get((name,), 1.0)) for name in children}
    given, left, open_ = dict.fromkeys(children, 0.0), min(amount, sum(room.values())), set(children)
    while open_ and left > 1e-6:
        total = sum(weight[c] for c in open_)
        if not total:  # only children of weight 0 have room left; they stay empty
            break
        full = {c for c in open_ if room[c] <= left * weight[c] / total}
        for child in full or open_:
            given[child] = room[child] if full else left * weight[child] / total
        left = left - sum(room[c] for c in full) if full else 0
        open_ -= full
    out = {}
    for name, leaves in children.items():
        if () in leaves:
            out[(name,)] = given[name]
        else:
            below = {path[1:]: w for path, w in weights.items() if path[:1] == (name,) and len(path) > 1}
            out |= {(name, *path): x for path, x in shares(given[name], leaves, below).items()}
    return out


def words(text: str) -> Column:
    """Number of words, the default measure of length."""
    return F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))


def mix(docs: DataFrame, levels: Sequence[str | Column], weights: Mapping[Path, float], budget: int | None = None,
        max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The documents chosen for the mix, with the ``epoch`` (from 0) of each copy.

    ``levels`` name the tree from the root down; null and empty values are one
    node.  ``budget`` is in tokens and defaults to the size of the input.  A
    leaf takes whole documents, so it exceeds its share by less than one.
    Documents without any token count as one token.  An ``epoch`` column of the
    input is replaced.  The totals per leaf are gathered on the driver: their
    number is that of the sources, not of the documents.
    """
    spark = docs.sparkSession
    names = [F.coalesce((F.col(x) if isinstance(x, str) else x).cast("string"), F.lit("")) for x in levels]
    kept = [c for c in docs.columns if c != "epoch"]
    size = F.greatest(F.coalesce(words("text") if tokens is None else tokens, F.lit(0)), F.lit(1)).cast("long")
    identity = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map" not in kind])
    rows = docs.select(F.array(*names).alias("leaf"), size.alias("size"), identity.alias("identity"),
                       F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))

    totals = {tuple(r.leaf): r.total for r in rows.groupBy("leaf").agg(F.sum("size").alias("total")).collect()}
    quota = shares(sum(totals.values()) if budget is None else budget,
                   {leaf: n * max_epochs for leaf, n in totals.items()}, weights)
    def table(rows: list, schema: str) -> DataFrame:
        """One row per leaf; broadcast unless there are very many sources."""
        made = spark.createDataFrame(rows, schema)
        return F.broadcast(made) if len(rows) <= _BROADCAST_LEAVES else made

    plan = [(list(leaf), int(q // totals[leaf]), round(q % totals[leaf])) for leaf, q in quota.items()]
    leaf, planned = "leaf array<string>, full int, rest long", rows.drop("row")
    ordered = lambda some: some.withColumn("order", F.xxhash64(F.lit(seed), "full", "identity")).withColumn(
        "range", F.pmod("order", F.lit(_RANGES)))

    # Sums per range, then per document of the last range, say after which document of the order the
    # tokens of a leaf end.  These are one row per leaf, so the documents themselves need no shuffle.
    def end(sizes: DataFrame, *by: str) -> DataFrame:
        """The row of each leaf in which its ``open`` tokens end; ``open`` becomes what they take of that row."""
        before = Window.partitionBy("leaf").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("open") - F.coalesce(F.sum("size").over(before), F.lit(0))
        return sizes.withColumn("open", left).where("open > 0 and open <= size")

    ranges = ordered(planned.join(table(plan, leaf), "leaf")).where("rest > 0").groupBy("leaf", "range", "rest").agg(F.sum("size").alias("size"))
    last = {tuple(r.leaf): (r.range, r.open) for r in end(ranges.withColumnRenamed("rest", "open"), "range").collect()}
    plan = [(path, full, *last.get(tuple(path), (None, None))) for path, full, _ in plan]
    near = ordered(planned.join(table(plan, "leaf array<string>, full int, last long, open long"), "leaf")).where("range = last")
    near = near.groupBy("leaf", "order", "identity", "open").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("equal"))
    final = {tuple(r.leaf): (r.order, r.identity, -(-r.open * r.equal // r.size)) for r in end(near, "order", "identity").collect()}
    plan = [(path, full, at, *final.get(tuple(path), (None, None, None))) for path, full, at, _ in plan]
    rows = ordered(rows.join(table(plan, "leaf array<string>, full int, last long, final long, final_identity long, wanted long"), "leaf"))

    place = F.struct(F.col("range"), F.col("order"), F.col("identity"))
    final_place = F.struct(F.col("last"), F.col("final"), F.col("final_identity"))
    at_end = F.col("last").isNotNull() & (place == final_place)
    whole = rows.where(~at_end).withColumn("more", F.col("last").isNotNull() & (place < final_place))
    equal = Window.partitionBy("leaf").orderBy("identity")  # the final document, and rows equal to it in every column
    cut = rows.where(at_end).withColumn("more", F.row_number().over(equal) <= F.col("wanted"))
    copies = F.col("full") + F.col("more").cast("int")
    chosen = whole.unionByName(cut).where(copies > 0)
    return chosen.select("row.*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch"))
