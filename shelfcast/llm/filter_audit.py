"""How filters that run one after another interact, over every order they could run in.

A document is reduced to the set of filters that it fails.  Between no filter
and all of them lies the lattice of filter sets; an edge adds one filter to a
set, and the documents removed there fail that filter and none of the set.
The number of orders through an edge is the number of ways to reach its set
times the number of ways to go on from its end.  Weighting the removals with
it gives each filter's Shapley value, and following one order along the edges
gives its steps.  So documents are counted once, not once for each order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FILTERS = 8


def with_earlier_copy(docs: DataFrame, content: str = "content", doc_id: str = "doc_id") -> DataFrame:
    """Add ``earlier_copy``: whether a row with a smaller id has the same ``content``, such as a digest of the text.

    A null id counts as larger than all others.  The smallest ids are found by
    sums within tasks, and joined back on content and id, so a text that a
    third of all rows share meets in no single task.
    """
    rows = docs.withColumn("_last", F.col(doc_id).isNull()).withColumn("_id", F.coalesce(F.col(doc_id), F.lit(0)))
    first = rows.groupBy(content).agg(F.min(F.struct("_last", "_id")).alias("_first"))
    first = first.select(content, "_first.*", F.lit(False).alias("earlier_copy"))
    return rows.join(first, [content, "_last", "_id"], "left").drop("_last", "_id") \
        .withColumn("earlier_copy", F.coalesce("earlier_copy", F.lit(True)))


def path_counts(filters: int) -> tuple[dict[int, int], dict[int, int]]:
    """For every set of filters (as bits): the orders that reach it, and those that lead on from it."""
    full = (1 << filters) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ (1 << i)] for i in range(filters) if state >> i & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | (1 << i)] for i in range(filters) if not state >> i & 1)
    return reaching, leaving


def audit(docs: DataFrame, part: Column, failures: Mapping[str, Column], lost: Mapping[str, Column]) -> DataFrame:
    """One row for each ``part``, order of the filters and step in it.

    ``failures`` has the condition under which a document fails each filter,
    under a one-letter name, and ``lost`` conditions to count among the removed
    documents.  A condition that is null does not hold; a null part is an empty
    text.  Columns: part, filter_order, step, kept and removed by the step,
    redundant (failing the filter, but removed before), unique_fails (failing
    no other filter), the counts of ``lost``, and shapley, the filter's removals
    summed over all orders.  Without documents there are no rows.
    """
    letters = list(failures)
    if not 0 < len(letters) <= MOST_FILTERS:
        raise ValueError(f"expected 1 to {MOST_FILTERS} filters, since orders multiply with each")
    spark, filters = docs.sparkSession, range(len(letters))
    holds = {name: F.coalesce(c, F.lit(False)).cast("long") for name, c in {**failures, **lost}.items()}
    failed = sum((holds[name] * (1 << i) for i, name in enumerate(letters)), F.lit(0))
    cells = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                        *[holds[name].alias(name) for name in lost])
    cells = cells.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), *[F.sum(name).alias(name) for name in lost])

    reaching, leaving = path_counts(len(letters))
    edges = spark.createDataFrame(
        [(state, 1 << i, reaching[state] * leaving[state | 1 << i]) for state in reaching for i in filters if not state >> i & 1],
        "state long, filter long, orders long")
    steps = spark.createDataFrame(
        [("".join(letters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), 1 << order[step])
         for order in permutations(filters) for step in filters],
        "filter_order string, step int, state long, filter long")

    # A part has at most as many cells as there are sets of filters, so all of this is small.
    failing, before = F.col("failed").bitwiseAND(F.col("filter")) != 0, F.col("failed").bitwiseAND(F.col("state")) != 0
    removed = failing & ~before
    sums = {"kept": (~failing & ~before, "n"), "removed": (removed, "n"), "redundant": (failing & before, "n"),
            "unique_fails": (F.col("failed") == F.col("filter"), "n"), **{name: (removed, name) for name in lost}}
    counted = (cells.withColumn("state", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(reaching)).cast("long"))))
               .join(F.broadcast(edges), "state").groupBy("part", "state", "filter")
               .agg(*[F.sum(F.when(holds, F.col(of)).otherwise(0)).alias(name) for name, (holds, of) in sums.items()],
                    F.sum(F.when(removed, F.col("n") * F.col("orders")).otherwise(0)).alias("weighted")))
    shapley = counted.groupBy("part", "filter").agg(F.sum("weighted").alias("shapley"))
    return (counted.join(F.broadcast(steps), ["state", "filter"]).join(shapley, ["part", "filter"])
            .select("part", "filter_order", "step", *sums, "shapley"))
