"""Rebuild conversations from messages that quote one another.

Quoted lines start with one ``>`` per level.  Each is normalised, hashed and
joined to the earliest message that wrote it; the message most of the shallowest
quotes come from is the one replied to.  The replies form trees, returned in
order and without the quotes.

Messages are read once: what is kept for linking is a hash, a level and a
length for each line.  Trees are followed by ids alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.storage import stored

_QUOTE = r"^[\s>]*>"


def _normalised(line: Column) -> Column:
    """The line without quote marks, case, punctuation and repeated spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _QUOTE, "")), r"[^\p{L}\p{N}]+", " "))


def without_quotes(text: Column) -> Column:
    """The text's own lines, without blank ones at either end."""
    own = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(_QUOTE))
    return F.regexp_replace(F.regexp_replace(F.array_join(own, "\n"), r"(?<!\s)\s+$", ""), r"^\s*\n", "")


def link_replies(lines: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of each message that quotes an earlier one of its ``scope``.

    ``lines`` has id, sent, scope, and the passage, level and size of each
    line.  A line that several messages wrote counts for the earliest of them,
    so a common line is one row of the join, however many messages hold it.
    """
    wrote = lines.where("level = 0").groupBy("scope", "passage").agg(F.min(F.struct("sent", "id")).alias("source"))
    quoted = lines.where("level > 0").select("scope", "passage", "id", "sent", "level", "size")
    found = quoted.join(wrote, ["scope", "passage"]).where(F.struct("sent", "id") > F.col("source"))
    votes = found.groupBy("id", "level", "source").agg(F.sum("size").alias("size"))
    best = F.max(F.struct(-F.col("level"), "size", "source"))
    return votes.groupBy("id").agg(best.alias("best")).select("id", F.col("best.source.id").alias("parent"))


def _numbered(placed: DataFrame) -> DataFrame:
    """Add ``position``, the place in the conversation by time, without sorting a conversation in one task.

    Ranges of rows are numbered on their own; each starts after the rows that earlier ranges hold of the conversation.
    """
    ranges = stored(placed.repartitionByRange("conversation", "sent", "id").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("conversation").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = ranges.groupBy("conversation", "range").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("conversation", "range").orderBy("sent", "id"))
    return ranges.withColumn("place", within).join(held, ["conversation", "range"]) \
        .withColumn("position", F.col("before") + F.col("place"))


def conversations(messages: DataFrame, message_id: str = "message_id", sent: str = "sent", text: str = "text",
                  within: Sequence[str] = ()) -> DataFrame:
    """Each message with its ``conversation`` (first message), ``parent``, ``depth`` and ``position``.

    Sorting a conversation by ``position`` (from 1) puts every reply after the
    message it answers.  The text loses its quotes.  Messages are linked only
    if they agree on the ``within`` columns.  Those that quote nothing known
    start a conversation of their own, as do those with a null id (whose new
    columns are null).  ``sent`` orders messages, ties by id.  Rows that share an
    id are one message, sent at the earliest of their times.  Input columns of
    the new names are replaced.
    """
    new = ["conversation", "parent", "depth", "position"]
    kept = [c for c in messages.columns if c not in new]
    marks = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 0), r"\s", ""))
    words = F.transform(F.split(text, "\n"), lambda line: F.struct(marks(line).alias("level"), _normalised(line).alias("words")))
    words = F.filter(words, lambda line: line["words"] != "")
    rows = messages.select(
        F.struct(*[(without_quotes(F.col(f"`{c}`")) if c == text else F.col(f"`{c}`")).alias(c) for c in kept]).alias("row"),
        F.col(message_id).alias("id"), F.col(sent).alias("sent"), F.xxhash64(F.lit(0), *within).alias("scope"), words.alias("lines"))
    rows = stored(rows.select("row", "id", "sent", "scope", F.transform("lines", lambda x: F.xxhash64(x["words"])).alias("passages"),
                              F.transform("lines", lambda x: x["level"]).alias("levels"),
                              F.transform("lines", lambda x: F.length(x["words"])).alias("sizes")))
    ids = rows.where("id is not null").groupBy("id").agg(F.min("sent").alias("sent"))
    lines = rows.where("id is not null").select("id", "sent", "scope", F.inline(F.arrays_zip(
        F.col("passages").alias("passage"), F.col("levels").alias("level"), F.col("sizes").alias("size"))))
    # ``up`` is the furthest known message above, ``depth`` steps away; each round doubles the steps.
    above = stored(ids.join(link_replies(lines), "id", "left").select(
        "id", "sent", "parent", F.coalesce("parent", "id").alias("up"), F.col("parent").isNotNull().cast("int").alias("depth")))
    while True:
        upper = above.where("depth > 0").select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        further = above.join(upper, "up", "left")
        if further.where("next is not null").isEmpty():
            break
        above = stored(further.select("id", "sent", "parent", F.coalesce("next", "up").alias("up"),
                                      (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
    placed = _numbered(above.withColumnRenamed("up", "conversation")).select("id", F.struct(*new).alias("place"))
    return rows.select("row", "id").join(placed, "id", "left").select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], *[F.col(f"place.{c}").alias(c) for c in new])
