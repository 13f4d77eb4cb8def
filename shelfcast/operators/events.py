"""Rules for the sales change feed, shared by the batch and the streaming jobs.

A redelivered event repeats its whole row, so events are identified by
``event_id``.  An event is valid when its op is ``upsert`` or ``delete``, its
day label is exactly a calendar day, its store equals the store encoded in
its series id, and an upsert carries a non-negative unit count.  For each
(id, day) the winning valid event is the latest by event time, then ingest
time, then event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import store_of_id
from shelfcast.operators.relational import bounded_broadcast

WINNER_ORDER = ("event_ts", "ingest_ts", "event_id")


def with_reason(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, or NULL for a valid event.

    The calendar lookup is a broadcast left join, so it also works on a
    stream (stream-static join) and needs no shuffle.
    """
    days = bounded_broadcast(calendar.select(F.col("d").alias("_d"), F.lit(True).alias("_known")))
    j = events.join(days, events["day"] == days["_d"], "left")
    op, sales = F.col("op"), F.col("sales")
    upsert = op == "upsert"
    reason = (F.when(~F.coalesce(op.isin("upsert", "delete"), F.lit(False)), "bad_op")
              .when(F.col("_known").isNull(), "bad_day")
              .when(~F.coalesce(F.col("store_id") == store_of_id("id", "item_id"), F.lit(False)), "bad_store")
              .when(upsert & sales.isNull(), "null_sales")
              .when(upsert & (sales < 0), "negative_sales"))
    return j.withColumn("reason", reason).drop("_d", "_known")


def is_valid() -> Column:
    return F.col("reason").isNull()


def winner_struct() -> Column:
    """Struct ordered so that its maximum is the winning event of a pair."""
    return F.struct(*[F.col(c) for c in WINNER_ORDER], F.col("op"), F.col("sales"),
                    F.col("item_id"), F.col("store_id"))


def winning_events(valid: DataFrame) -> DataFrame:
    """Per (id, day): the winning event's fields and the number of distinct valid events.

    The maximum of an ordered struct is combined partially in each task, so a
    pair with many corrections sends few rows.
    Repeated copies of an event do not change the winner or the count.
    """
    agg = valid.groupBy("id", "day").agg(F.max(winner_struct()).alias("_w"),
                                         F.countDistinct("event_id").alias("n_events"))
    return agg.select("id", "day", *[F.col(f"_w.{c}").alias(c) for c in
                                     ("op", "sales", "event_id", "event_ts", "ingest_ts",
                                      "item_id", "store_id")], "n_events")


def one_per_event(events: DataFrame) -> DataFrame:
    """Keep one copy of each event id (copies are identical)."""
    return events.dropDuplicates(["event_id"])
