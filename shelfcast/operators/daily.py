"""The cleaned daily series values and weekly prices most analyses start from.

Daily values: one value per (series id, day label) of the daily sales whose id
is known and whose day is in the calendar.  The value is the largest reported
non-NULL unit count of the pair, raised to 0 when negative, and 0 when every
report is NULL.  Hierarchy keys come from the id (``<item>_<store>``), so a
raw row with a dirty store label or a mismatched item id cannot split a
series, and the per-pair reduction needs only an integer maximum, which
Spark combines in a hash aggregate before the shuffle.

Weekly price: per (store, item, week) the smallest positive shelf price;
keys with no positive price have no weekly price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import cat_of_dept, dept_of_item, item_of_id, state_of_store, store_of_id
from shelfcast.operators.relational import bounded_broadcast, spread_by

CALENDAR_ATTRS = ("date", "wm_yr_wk", "weekday", "wday", "month", "year",
                  "event_name_1", "event_name_2", "snap_CA", "snap_TX", "snap_WI")


def daily_values(sales: DataFrame, calendar: DataFrame, by_series: bool = False,
                 calendar_attrs=CALENDAR_ATTRS, by_item: bool = False) -> DataFrame:
    """One cleaned value per (id, day), with hierarchy keys and calendar attributes.

    Columns: id, item_id, store_id, state_id, dept_id, cat_id, day, sales and
    the requested calendar attributes.  The calendar is small and bounded
    (one row per day), so it is broadcast after a size check and both the
    day filter and the attribute lookup run map-side.  With ``by_series`` the
    rows are hash-partitioned by id before the per-pair reduction, so a later
    window or aggregation by id reuses that partitioning instead of shuffling
    again; with ``by_item`` all series of an item come together in the same way.
    The number of partitions follows the number of sales rows, and a
    series holds at most one value per day, so no task outgrows its memory.
    """
    cal = bounded_broadcast(calendar.select(F.col("d").alias("day"), *calendar_attrs))
    rows = (sales.where(F.col("id").isNotNull())
            .select("id", "day", "sales")
            .join(cal.select("day"), "day", "left_semi"))
    if by_item:
        rows = spread_by(rows.withColumn("item_id", item_of_id("id")), ["item_id"], sales.count())
        per_pair = rows.groupBy("item_id", "id", "day").agg(F.max("sales").alias("_max_sales"))
    else:
        if by_series:
            rows = spread_by(rows, ["id"], sales.count())
        per_pair = rows.groupBy("id", "day").agg(F.max("sales").alias("_max_sales")) \
            .withColumn("item_id", item_of_id("id"))
    value = F.greatest(F.coalesce(F.col("_max_sales"), F.lit(0)), F.lit(0)).cast("int")
    store = store_of_id("id", "item_id")
    dept = dept_of_item("item_id")
    keyed = per_pair.select(
        "id", "item_id",
        store.alias("store_id"),
        state_of_store(store).alias("state_id"),
        dept.alias("dept_id"),
        cat_of_dept(dept).alias("cat_id"),
        "day",
        value.alias("sales"),
    )
    return keyed.join(cal, "day", "inner").select(
        "id", "item_id", "store_id", "state_id", "dept_id", "cat_id", "day", "sales",
        *calendar_attrs)


def weekly_prices(prices: DataFrame) -> DataFrame:
    """Smallest positive price per (store_id, item_id, wm_yr_wk), as ``price``."""
    return (prices.where(F.col("sell_price") > 0)
            .groupBy("store_id", "item_id", "wm_yr_wk")
            .agg(F.min("sell_price").alias("price")))


def with_weekly_price(values: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price``, the weekly price of each daily value's store, item and week (NULL if none).

    Each series' prices travel as one map by week, under the series id.  So
    values that are already partitioned by series stay where they are.
    """
    series = F.concat("item_id", F.lit("_"), "store_id")
    listed = prices.where((F.col("sell_price") > 0) & F.col("wm_yr_wk").isNotNull() & (item_of_id(series) == F.col("item_id"))) \
        .select(series.alias("id"), "wm_yr_wk", "sell_price").repartition("id")
    by_week = listed.groupBy("id", "wm_yr_wk").agg(F.min("sell_price").alias("price")) \
        .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", "price"))).alias("_prices"))
    return values.join(by_week.hint("shuffle_hash"), "id", "left") \
        .select(*values.columns, F.try_element_at("_prices", F.col("wm_yr_wk")).alias("price"))


def recorded_dates(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """The id and date of every row behind a daily value, repeats included.

    Enough for jobs that ask only when a series was recorded: it needs no
    shuffle and does not read the units.
    """
    cal = bounded_broadcast(calendar.select(F.col("d").alias("day"), "date"))
    return sales.where(F.col("id").isNotNull()).select("id", "day").join(cal, "day", "inner").select("id", "date")


def latest_value_date(sales: DataFrame, calendar: DataFrame):
    """The latest date that has a daily value, as a scalar-subquery column.

    Equal to the maximum date of :func:`daily_values`, but computed from the
    raw rows with a map-side partial maximum, so it needs no shuffle of the
    sales and no second per-pair reduction.
    """
    return recorded_dates(sales, calendar).select(F.max("date")).scalar()
