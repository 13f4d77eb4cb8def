"""Shelf-price jobs: validity intervals, outliers, promotions, indices and list quality.

Price windows run per (store, item) series of weekly prices, a few hundred
rows each.  Item-level statistics (medians) are aggregated and joined back
rather than windowed, so an item sold in many stores is combined partially
per task instead of being held whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import dept_of_item
from shelfcast.operators.daily import daily_values, weekly_prices
from shelfcast.operators.relational import bounded_broadcast, spread_by
from shelfcast.plans.quality import calendar_events
from shelfcast.sources.tables import read_calendar, read_prices, read_sales
from shelfcast.storage import table_path

SERIES = ("store_id", "item_id")


def _weekly(spark: SparkSession, directory: str) -> DataFrame:
    return weekly_prices(read_prices(spark, directory))


def validity_intervals(weekly: DataFrame) -> DataFrame:
    """Runs of unchanged price per series, in week order; missing weeks do not break a run."""
    w = Window.partitionBy(*SERIES).orderBy("wm_yr_wk")
    change = F.coalesce((F.col("price") != F.lag("price").over(w)).cast("int"), F.lit(1))
    runs = weekly.withColumn("_run", F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*SERIES, "_run").agg(
        F.min("wm_yr_wk").alias("valid_from_week"), F.max("wm_yr_wk").alias("valid_to_week"),
        F.first("price").alias("price"), F.count(F.lit(1)).alias("n_weeks")).drop("_run")


def price_validity_intervals(spark: SparkSession, directory: str, output: str | None = None) -> DataFrame:
    """Entry point: write the price interval table."""
    intervals = validity_intervals(_weekly(spark, directory))
    out = output or table_path(spark, "price_validity_intervals", directory)
    intervals.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*intervals.columns)


def price_outliers(spark: SparkSession, directory: str, factor: float = 3.0) -> DataFrame:
    """Price rows that are NULL, not positive, or more than ``factor`` away from the item median.

    The exact median per item keeps one count per distinct price, so its
    memory grows with the distinct prices of an item, not with its rows.
    """
    prices = read_prices(spark, directory)
    med = prices.where(F.col("sell_price") > 0).groupBy("item_id") \
        .agg(F.median("sell_price").alias("median_price"))
    j = prices.join(med, "item_id", "left")
    p, m = F.col("sell_price"), F.col("median_price")
    reason = (F.when(p.isNull(), "null").when(p <= 0, "not_positive")
              .when(p > factor * m, "high").when(p < m / factor, "low"))
    return j.select("store_id", "item_id", "wm_yr_wk", "sell_price", "median_price",
                    reason.alias("reason")).where(F.col("reason").isNotNull())


def promo_weeks(spark: SparkSession, directory: str, cut: float = 0.9) -> DataFrame:
    """Weeks priced below ``cut`` times both neighbouring priced weeks, with that week's units."""
    weekly = _weekly(spark, directory)
    w = Window.partitionBy(*SERIES).orderBy("wm_yr_wk")
    n = weekly.select(*SERIES, "wm_yr_wk", "price",
                      F.lag("price").over(w).alias("prev_price"), F.lead("price").over(w).alias("next_price"))
    promos = n.where((F.col("price") < cut * F.col("prev_price")) & (F.col("price") < cut * F.col("next_price")))
    values = daily_values(read_sales(spark, directory), read_calendar(spark, directory))
    units = values.groupBy(*SERIES, "wm_yr_wk").agg(F.sum("sales").alias("units"))
    j = promos.join(units, [*SERIES, "wm_yr_wk"], "left")
    return j.select(*SERIES, "wm_yr_wk", "price", "prev_price", "next_price",
                    (1 - F.col("price") / F.col("prev_price")).alias("depth"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"))


def price_index_by_store(spark: SparkSession, directory: str) -> DataFrame:
    """Weekly store price index: 100 x mean of price / the item's first price in that store."""
    weekly = _weekly(spark, directory)
    base = F.first("price").over(Window.partitionBy(*SERIES).orderBy("wm_yr_wk"))
    rel = weekly.withColumn("_rel", F.col("price") / base)
    return rel.groupBy("store_id", "wm_yr_wk").agg(
        (F.avg("_rel") * 100).alias("index"), F.count(F.lit(1)).alias("n_items"))


def cross_store_price_dispersion(spark: SparkSession, directory: str) -> DataFrame:
    """Spread of an item's weekly price across the stores pricing it that week."""
    weekly = _weekly(spark, directory)
    agg = weekly.groupBy("item_id", "wm_yr_wk").agg(
        F.count(F.lit(1)).alias("n_stores"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("std_price"))
    return agg.where(F.col("n_stores") >= 2) \
        .withColumn("spread", F.col("max_price") / F.col("min_price") - 1)


def price_change_features(spark: SparkSession, directory: str) -> DataFrame:
    """Normalised price, change from the previous priced week and distinct prices per series."""
    weekly = _weekly(spark, directory)
    whole = Window.partitionBy(*SERIES)
    ordered = whole.orderBy("wm_yr_wk")
    return weekly.select(
        *SERIES, "wm_yr_wk", "price",
        F.max("price").over(whole).alias("price_max"),
        (F.col("price") / F.max("price").over(whole)).alias("price_norm"),
        (F.col("price") / F.lag("price").over(ordered)).alias("price_momentum"),
        F.size(F.collect_set("price").over(whole)).cast("bigint").alias("n_prices"))


def price_quality_report(spark: SparkSession, directory: str) -> DataFrame:
    """Defect counts of the weekly price list, one row per check.

    Missing weeks are counted per (store, item) as calendar weeks strictly
    between its first and last priced week with no row for the pair.  The
    calendar's weeks are numbered once (the calendar is small and does not
    grow), so the count is a difference of week numbers, not a range join.
    """
    prices = read_prices(spark, directory)
    calendar = read_calendar(spark, directory)
    # Every grouped check below groups by a superset of (store, item), so one
    # shuffle by series serves them all; a series holds one row per week.
    by_series = prices.repartition(*SERIES)
    weeks = calendar.select("wm_yr_wk").distinct()
    numbered = bounded_broadcast(
        weeks.withColumn("_wn", F.row_number().over(Window.orderBy("wm_yr_wk"))))
    p = F.col("sell_price")

    def check(name: str, df: DataFrame, n) -> DataFrame:
        return df.agg(F.lit(name).alias("check"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n"))

    known = bounded_broadcast(weeks.withColumn("_known", F.lit(True)))
    counted = {"rows": F.lit(1), "null_price": F.when(p.isNull(), 1), "zero_price": F.when(p == 0, 1),
               "negative_price": F.when(p < 0, 1), "unknown_week": F.when(F.col("_known").isNull(), 1)}
    per_row = prices.join(known, "wm_yr_wk", "left").agg(*[F.count(c).alias(name) for name, c in counted.items()]).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("n")) for name in counted])))
    copies = by_series.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("_c"))
    repeated = check("repeated_row", copies, F.sum(F.col("_c") - 1))
    keys = copies.groupBy(*SERIES, "wm_yr_wk").agg(
        F.sum("_c").alias("_n"), F.countDistinct("sell_price").alias("_k"))
    conflicting = check("conflicting_key", keys, F.sum(F.when(F.col("_k") >= 2, F.col("_n"))))
    pair_weeks = by_series.select(*SERIES, "wm_yr_wk", p).join(numbered, "wm_yr_wk", "inner")
    span = pair_weeks.groupBy(*SERIES).agg(
        F.min(F.when(p.isNotNull(), F.col("_wn"))).alias("_lo"),
        F.max(F.when(p.isNotNull(), F.col("_wn"))).alias("_hi"))
    present = pair_weeks.join(span, list(SERIES)) \
        .where((F.col("_wn") > F.col("_lo")) & (F.col("_wn") < F.col("_hi"))) \
        .groupBy(*SERIES).agg(F.countDistinct("_wn").alias("_present"))
    gaps = span.where(F.col("_hi") > F.col("_lo")).join(present, list(SERIES), "left")
    missing = check("missing_week", gaps,
                    F.sum(F.col("_hi") - F.col("_lo") - 1 - F.coalesce(F.col("_present"), F.lit(0))))
    return per_row.unionByName(repeated).unionByName(conflicting).unionByName(missing)


def unpriced_series(spark: SparkSession, directory: str) -> DataFrame:
    """(store, item) pairs with sales but no price row in any week."""
    sales = read_sales(spark, directory)
    priced = read_prices(spark, directory).select(*SERIES).distinct()
    # Partitioned by series once, for the join, the distinct days and the sums.
    rows = spread_by(sales.select(*SERIES, "day", "sales"), SERIES, sales.count())
    return rows.join(priced.hint("shuffle_hash"), list(SERIES), "left_anti").groupBy(*SERIES).agg(
        F.countDistinct("day").alias("n_days"), F.sum("sales").alias("units"))


def promo_uplift(spark: SparkSession, directory: str, cut: float = 0.9) -> DataFrame:
    """Units in promotion weeks against the neighbouring priced weeks, per department.

    Weekly units are attached to the weekly prices once; a single window per
    series then finds promotion weeks (priced below ``cut`` times both
    neighbouring priced weeks) together with the neighbours' units.  The
    baseline of a promotion is the mean units of its two neighbours.
    """
    weekly = _weekly(spark, directory)
    values = daily_values(read_sales(spark, directory), read_calendar(spark, directory))
    units = values.groupBy(*SERIES, "wm_yr_wk").agg(F.sum("sales").alias("units"))
    priced = weekly.join(units, [*SERIES, "wm_yr_wk"], "left") \
        .withColumn("units", F.coalesce(F.col("units"), F.lit(0)))
    w = Window.partitionBy(*SERIES).orderBy("wm_yr_wk")
    n = priced.select("item_id", "price", "units",
                      F.lag("price").over(w).alias("_pp"), F.lead("price").over(w).alias("_np"),
                      F.lag("units").over(w).alias("_pu"), F.lead("units").over(w).alias("_nu"))
    promos = n.where((F.col("price") < cut * F.col("_pp")) & (F.col("price") < cut * F.col("_np")))
    agg = promos.groupBy(dept_of_item("item_id").alias("dept_id")).agg(
        F.count(F.lit(1)).alias("n_promos"), F.sum("units").alias("promo_units"),
        F.sum((F.col("_pu") + F.col("_nu")) / 2).alias("base_units"))
    uplift = F.when(F.col("base_units") == 0, F.lit(None)).otherwise(F.col("promo_units") / F.col("base_units"))
    return agg.withColumn("uplift", uplift)


def promo_event_overlap(spark: SparkSession, directory: str, cut: float = 0.9, shopping_days: int = 7) -> DataFrame:
    """Price promotions that run into an event's shopping period, with the number of shared days.

    A promotion is a price run below ``cut`` times both neighbouring runs; an
    event's period ends on its date.  Both are dealt into buckets of
    ``shopping_days`` days, so the overlap is an equal-key join on buckets.  A
    pair is kept in the bucket where its overlap begins, so it appears once.
    """
    calendar = read_calendar(spark, directory)
    in_order = Window.partitionBy(*SERIES).orderBy("valid_from_week")
    runs = validity_intervals(_weekly(spark, directory)).select(
        "*", F.lag("price").over(in_order).alias("_before"), F.lead("price").over(in_order).alias("_after"))
    weeks = bounded_broadcast(calendar.groupBy("wm_yr_wk").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date")))
    promos = (runs.where((F.col("price") < cut * F.col("_before")) & (F.col("price") < cut * F.col("_after")))
              .join(weeks.select(F.col("wm_yr_wk").alias("valid_from_week"), "start_date"), "valid_from_week")
              .join(weeks.select(F.col("wm_yr_wk").alias("valid_to_week"), "end_date"), "valid_to_week"))

    def bucket(date):
        return F.floor(F.unix_date(date) / shopping_days)

    def buckets(first, last):
        return F.explode(F.sequence(bucket(first), bucket(last))).alias("_bucket")

    events = calendar_events(calendar).select("event", F.col("date").alias("event_date")).distinct()
    opens = F.date_sub("event_date", shopping_days - 1)
    events = bounded_broadcast(events.select("*", opens.alias("_opens"), buckets(opens, F.col("event_date"))))
    pairs = promos.select(*SERIES, "start_date", "end_date", "price", buckets(F.col("start_date"), F.col("end_date"))).join(events, "_bucket")
    first, last = F.greatest("start_date", "_opens"), F.least("end_date", "event_date")
    return pairs.where((first <= last) & (F.col("_bucket") == bucket(first))).select(
        *SERIES, "start_date", "end_date", "price", "event", "event_date", (F.datediff(last, first) + 1).alias("overlap_days"))
