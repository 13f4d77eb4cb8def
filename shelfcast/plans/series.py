"""Per-series jobs: life cycle, zero runs, demand patterns, rolling features.

These jobs window or aggregate by series id.  They read the daily values
hash-partitioned by id (``by_series=True``), so the per-pair reduction, the
series windows and the per-series aggregations share one shuffle.  A series
holds at most one value per day, so no window partition outgrows the
length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_event_day
from shelfcast.operators.daily import daily_values, latest_value_date, recorded_dates, weekly_prices, with_weekly_price
from shelfcast.plans.analytics import state_snap_flag
from shelfcast.sources.tables import read_calendar, read_prices, read_sales
from shelfcast.storage import table_path


def _values(spark: SparkSession, directory: str) -> DataFrame:
    return daily_values(read_sales(spark, directory), read_calendar(spark, directory), by_series=True)


def _day_number(col: str = "date"):
    return F.unix_date(F.col(col))


def series_lifecycle(spark: SparkSession, directory: str) -> DataFrame:
    """First and last recorded day and sale, days recorded and sold, and units per series."""
    v = _values(spark, directory)
    sold = F.col("sales") > 0
    return v.groupBy("id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min(F.when(sold, F.col("date"))).alias("first_sale_date"),
        F.max(F.when(sold, F.col("date"))).alias("last_sale_date"),
        F.count(F.lit(1)).alias("n_days"), F.count(F.when(sold, 1)).alias("selling_days"),
        F.sum("sales").alias("units"))


def discontinued_series(spark: SparkSession, directory: str, silent_days: int = 28) -> DataFrame:
    """Series whose last value is more than ``silent_days`` before the history end."""
    sales, calendar = read_sales(spark, directory), read_calendar(spark, directory)
    end = latest_value_date(sales, calendar)
    last = recorded_dates(sales, calendar).groupBy("id").agg(F.max("date").alias("last_date"))
    silent = F.datediff(end, F.col("last_date"))
    return last.select("id", "last_date", silent.cast("int").alias("days_silent")) \
        .where(F.col("days_silent") > silent_days)


def zero_runs(values: DataFrame) -> DataFrame:
    """Maximal runs of 0 values on consecutive dates per series (gaps-and-islands).

    Among a series' zero values ordered by date, ``day - row_number`` is
    constant exactly along a run of consecutive dates; a positive value or a
    missing date changes it.  Output: id, start_date, end_date, length.
    """
    zeros = values.where(F.col("sales") == 0)
    rn = F.row_number().over(Window.partitionBy("id").orderBy("date"))
    keyed = zeros.withColumn("_run", _day_number() - rn)
    return keyed.groupBy("id", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("length")).drop("_run")


def zero_sales_streaks(spark: SparkSession, directory: str) -> DataFrame:
    """Longest zero run (earliest if tied) and the run in progress at each series' end.

    One ordered window per series numbers the runs: a positive value or a
    missing date starts a new group, so the zero values of a group form one
    run.  Both aggregations below group by id (first with the run number), so
    they reuse the window's partitioning and the job shuffles the data once.
    """
    v = _values(spark, directory)
    w = Window.partitionBy("id").orderBy("date")
    step = F.datediff(F.col("date"), F.lag("date").over(w))
    brk = (F.col("sales") != 0) | step.isNull() | (step != 1)
    grouped = v.select("id", "date", "sales",
                       F.sum(brk.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_g"),
                       F.max("date").over(Window.partitionBy("id")).alias("_last"))
    zero = F.col("sales") == 0
    runs = grouped.groupBy("id", "_g").agg(
        F.count(F.when(zero, 1)).cast("int").alias("length"),
        F.min(F.when(zero, F.col("date"))).alias("start_date"),
        F.max(F.when(zero, F.col("date"))).alias("end_date"),
        F.max("_last").alias("_last"))
    is_run = F.col("length") > 0
    per_id = runs.groupBy("id").agg(
        F.min(F.when(is_run, F.struct((-F.col("length")).alias("neg"), "start_date", "end_date"))).alias("_best"),
        F.max(F.when(is_run & (F.col("end_date") == F.col("_last")), F.col("length"))).alias("_current"))
    return per_id.select(
        "id",
        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("int").alias("longest_run"),
        F.col("_best.start_date").alias("longest_start"),
        F.col("_best.end_date").alias("longest_end"),
        F.coalesce(F.col("_current"), F.lit(0)).cast("int").alias("current_run"))


def intermittency_profile(spark: SparkSession, directory: str,
                          adi_cut: float = 1.32, cv2_cut: float = 0.49) -> DataFrame:
    """Demand pattern per series from the average inter-demand interval and size variability.

    Uses the values from the first sale onward; series that never sell are
    left out.  adi = values / selling values; cv2 = (population std / mean)^2
    of the selling values.
    """
    v = _values(spark, directory)
    first_sale = F.min(F.when(F.col("sales") > 0, F.col("date"))).over(Window.partitionBy("id"))
    live = v.withColumn("_first", first_sale).where(F.col("date") >= F.col("_first"))
    pos = F.when(F.col("sales") > 0, F.col("sales"))
    agg = live.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(pos).alias("_np"),
        F.avg(pos).alias("_mean"), F.stddev_pop(pos).alias("_std"))
    adi = F.col("_n") / F.col("_np")
    cv2 = F.pow(F.col("_std") / F.col("_mean"), 2)
    out = agg.select("id", adi.alias("adi"), cv2.alias("cv2"))
    smooth_adi = F.col("adi") < adi_cut
    low_cv = F.col("cv2") < cv2_cut
    pattern = (F.when(smooth_adi & low_cv, "smooth").when(smooth_adi, "erratic")
               .when(low_cv, "intermittent").otherwise("lumpy"))
    return out.withColumn("pattern", pattern)


def stockout_candidates(spark: SparkSession, directory: str, min_days: int = 14,
                        min_mean: float = 1.0) -> DataFrame:
    """Zero runs of at least ``min_days`` in series selling ``min_mean`` units a day on average,
    with a shelf price in every week of the run (the item was listed but did not sell)."""
    v = _values(spark, directory)
    prices = weekly_prices(read_prices(spark, directory))
    mean = F.avg("sales").over(Window.partitionBy("id"))
    v = v.withColumn("mean_units", mean)
    flagged = v.join(prices.select("store_id", "item_id", "wm_yr_wk", F.lit(1).alias("_priced")),
                     ["store_id", "item_id", "wm_yr_wk"], "left")
    zeros = flagged.where((F.col("sales") == 0) & (F.col("mean_units") >= min_mean))
    rn = F.row_number().over(Window.partitionBy("id").orderBy("date"))
    runs = (zeros.withColumn("_run", _day_number() - rn)
            .groupBy("id", "_run").agg(
                F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                F.count(F.lit(1)).cast("int").alias("length"),
                F.min(F.coalesce(F.col("_priced"), F.lit(0))).alias("_all_priced"),
                F.first("mean_units").alias("mean_units")))
    return runs.where((F.col("length") >= min_days) & (F.col("_all_priced") == 1)) \
        .select("id", "start_date", "end_date", "length", "mean_units")


def rolling_sales_features(spark: SparkSession, directory: str) -> DataFrame:
    """Trailing 7- and 28-day means and 28-day sample spread of each series' values."""
    v = _values(spark, directory)
    day = _day_number()
    w7 = Window.partitionBy("id").orderBy(day).rangeBetween(-6, 0)
    w28 = Window.partitionBy("id").orderBy(day).rangeBetween(-27, 0)
    return v.select("id", "date", "sales",
                    F.avg("sales").over(w7).alias("roll_mean_7"),
                    F.avg("sales").over(w28).alias("roll_mean_28"),
                    F.stddev_samp("sales").over(w28).alias("roll_std_28"))


def sales_anomaly_flags(spark: SparkSession, directory: str, min_history: int = 14,
                        z_limit: float = 4.0) -> DataFrame:
    """Series-days more than ``z_limit`` sample deviations from the previous 28 days' mean."""
    v = _values(spark, directory)
    w = Window.partitionBy("id").orderBy(_day_number()).rangeBetween(-28, -1)
    s = v.select("id", "date", "sales", F.count("sales").over(w).alias("_n"),
                 F.avg("sales").over(w).alias("mean_28"), F.stddev_samp("sales").over(w).alias("std_28"))
    s = s.where(F.col("_n") >= min_history)
    z = (F.col("sales") - F.col("mean_28")) / F.col("std_28")
    return s.select("id", "date", "sales", "mean_28", "std_28", z.alias("z")) \
        .where((F.col("std_28") > 0) & (F.abs(F.col("z")) > z_limit))


TRAINING_COLUMNS = ("id", "date", "sales", "lag_7", "lag_28", "mean_28", "price", "wday", "month",
                    "is_event", "snap")


def feature_matrix(values: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per series-day: label, date-based lags, trailing mean, price and calendar features.

    Only strictly earlier dates feed the lags and the mean.  Keeps store_id
    for partitioned storage.
    """
    day = _day_number()
    w = Window.partitionBy("id").orderBy(day)
    f = values.select(
        "id", "store_id", "item_id", "wm_yr_wk", "date", "sales",
        F.max("sales").over(w.rangeBetween(-7, -7)).alias("lag_7"),
        F.max("sales").over(w.rangeBetween(-28, -28)).alias("lag_28"),
        F.avg("sales").over(w.rangeBetween(-28, -1)).alias("mean_28"),
        "wday", "month",
        is_event_day().cast("int").alias("is_event"),
        state_snap_flag().alias("snap"))
    return with_weekly_price(f, prices).select(*TRAINING_COLUMNS, "store_id")


def training_feature_matrix(spark: SparkSession, directory: str, output: str | None = None) -> DataFrame:
    """Entry point: the training feature table, stored partitioned by store."""
    f = feature_matrix(_values(spark, directory), read_prices(spark, directory))
    out = output or table_path(spark, "training_feature_matrix", directory)
    # The rebalance hint groups rows by store for the partitioned write, and
    # adaptive execution splits a large store over several tasks.
    f.hint("rebalance", "store_id").write.mode("overwrite").partitionBy("store_id").parquet(out)
    return spark.read.parquet(out).select(*TRAINING_COLUMNS)


def price_forward_fill(spark: SparkSession, directory: str) -> DataFrame:
    """As-of join: each daily value gets the latest weekly price at or before its week.

    Weekly prices and daily values of the same store and item are unioned and
    ordered by week, prices before values within a week; a running
    ``last(..., ignorenulls)`` then carries the latest price forward.  This is
    one sort per (store, item) series instead of a range join.
    """
    v = _values(spark, directory).select("id", "store_id", "item_id", "wm_yr_wk", "date", "sales")
    p = weekly_prices(read_prices(spark, directory))
    rows = v.select("id", "store_id", "item_id", "wm_yr_wk", "date", "sales",
                    F.lit(1).alias("_kind"), F.lit(None).cast("struct<week:int,price:double>").alias("_p"))
    prow = p.select(F.lit(None).cast("string").alias("id"), "store_id", "item_id", "wm_yr_wk",
                    F.lit(None).cast("date").alias("date"), F.lit(None).cast("int").alias("sales"),
                    F.lit(0).alias("_kind"),
                    F.struct(F.col("wm_yr_wk").alias("week"), F.col("price")).alias("_p"))
    w = (Window.partitionBy("store_id", "item_id").orderBy("wm_yr_wk", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = rows.unionByName(prow).withColumn("_last", F.last("_p", ignorenulls=True).over(w))
    return filled.where(F.col("_kind") == 1).select(
        "id", "date", "sales", F.col("_last.week").alias("price_week"), F.col("_last.price").alias("price"))


DAILY_TABLE_COLUMNS = ("id", "item_id", "store_id", "state_id", "dept_id", "cat_id", "day", "sales",
                       "date", "wm_yr_wk")


def daily_values_table(spark: SparkSession, directory: str, output: str | None = None) -> DataFrame:
    """Entry point: publish the cleaned daily values as a table partitioned by store.

    Downstream jobs can read this table instead of repeating the per-pair
    reduction.  The rebalance hint groups rows by store for the write, and
    adaptive execution splits a large store over several tasks.
    """
    v = daily_values(read_sales(spark, directory), read_calendar(spark, directory)) \
        .select(*DAILY_TABLE_COLUMNS)
    out = output or table_path(spark, "daily_values_table", directory)
    v.hint("rebalance", "store_id").write.mode("overwrite").partitionBy("store_id").parquet(out)
    return spark.read.parquet(out).select(*DAILY_TABLE_COLUMNS)
