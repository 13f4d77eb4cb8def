"""The monthly store feature job and its building steps.

The job joins daily sales to the calendar and to weekly prices, keeps one
store, imputes prices from per-series means and aggregates by store,
department, year and month.  Two variants exist:

* ``store_monthly_features`` reproduces the original behaviour: every price
  is overwritten by its series mean, rows without a series id are dropped and
  sales are not clamped (the original cleaner discarded its result).
* ``store_monthly_features_clean`` does what the stage names say: only
  missing prices are filled, every row is kept and negative or missing sales
  count as zero.

Note for forecasting users: the series mean spans the whole history, so an
imputed price can use information from later dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.aggregation import aggregate
from shelfcast.operators.aggregation import group_mean
from shelfcast.operators.relational import (
    attach_group_stat,
    bounded_broadcast,
    drop_columns,
    first_rows,
    nested_rows,
    rename_columns,
    where_equals,
)
from shelfcast.operators.stages import (
    ClampNonNegative,
    ImputeGroupMean,
    LagFeatures,
    SpecAggregate,
)
from shelfcast.sources.tables import (
    CALENDAR_SCHEMA,
    SALES_SCHEMA,
    load_tables,
    read_calendar,
    read_prices,
    read_sales,
)
from shelfcast.sources.text import read_csv
from shelfcast.storage import table_path

PRICE_KEYS = ("store_id", "item_id", "wm_yr_wk")
ROLLUP_KEYS = ("store_id", "dept_id", "year", "month")
# The monthly measures and their aggregates, in output order.
ROLLUP_SPEC = {"sales": "sum", "sell_price": "avg", "event_name_1": "count",
               "event_name_2": "count", "snap_WI": "sum"}
ENRICHED_COLUMNS = (list(SALES_SCHEMA.names)
                    + [c for c in CALENDAR_SCHEMA.names if c != "d"] + ["sell_price"])


def join_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join calendar attributes onto each daily row by ``day = d``.

    The calendar has one row per day and does not grow with the sales, so it
    is broadcast (behind a size check) and the join needs no shuffle.
    """
    cal = bounded_broadcast(calendar.withColumnRenamed("d", "day"))
    cols = list(sales.columns) + [c for c in calendar.columns if c != "d"]
    return sales.join(cal, "day", "left").select(*cols)


def _with_price_lists(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``_prices``, the whole price list of each row's store and item by week (NULL if none).

    The price list grows with the number of series, so it is never broadcast.
    Both sides are shuffled by store and item: rows of a series stay together,
    which compresses well, and the lists are hashed, so the rows need no sort.
    """
    lists = nested_rows(prices, PRICE_KEYS[:2], PRICE_KEYS[2], "_prices")
    return rows.join(lists.hint("shuffle_hash"), list(PRICE_KEYS[:2]), "left").select(*rows.columns, "_prices")


def _with_series_price_lists(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Like :func:`_with_price_lists`, with the rows shuffled by store and series id, which must not be NULL.

    The lists are brought to the series of their item, so that what follows by
    series, like mean prices, finds the rows in place.
    """
    lists = nested_rows(prices, PRICE_KEYS[:2], PRICE_KEYS[2], "_prices")
    listed = rows.select("store_id", "id", "item_id").distinct().join(lists.hint("shuffle_hash"), list(PRICE_KEYS[:2]))
    by_item = listed.groupBy("store_id", "id").agg(F.map_from_entries(F.collect_list(F.struct("item_id", "_prices"))).alias("_items"))
    return rows.join(by_item.hint("shuffle_hash"), ["store_id", "id"], "left") \
        .select(*rows.columns, F.try_element_at("_items", F.col("item_id")).alias("_prices"))


def _pick_week(rows: DataFrame) -> DataFrame:
    """Replace ``_prices`` by the columns of its rows for the week; k rows yield k copies, none yields NULLs."""
    kept = [c for c in rows.columns if c != "_prices"]
    return rows.select(*kept, F.inline_outer(F.try_element_at("_prices", F.col(PRICE_KEYS[2]))))


def join_prices(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join weekly prices on (store_id, item_id, wm_yr_wk); unpriced rows get NULL."""
    return _pick_week(_with_price_lists(daily, prices))


def enrich_sales(sales: DataFrame, calendar: DataFrame, prices: DataFrame, by_series: bool = False) -> DataFrame:
    """The wide daily table: each sales row with its calendar attributes and its week's price.

    The calendar is attached after the shuffle, so its columns are never moved.
    With ``by_series`` every row has an id, and rows stay together by store and id.
    """
    listed = _with_series_price_lists(sales, prices) if by_series else _with_price_lists(sales, prices)
    return _pick_week(join_calendar(listed, calendar))


def monthly_rollup(daily: DataFrame, keys: Sequence[str] = ROLLUP_KEYS,
                   spec=None) -> DataFrame:
    """Per store, department, year and month: units, mean price, event-row counts, flag sum."""
    return aggregate(daily, keys, spec or ROLLUP_SPEC)


def store_monthly_pipeline(clean: bool = False, series: Sequence[str] = ("id",)) -> Pipeline:
    """The stage pipeline applied after the store filter; ``series`` are the keys of the mean prices."""
    if clean:
        stages = [ImputeGroupMean(inputCol="sell_price", keys=list(series), mode="fill"),
                  ClampNonNegative(inputCol="sales"),
                  SpecAggregate(keys=list(ROLLUP_KEYS), spec=dict(ROLLUP_SPEC))]
    else:
        stages = [ImputeGroupMean(inputCol="sell_price", keys=list(series), mode="overwrite"),
                  SpecAggregate(keys=list(ROLLUP_KEYS), spec=dict(ROLLUP_SPEC))]
    return Pipeline(stages=stages)


def store_monthly(sales: DataFrame, calendar: DataFrame, prices: DataFrame,
                  store: str | None = "WI_1", clean: bool = False, by_series: bool = False) -> DataFrame:
    """Monthly department features of one store (all stores when ``store`` is None).

    The store filter is written after the joins; Catalyst pushes it into both
    the sales and the price scan.  For all stores, mean prices are taken per
    store label and series, so every label gets what its own run would give,
    also where a series is reported under several labels.  If every row has an
    id, ``by_series`` saves one of two shuffles of the rows.
    """
    daily = enrich_sales(sales, calendar, prices, by_series)
    if store is not None:
        daily = where_equals(daily, "store_id", store)
    model = store_monthly_pipeline(clean, ["id"] if store is not None else ["store_id", "id"]).fit(daily)
    return model.transform(daily)


def _write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def store_monthly_features(spark: SparkSession, directory: str, store: str = "WI_1",
                           output: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Entry point: the original monthly job for ``store``, written as a feature table."""
    calendar, sales, prices = load_tables(spark, directory, fmt)
    result = store_monthly(sales, calendar, prices, store, clean=False)
    out = output or table_path(spark, "store_monthly_features", directory, store)
    return _write(result, out)


def store_monthly_features_clean(spark: SparkSession, directory: str, store: str = "WI_1",
                                 output: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Entry point: the corrected monthly job for ``store``, written as a feature table."""
    calendar, sales, prices = load_tables(spark, directory, fmt)
    result = store_monthly(sales, calendar, prices, store, clean=True)
    out = output or table_path(spark, "store_monthly_features_clean", directory, store)
    return _write(result, out)


def monthly_features_by_store(spark: SparkSession, directory: str,
                              output: str | None = None) -> DataFrame:
    """The corrected monthly features of every store, stored one partition per store.

    Running every store at once is the same plan as the single-store job
    without the filter: grouping keys already include the store.  The table
    is written with dynamic partition overwrite, so a rerun replaces only the
    store partitions it writes, and Spark stages each task's files and moves
    them into place only when the job commits, so a stopped run leaves no
    partial partition visible.
    """
    calendar, sales, prices = load_tables(spark, directory)
    result = store_monthly(sales, calendar, prices, None, clean=True)
    out = output or table_path(spark, "monthly_features_by_store", directory)
    # Rebalancing by store yields one file per store folder; adaptive execution
    # would split a store whose partition grew too large.
    (result.hint("rebalance", "store_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("store_id").parquet(out))
    return spark.read.parquet(out).select(*result.columns)


def monthly_features_from_csv(spark: SparkSession, calendar: str, sales: str, prices: str, store: str,
                              output: str | None = None) -> DataFrame:
    """Entry point: the original monthly job for ``store`` on three headed CSV files with inferred types."""
    tables = [read_csv(spark, path) for path in (sales, calendar, prices)]
    return _write(store_monthly(*tables, store), output or table_path(spark, "monthly_features_from_csv", calendar, sales, prices, store))


def preview_rows(spark: SparkSession, directory: str, store: str = "WI_1", n: int = 5) -> DataFrame:
    """The first ``n`` monthly rows of the store in key order (replaces a console preview)."""
    calendar, sales, prices = load_tables(spark, directory)
    monthly = store_monthly(sales, calendar, prices, store, clean=False)
    return first_rows(monthly, list(ROLLUP_KEYS), n)


def monthly_lag_features(spark: SparkSession, directory: str, offsets=(1, 3, 12),
                         output: str | None = None) -> DataFrame:
    """All-store monthly rollup with sales lagged by rows within (store, department).

    The lag window runs over the rollup, which is small (one row per store,
    department and month), after the aggregation's own shuffle.
    """
    calendar, sales, prices = load_tables(spark, directory)
    monthly = monthly_rollup(enrich_sales(sales, calendar, prices))
    lagged = LagFeatures(partitionBy=["store_id", "dept_id"], orderBy=["year", "month"],
                         lags=list(offsets), target="sales").transform(monthly)
    out = output or table_path(spark, "monthly_lag_features", directory)
    return _write(lagged, out)


# ---- building steps as standalone jobs -------------------------------------------------

def filter_store_job(spark: SparkSession, directory: str, store: str | None = "WI_1") -> DataFrame:
    return where_equals(read_sales(spark, directory), "store_id", store)


def clamp_sales_job(spark: SparkSession, directory: str) -> DataFrame:
    return ClampNonNegative(inputCol="sales").transform(read_sales(spark, directory))


def join_calendar_job(spark: SparkSession, directory: str) -> DataFrame:
    return join_calendar(read_sales(spark, directory), read_calendar(spark, directory))


def join_prices_job(spark: SparkSession, directory: str) -> DataFrame:
    """Distinct (store, item, week) triples with sales, left-joined to the price list."""
    sales, calendar = read_sales(spark, directory), read_calendar(spark, directory)
    cal = bounded_broadcast(calendar.select(F.col("d").alias("day"), "wm_yr_wk"))
    triples = sales.select("store_id", "item_id", "day").join(cal, "day", "inner") \
        .select("store_id", "item_id", "wm_yr_wk").distinct()
    return triples.join(read_prices(spark, directory), list(PRICE_KEYS), "left") \
        .select(*PRICE_KEYS, "sell_price")


def enrich_daily_sales(spark: SparkSession, directory: str, output: str | None = None) -> DataFrame:
    """Entry point: write the enriched daily table."""
    calendar, sales, prices = load_tables(spark, directory)
    wide = enrich_sales(sales, calendar, prices).select(*ENRICHED_COLUMNS)
    out = output or table_path(spark, "enrich_daily_sales", directory)
    return _write(wide, out)


def series_mean_price_job(spark: SparkSession, directory: str) -> DataFrame:
    calendar, sales, prices = load_tables(spark, directory)
    return enrich_sales(sales, calendar, prices).groupBy("id") \
        .agg(F.avg("sell_price").alias("mean_price"))


_IMPUTE_COLUMNS = ("id", "item_id", "store_id", "day", "sales", "wm_yr_wk", "year", "month",
                   "sell_price")


def impute_price_overwrite_job(spark: SparkSession, directory: str) -> DataFrame:
    calendar, sales, prices = load_tables(spark, directory)
    daily = enrich_sales(sales, calendar, prices).select(*_IMPUTE_COLUMNS)
    return ImputeGroupMean(inputCol="sell_price", keys=["id"], mode="overwrite").transform(daily)


def impute_price_fill_job(spark: SparkSession, directory: str) -> DataFrame:
    calendar, sales, prices = load_tables(spark, directory)
    daily = enrich_sales(sales, calendar, prices).select(*_IMPUTE_COLUMNS)
    return ImputeGroupMean(inputCol="sell_price", keys=["id"], mode="fill").transform(daily)


def aggregate_by_spec_job(spark: SparkSession, directory: str) -> DataFrame:
    """The spec aggregator on the enriched daily rows, by store and year."""
    calendar, sales, prices = load_tables(spark, directory)
    daily = enrich_sales(sales, calendar, prices)
    stage = SpecAggregate(keys=["store_id", "year"],
                          spec={"sales": "max", "sell_price": "avg", "wm_yr_wk": "min",
                                "event_name_1": "count"})
    return stage.transform(daily)


def monthly_rollup_job(spark: SparkSession, directory: str) -> DataFrame:
    calendar, sales, prices = load_tables(spark, directory)
    return monthly_rollup(enrich_sales(sales, calendar, prices))


def lag_features_job(spark: SparkSession, directory: str, offsets=(1, 7, 28)) -> DataFrame:
    """Daily lags per series: de-duplicated rows with a calendar day, lagged by rows."""
    sales, calendar = read_sales(spark, directory), read_calendar(spark, directory)
    cal = bounded_broadcast(calendar.select(F.col("d").alias("day"), "date"))
    daily = (sales.where(F.col("id").isNotNull()).repartition("id").dropDuplicates()
             .join(cal, "day", "inner").select("id", "date", "sales"))
    return LagFeatures(partitionBy=["id"], orderBy=["date"], lags=list(offsets),
                       target="sales").transform(daily)


def drop_columns_job(spark: SparkSession, directory: str) -> DataFrame:
    """The calendar without its day-label key, as after the calendar join."""
    return drop_columns(read_calendar(spark, directory), ["d"])


def rename_columns_job(spark: SparkSession, directory: str) -> DataFrame:
    """The price list with the week key and price renamed."""
    return rename_columns(read_prices(spark, directory), {"wm_yr_wk": "week_key", "sell_price": "price"})


def attach_group_stat_job(spark: SparkSession, directory: str) -> DataFrame:
    """Enriched daily rows inner-joined to their series mean price; rows with NULL id drop out."""
    calendar, sales, prices = load_tables(spark, directory)
    daily = enrich_sales(sales, calendar, prices)
    stats = group_mean(daily, ["id"], "sell_price", "mean_price")
    # The mean goes onto the narrow sales rows, before they get their other columns.
    with_mean = attach_group_stat(sales, stats, ["id"])
    return enrich_sales(with_mean, calendar, prices).select("id", *[c for c in daily.columns if c != "id"], "mean_price")


def store_monthly_pipeline_job(spark: SparkSession, directory: str, store: str = "WI_1") -> DataFrame:
    """The original monthly pipeline for ``store`` as a lazy result (nothing is written)."""
    calendar, sales, prices = load_tables(spark, directory)
    return store_monthly(sales, calendar, prices, store, clean=False)


def store_monthly_pipeline_clean_job(spark: SparkSession, directory: str, store: str = "WI_1") -> DataFrame:
    """The corrected monthly pipeline for ``store`` as a lazy result (nothing is written)."""
    calendar, sales, prices = load_tables(spark, directory)
    return store_monthly(sales, calendar, prices, store, clean=True)
