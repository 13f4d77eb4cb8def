"""Reporting jobs over the cleaned daily values.

Every job starts from :func:`shelfcast.operators.daily.daily_values` (one
cleaned value per series and day) and, where it needs prices, from
:func:`shelfcast.operators.daily.weekly_prices`.  Aggregations combine
partially inside each task before their shuffle, so a store or department
holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import dept_of_item, is_event_day, item_of_id, store_of_id
from shelfcast.operators.daily import daily_values, latest_value_date, recorded_dates, weekly_prices, with_weekly_price
from shelfcast.sources.tables import read_calendar, read_prices, read_sales
from shelfcast.storage import stored

# Hierarchy levels and the key columns each groups by (plus the date).
HIERARCHY_LEVELS = {
    "total": (),
    "state": ("state_id",),
    "store": ("store_id",),
    "cat": ("cat_id",),
    "dept": ("dept_id",),
    "state_cat": ("state_id", "cat_id"),
    "state_dept": ("state_id", "dept_id"),
    "store_cat": ("store_id", "cat_id"),
    "store_dept": ("store_id", "dept_id"),
    "item": ("item_id",),
    "item_state": ("item_id", "state_id"),
    "series": ("id",),
}
HIERARCHY_COLUMNS = ("state_id", "store_id", "cat_id", "dept_id", "item_id", "id")

# Calendar weekday numbers (1 = Saturday) and the output column of each.
WEEKDAY_COLUMNS = {1: "sat", 2: "sun", 3: "mon", 4: "tue", 5: "wed", 6: "thu", 7: "fri"}


def _values(spark: SparkSession, directory: str, by_series: bool = False) -> DataFrame:
    return daily_values(read_sales(spark, directory), read_calendar(spark, directory), by_series)


def _priced_values(spark: SparkSession, directory: str) -> DataFrame:
    """Daily values with the weekly price of their store, item and week (NULL if none)."""
    return with_weekly_price(_values(spark, directory, by_series=True), read_prices(spark, directory))


def _safe_ratio(num, den):
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(num / den)


def hierarchy_totals(values: DataFrame, measure: str = "sales", out: str = "units",
                     levels: dict | None = None) -> DataFrame:
    """Sum ``measure`` per date at every hierarchy level.

    Levels above the item are summed from the totals of each store's
    departments, which are few.  The others keep their item, so values that are
    partitioned by item are summed where they lie.
    """
    levels = levels or HIERARCHY_LEVELS
    fine = {name: keys for name, keys in levels.items() if {"item_id", "id"} & set(keys)}
    coarse = {name: keys for name, keys in levels.items() if name not in fine}
    parts = []
    if coarse:
        columns = [c for c in HIERARCHY_COLUMNS if c not in ("item_id", "id")] + ["date"]
        depts = values.groupBy(*columns).agg(F.sum(measure).alias(measure))
        agged = depts.groupingSets([[F.col(c) for c in (*keys, "date")] for keys in coarse.values()], *map(F.col, columns)) \
            .agg(F.sum(measure).alias(out), F.grouping_id().alias("_gid"))
        # grouping_id sets bit (n-1-i) when column i is aggregated away.
        gids = {name: sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in (*keys, "date"))
                for name, keys in coarse.items()}
        level = F.create_map(*[F.lit(x) for name, gid in gids.items() for x in (gid, name)])[F.col("_gid")]
        parts.append(agged.withColumn("level", level))
    if fine:
        columns = [c for c in HIERARCHY_COLUMNS if any(c in keys for keys in fine.values())]
        kept = [F.struct(F.lit(name).alias("level"), *[F.when(F.lit(c in keys), F.col(c)).alias(c) for c in columns])
                for name, keys in fine.items()]
        rows = values.select(F.col("item_id").alias("_item"), "date", measure, F.inline(F.array(*kept)))
        parts.append(rows.groupBy("_item", "level", *columns, "date").agg(F.sum(measure).alias(out)))
    return reduce(DataFrame.unionByName, [part.select("level", *[
        (F.col(c) if c in part.columns else F.lit(None).cast("string")).alias(c) for c in HIERARCHY_COLUMNS], "date", out) for part in parts])


def hierarchy_rollup(spark: SparkSession, directory: str) -> DataFrame:
    """Daily units at every level of the store and product hierarchy."""
    return hierarchy_totals(daily_values(read_sales(spark, directory), read_calendar(spark, directory), by_item=True))


def dept_month_pivot(spark: SparkSession, directory: str) -> DataFrame:
    """Units per store, department and year, one column per month (pivot with fixed values)."""
    values = _values(spark, directory)
    piv = values.groupBy("store_id", "dept_id", "year").pivot("month", list(range(1, 13))).sum("sales")
    return piv.select("store_id", "dept_id", "year",
                      *[F.col(str(m)).cast("bigint").alias(f"m{m:02d}") for m in range(1, 13)])


def revenue_by_store_month(spark: SparkSession, directory: str) -> DataFrame:
    """Monthly units, revenue at the week's shelf price, and the share of units priced."""
    v = _priced_values(spark, directory)
    agg = v.groupBy("store_id", "year", "month").agg(
        F.sum("sales").alias("units"),
        F.coalesce(F.sum(F.col("sales") * F.col("price")), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("sales"))), F.lit(0)).alias("_pu"),
    )
    return agg.select("store_id", "year", "month", "units", "revenue",
                      _safe_ratio(F.col("_pu"), F.col("units")).alias("priced_share"))


def top_items_by_revenue(spark: SparkSession, directory: str, k: int = 10) -> DataFrame:
    """The ``k`` items of highest revenue per store (ties by item id).

    The rank filter lets Spark keep only a partial top-k per task before the
    shuffle by store, so a large store does not ship all its items.
    """
    v = _priced_values(spark, directory)
    items = v.groupBy("store_id", "item_id").agg(
        F.sum(F.col("sales") * F.col("price")).alias("revenue"),
        F.sum("sales").alias("units"),
    ).where(F.col("revenue").isNotNull())
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("item_id").asc())
    ranked = items.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("store_id", F.col("rank").cast("int"), "item_id", "revenue", "units")


def yoy_dept_growth(spark: SparkSession, directory: str) -> DataFrame:
    """Monthly department units against the same month one year earlier."""
    monthly = _values(spark, directory).groupBy("dept_id", "year", "month") \
        .agg(F.sum("sales").alias("units"))
    prev = monthly.select("dept_id", (F.col("year") + 1).alias("year"), "month",
                          F.col("units").alias("units_prev_year"))
    j = monthly.join(prev, ["dept_id", "year", "month"], "left")
    return j.select("dept_id", "year", "month", "units", "units_prev_year",
                    (_safe_ratio(F.col("units"), F.col("units_prev_year")) - 1).alias("growth"))


def store_share_of_state(spark: SparkSession, directory: str) -> DataFrame:
    """Yearly store units and their share of the state's units."""
    yearly = _values(spark, directory).groupBy("store_id", "state_id", "year") \
        .agg(F.sum("sales").alias("units"))
    state_units = F.sum("units").over(Window.partitionBy("state_id", "year"))
    out = yearly.withColumn("state_units", state_units)
    return out.select("store_id", "state_id", "year", "units", "state_units",
                      _safe_ratio(F.col("units"), F.col("state_units")).alias("share"))


def weekday_profile(spark: SparkSession, directory: str) -> DataFrame:
    """Mean units per series-day for each store and weekday, one column per weekday."""
    v = _values(spark, directory)
    piv = v.groupBy("store_id").pivot("wday", list(WEEKDAY_COLUMNS)).agg(F.avg("sales"))
    return piv.select("store_id", *[F.col(str(k)).alias(n) for k, n in WEEKDAY_COLUMNS.items()])


def event_uplift(spark: SparkSession, directory: str) -> DataFrame:
    """Mean units per series-day on event days versus other days, per department."""
    v = _values(spark, directory)
    ev = is_event_day()
    agg = v.groupBy("dept_id").agg(
        F.avg(F.when(ev, F.col("sales"))).alias("mean_event_day"),
        F.avg(F.when(~ev, F.col("sales"))).alias("mean_other_day"),
    )
    return agg.withColumn("uplift", _safe_ratio(F.col("mean_event_day"), F.col("mean_other_day")))


def state_snap_flag() -> F.Column:
    """The benefit-payment flag of the row's own state."""
    return (F.when(F.col("state_id") == "CA", F.col("snap_CA"))
            .when(F.col("state_id") == "TX", F.col("snap_TX"))
            .when(F.col("state_id") == "WI", F.col("snap_WI")))


def snap_uplift(spark: SparkSession, directory: str) -> DataFrame:
    """Mean units on the state's payment days versus other days, per state and category."""
    v = _values(spark, directory)
    snap = F.coalesce(state_snap_flag() == 1, F.lit(False))
    agg = v.groupBy("state_id", "cat_id").agg(
        F.avg(F.when(snap, F.col("sales"))).alias("mean_snap"),
        F.avg(F.when(~snap, F.col("sales"))).alias("mean_other"),
    )
    return agg.withColumn("uplift", _safe_ratio(F.col("mean_snap"), F.col("mean_other")))


def weekly_series(values: DataFrame, prices: DataFrame) -> DataFrame:
    """Weekly units and day count per series with the week's shelf price and revenue."""
    weekly = values.groupBy("id", "store_id", "item_id", "wm_yr_wk").agg(
        F.sum("sales").alias("units"), F.count(F.lit(1)).alias("n_days"))
    j = weekly.join(weekly_prices(prices), ["store_id", "item_id", "wm_yr_wk"], "left")
    return j.select("id", "store_id", "item_id", "wm_yr_wk", "units", "n_days", "price",
                    (F.col("units") * F.col("price")).alias("revenue"))


def weekly_series_sales(spark: SparkSession, directory: str) -> DataFrame:
    w = weekly_series(_values(spark, directory), read_prices(spark, directory))
    return w.select("id", "wm_yr_wk", "units", "n_days", "price", "revenue")


def price_elasticity_by_dept(spark: SparkSession, directory: str) -> DataFrame:
    """Within-series log-log slope of weekly units on price, pooled per department.

    Centring by series means is a per-series window over the weekly rows,
    which are few per series; the pooled slope is one aggregation.
    """
    w = weekly_series(_values(spark, directory, by_series=True), read_prices(spark, directory)) \
        .where(F.col("price").isNotNull())
    x, y = F.log(F.col("price")), F.log(F.col("units") + 1)
    ws = Window.partitionBy("id")
    c = w.select("id", "item_id", (x - F.avg(x).over(ws)).alias("xc"), (y - F.avg(y).over(ws)).alias("yc"))
    agg = c.groupBy(dept_of_item("item_id").alias("dept_id")).agg(
        F.sum(F.col("xc") * F.col("yc")).alias("_sxy"), F.sum(F.col("xc") * F.col("xc")).alias("_sxx"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.select("dept_id", _safe_ratio(F.col("_sxy"), F.col("_sxx")).alias("elasticity"), "n_rows")


def new_items_by_month(spark: SparkSession, directory: str) -> DataFrame:
    """Number of items whose first value date falls in each department-month."""
    rows = recorded_dates(read_sales(spark, directory), read_calendar(spark, directory))
    first = rows.groupBy(item_of_id("id").alias("item_id")).agg(F.min("date").alias("first"))
    return first.groupBy(dept_of_item("item_id").alias("dept_id"), F.year("first").alias("year"), F.month("first").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n_items"))


def launch_curve(spark: SparkSession, directory: str, weeks: int = 26,
                 new_after: str = "2019-03-01") -> DataFrame:
    """Mean weekly units of new series by week since their first sale, per department.

    Each new series contributes at most ``weeks`` rows (one per week it is
    still observed), so the job is linear in the number of series.
    """
    v = _values(spark, directory, by_series=True)
    life = v.groupBy("id", "dept_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min(F.when(F.col("sales") > 0, F.col("date"))).alias("launch"))
    new = life.where((F.col("first_date") > F.lit(new_after).cast("date")) & F.col("launch").isNotNull())
    offs = F.datediff(F.col("date"), F.col("launch"))
    sums = (v.join(new.select("id", "launch"), "id")
            .where((offs >= 0) & (offs < 7 * weeks))
            .groupBy("id", F.floor(offs / 7).cast("int").alias("week"))
            .agg(F.sum("sales").alias("units")))
    eligible = (new.select("id", "dept_id", "launch", "last_date",
                           F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
                .where(F.date_add(F.col("launch"), F.col("week") * 7 + 6) <= F.col("last_date")))
    j = eligible.join(sums, ["id", "week"], "left")
    return j.groupBy("dept_id", "week").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(F.coalesce(F.col("units"), F.lit(0))).alias("mean_units"))


def approx_distinct_items_by_store_day(spark: SparkSession, directory: str) -> DataFrame:
    """Number of distinct items sold per store and date.

    A series is one item in one store and has one value per day, so a plain
    count of the selling series is exact and cheaper than a sketch.
    """
    return _values(spark, directory).groupBy("store_id", "date").agg(
        F.count(F.when(F.col("sales") > 0, 1)).alias("n_items_approx"))


def approx_sales_quantiles(spark: SparkSession, directory: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of selling-day units per department."""
    v = _values(spark, directory).where(F.col("sales") > 0)
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    agg = v.groupBy("dept_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("dept_id", "n", *[F.col("_q")[i].cast("int").alias(n)
                                         for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_items(spark: SparkSession, directory: str, share: float = 0.001) -> DataFrame:
    """Items whose units exceed ``share`` of all units.

    Per-item sums are combined partially per task (memory bounded by the
    items seen in a task) and reported exactly; the grand total is a scalar
    subquery over the same per-item sums, so the shuffle output is reused.
    """
    items = _values(spark, directory).groupBy("item_id").agg(F.sum("sales").alias("est_units"))
    total = items.select(F.sum("est_units")).scalar()
    return items.where(F.col("est_units") > F.lit(share) * total)


def stratified_series_sample(spark: SparkSession, directory: str, fraction: float = 0.1,
                             seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of series, drawn independently inside each stratum.

    Each series is kept when a seeded hash of its id falls below
    ``fraction``: every id has the same chance, strata sizes follow the
    binomial law, and the same seed and input give the same sample.  No
    shuffle beyond the distinct-series step is needed.
    """
    rows = recorded_dates(read_sales(spark, directory), read_calendar(spark, directory))
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 11) / F.lit(float(1 << 53))
    item = item_of_id("id")
    return rows.where(u < F.lit(fraction)).select("id").distinct() \
        .select("id", store_of_id("id", item).alias("store_id"), dept_of_item(item).alias("dept_id"))


def store_dept_weekly_rollup(spark: SparkSession, directory: str) -> DataFrame:
    """Weekly units, revenue, selling series and priced share per store and department.

    The planning grain between daily values and the monthly features: one
    row per (store, department, calendar week) with values.
    """
    v = _priced_values(spark, directory)
    agg = v.groupBy("store_id", "dept_id", "wm_yr_wk").agg(
        F.sum("sales").alias("units"),
        F.coalesce(F.sum(F.col("sales") * F.col("price")), F.lit(0.0)).alias("revenue"),
        F.countDistinct(F.when(F.col("sales") > 0, F.col("id"))).alias("selling_series"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("sales"))), F.lit(0)).alias("_pu"))
    return agg.select("store_id", "dept_id", "wm_yr_wk", "units", "revenue", "selling_series",
                      _safe_ratio(F.col("_pu"), F.col("units")).alias("priced_share"))


def assortment_gaps(spark: SparkSession, directory: str, k: int = 10, days: int = 28) -> DataFrame:
    """For each store, the ``k`` items it never carried that sell best in the other stores of its state.

    Items are ranked once for each state.  The ranks that a store carries leave
    gaps, and the first ``k`` missing ranks follow from the carried ones in
    order.  So stores are never paired with all items they lack.
    """
    values = _values(spark, directory)
    recent = F.col("date") > F.date_sub(latest_value_date(read_sales(spark, directory), read_calendar(spark, directory)), days)
    carried = values.groupBy("state_id", "store_id", "item_id").agg(
        F.sum(F.when(recent, F.col("sales"))).alias("units"), F.count(F.when(recent, 1)).alias("n"))
    carried = stored(carried)
    items = carried.where("n > 0").groupBy("state_id", "item_id").agg(
        (F.sum("units") / F.sum("n")).alias("mean_units"), F.count(F.lit(1)).alias("n_stores"))
    best_first = Window.partitionBy("state_id").orderBy(F.desc("mean_units"), "item_id")
    items = items.withColumn("place", F.row_number().over(best_first))
    last = items.groupBy("state_id").agg(F.max("place").alias("last"))
    start = carried.select("state_id", "store_id").distinct().withColumn("place", F.lit(0))
    held = carried.join(items, ["state_id", "item_id"]).select("state_id", "store_id", "place").unionByName(start).join(last, "state_id")
    in_order = Window.partitionBy("store_id").orderBy("place")
    after = F.coalesce(F.lead("place").over(in_order), F.col("last") + 1)
    missing_before = F.col("place") - F.row_number().over(in_order) + 1
    gaps = held.select("*", after.alias("after"), missing_before.alias("before")).where((F.col("after") - F.col("place") > 1) & (F.col("before") < k))
    upto = F.least(F.col("after") - 1, F.col("place") + k - F.col("before"))
    gaps = gaps.withColumn("missing", F.explode(F.sequence(F.col("place") + 1, upto)))
    gaps = gaps.select("state_id", "store_id", (F.col("before") + F.col("missing") - F.col("place")).cast("int").alias("rank"),
                       F.col("missing").alias("place"))
    return gaps.join(items, ["state_id", "place"]).select("store_id", "rank", "item_id", "mean_units", "n_stores")
