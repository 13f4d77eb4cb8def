"""Learned forecasts above and before the daily series: monthly department sales and new items.

Both models are linear in features that are already in units sold, so a
forecast scales with its store or series.  The features that combine others
are stages of the saved pipeline: loading it is enough to score new rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import dept_of_item, is_event_day
from shelfcast.operators.daily import daily_values, latest_value_date, weekly_prices
from shelfcast.operators.relational import bounded_broadcast
from shelfcast.plans.analytics import state_snap_flag
from shelfcast.sources.tables import read_calendar, read_prices, read_sales
from shelfcast.storage import stored, table_path


def _linear_pipeline(products: dict[str, str], plain: list[str]) -> Pipeline:
    """A ridge regression on the columns ``plain`` and on ``products``, SQL expressions by name."""
    made = ", ".join(f"{sql} AS {name}" for name, sql in products.items())
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {made} FROM __THIS__"),
                            VectorAssembler(inputCols=[*plain, *products], outputCol="features"),
                            LinearRegression(featuresCol="features", labelCol="units", regParam=0.01, solver="normal")])


# ---- monthly sales of a store's department ------------------------------------------------

def _month(date: str | Column) -> Column:
    """Months counted from year 0, so that neighbouring months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def month_traits(calendar: DataFrame) -> DataFrame:
    """Per month: its labelled days and the shares of weekend, event and benefit-payment days among them."""
    def share(flag: Column) -> Column:
        return F.avg(F.coalesce(flag.cast("double"), F.lit(0.0)))

    return calendar.groupBy(_month("date").alias("month_no")).agg(
        F.count(F.lit(1)).alias("days"), share(F.col("wday") <= 2).alias("weekend"), share(is_event_day()).alias("events"),
        *[share(F.col(f"snap_{state}") == 1).alias(f"snap_{state}") for state in ("CA", "TX", "WI")])


def monthly_price_change(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per store, department and month: how far its items' log prices moved against the month before."""
    weeks = bounded_broadcast(calendar.select("wm_yr_wk", _month("date").alias("month_no")).distinct())
    monthly = weekly_prices(prices).join(weeks, "wm_yr_wk").groupBy("store_id", "item_id", "month_no").agg(
        F.avg(F.log("price")).alias("level"))
    before = Window.partitionBy("store_id", "item_id").orderBy("month_no").rangeBetween(-1, -1)
    moved = monthly.withColumn("moved", F.col("level") - F.max("level").over(before))
    return moved.groupBy("store_id", dept_of_item("item_id").alias("dept_id"), "month_no").agg(F.avg("moved").alias("price_change"))


def monthly_examples(values: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per (store, dept) and month that follows a month with values, for forecasting that month.

    ``units`` is what was sold.  The sales features end with the month before:
    ``last`` and ``quarter`` are its daily units and those of three months, and
    ``season`` is how the department moved between the same months a year ago,
    all scaled to the days of the month.  Only calendar and prices are its own.
    """
    traits = bounded_broadcast(month_traits(calendar))
    group = ["store_id", "dept_id"]
    sold = values.groupBy(*group, _month("date").alias("month_no")).agg(F.sum("sales").alias("sold")) \
        .join(traits, "month_no").withColumn("rate", F.col("sold") / F.col("days"))
    by_month = Window.partitionBy(*group).orderBy("month_no")

    def at(column: str, shift: int) -> Column:
        return F.max(column).over(by_month.rangeBetween(shift, shift))

    year_ago = Window.partitionBy("dept_id").orderBy("month_no")
    dept = sold.groupBy("dept_id", "month_no").agg(F.sum("rate").alias("rate"))
    season = dept.select("dept_id", "month_no", (F.max("rate").over(year_ago.rangeBetween(-11, -11))
                                                 / F.nullif(F.max("rate").over(year_ago.rangeBetween(-12, -12)), F.lit(0))).alias("season"))
    seen = sold.select(*group, "month_no", "rate", F.avg("rate").over(by_month.rangeBetween(-2, 0)).alias("quarter"),
                       F.coalesce(at("sold", 1), F.lit(0)).alias("units"), at("sold", -11).alias("year_ago"), F.col("sold").alias("month_ago"),
                       *[F.col(c).alias(f"{c}_before") for c in ("weekend", "events", "snap_CA", "snap_TX", "snap_WI")])
    rows = seen.join(season, ["dept_id", "month_no"], "left").withColumn("month_no", F.col("month_no") + 1).join(traits, "month_no") \
        .join(monthly_price_change(prices, calendar), [*group, "month_no"], "left")
    state = F.substring_index("store_id", "_", 1)
    snap = F.coalesce(*[F.when(state == s, F.col(f"snap_{s}") - F.col(f"snap_{s}_before")) for s in ("CA", "TX", "WI")], F.lit(0.0))
    return rows.select(
        *group, "month_no", "units", F.coalesce("year_ago", "month_ago").alias("naive"), (F.col("rate") * F.col("days")).alias("last"),
        (F.col("quarter") * F.col("days")).alias("quarter"), F.coalesce("season", F.lit(1.0)).alias("season"),
        (F.col("weekend") - F.col("weekend_before")).alias("weekend"), (F.col("events") - F.col("events_before")).alias("events"),
        snap.alias("snap"), F.coalesce("price_change", F.lit(0.0)).alias("price_change"))


def monthly_sales_model(spark: SparkSession, directory: str, months: int = 3, output: str | None = None) -> DataFrame:
    """Entry point: forecast the last complete months of every store and department, each from the months before it.

    The model learns from all months before the first of them.  It is saved
    with its feature steps below ``output``, beside the table of forecasts.
    """
    sales, calendar = read_sales(spark, directory), read_calendar(spark, directory)
    base = output or table_path(spark, "monthly_sales_model", directory)
    values = daily_values(sales, calendar, calendar_attrs=("date",))
    examples = stored(monthly_examples(values, calendar, read_prices(spark, directory)))
    first = _month(F.date_add(latest_value_date(sales, calendar), 1)) - months  # a month counts once its last day is in
    first = spark.range(1).select(first).first()[0]
    products = {name: f"last * {name}" for name in ("weekend", "events", "snap", "price_change")}
    products = {f"by_{name}": sql for name, sql in products.items()} | {"by_season": "last * (season - 1)"}
    model = _linear_pipeline(products, ["last", "quarter"]).fit(examples.where(F.col("month_no") < first))
    model.write().overwrite().save(f"{base}/model")
    tested = model.transform(examples.where(F.col("month_no").between(first, first + months - 1)))
    tested.select("store_id", "dept_id", F.floor(F.col("month_no") / 12).cast("int").alias("year"),
                  (F.col("month_no") % 12 + 1).cast("int").alias("month"), "units",
                  F.greatest("prediction", F.lit(0.0)).alias("forecast")).write.mode("overwrite").parquet(f"{base}/forecast")
    return spark.read.parquet(f"{base}/forecast")


# ---- newly launched series ----------------------------------------------------------------

KNOWN_DAYS, LAST_DAY = 14, 41


def launch_examples(values: DataFrame, calendar: DataFrame, prices: DataFrame, new_after: str = "2019-03-01") -> DataFrame:
    """One row per new series and date from its third to its sixth week, with what its first two weeks tell.

    ``units`` is NULL where the date has no value, for instance because it lies
    ahead.  ``level`` is the mean of the first two weeks and ``late_level`` that
    of the second; prices are relative to those of the first two weeks.
    """
    begun = values.withColumn("start", F.min("date").over(Window.partitionBy("id"))).where(F.col("start") > F.lit(new_after).cast("date"))
    age = F.datediff("date", "start")
    young = begun.where(age <= LAST_DAY).join(prices, ["store_id", "item_id", "wm_yr_wk"], "left")
    first, second = age < KNOWN_DAYS, age.between(7, KNOWN_DAYS - 1)
    series = young.groupBy("id", "item_id", "store_id", "state_id", "dept_id", "start").agg(
        F.avg(F.when(first, F.col("sales"))).alias("level"), F.avg(F.when(second, F.col("sales"))).alias("late_level"),
        F.avg(F.when(first, F.log("price"))).alias("first_price"),
        F.map_from_entries(F.collect_list(F.when(~first, F.struct("date", "sales")))).alias("sold"))  # 28 days at most
    days = bounded_broadcast(calendar.select("date", "wm_yr_wk", is_event_day().alias("event"), "snap_CA", "snap_TX", "snap_WI"))
    dated = series.withColumn("date", F.explode(F.sequence(F.date_add("start", KNOWN_DAYS), F.date_add("start", LAST_DAY))))
    rows = dated.join(days, "date", "left").join(prices, ["store_id", "item_id", "wm_yr_wk"], "left")
    return rows.select(
        "id", "dept_id", "start", "date", F.try_element_at("sold", F.col("date")).cast("double").alias("units"), "level",
        F.coalesce("late_level", "level").alias("late_level"), F.dayofweek("date").alias("weekday"),
        F.coalesce(F.col("event").cast("double"), F.lit(0.0)).alias("event"),
        F.coalesce(state_snap_flag().cast("double"), F.lit(0.0)).alias("snap"),
        F.coalesce(F.log("price") - F.col("first_price"), F.lit(0.0)).alias("price_change"))


def new_item_forecast(spark: SparkSession, directory: str, horizon: int = 364, output: str | None = None) -> DataFrame:
    """Entry point: forecast weeks three to six of the series launched in the last ``horizon`` days.

    The model learns from values up to the day before those launches.  What a
    department's launches usually settle at corrects the few days that a new
    series has.  Without any earlier launch, its mean so far is the forecast.
    The model and the forecasts are stored below ``output``.
    """
    sales, calendar = read_sales(spark, directory), read_calendar(spark, directory)
    base = output or table_path(spark, "new_item_forecast", directory)
    values = daily_values(sales, calendar, by_series=True, calendar_attrs=("date", "wm_yr_wk"))
    end = F.lit(spark.range(1).select(latest_value_date(sales, calendar)).first()[0]).cast("date")
    cut = F.date_sub(end, horizon)
    examples = stored(launch_examples(values, calendar, weekly_prices(read_prices(spark, directory))))
    past = examples.where((F.col("date") <= cut) & F.col("units").isNotNull())
    usual = stored(past.groupBy("dept_id").agg(F.avg("units").alias("usual")))  # one row per department
    overall = past.agg(F.avg("units")).first()[0]
    new = examples.where((F.col("start") > cut) & (F.col("start") <= F.date_sub(end, KNOWN_DAYS)))
    forecast = F.col("level")
    if overall is not None:
        def with_usual(rows: DataFrame) -> DataFrame:
            return rows.join(bounded_broadcast(usual), "dept_id", "left").fillna(overall, ["usual"])

        products = {f"on_{day}": f"IF(weekday = {day}, level + usual, 0)" for day in range(1, 7)}
        products |= {f"by_{name}": f"(level + usual) * {name}" for name in ("event", "snap", "price_change")}
        model = _linear_pipeline(products, ["level", "late_level", "usual"]).fit(with_usual(past))
        model.write().overwrite().save(f"{base}/model")
        new, forecast = model.transform(with_usual(new)), F.greatest("prediction", F.lit(0.0))
    new.select("id", "date", forecast.alias("forecast")).write.mode("overwrite").parquet(f"{base}/forecast")
    return spark.read.parquet(f"{base}/forecast")
