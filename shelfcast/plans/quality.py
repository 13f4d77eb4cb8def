"""Data-quality jobs for the daily sales and the calendar.

Reports count defects in one pass per check; quarantine jobs split rows into
accepted and rejected tables with a reason, keeping every input row once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import STORE_LABELS, normalize_label, store_of_id
from shelfcast.operators.cleaning import normalize_store_labels as _normalize_labels
from shelfcast.operators.relational import bounded_broadcast, spread_by
from shelfcast.sources.tables import SALES_SCHEMA, read_calendar, read_prices, read_sales, read_wide_sales
from shelfcast.storage import table_path

SALES_COLUMNS = tuple(SALES_SCHEMA.names)


class LoadRejected(RuntimeError):
    """Raised when a quality share exceeds its limit."""


def dedupe_sales_rows(spark: SparkSession, directory: str) -> DataFrame:
    """The distinct daily sales rows; NULLs compare equal and text is compared exactly.

    Few rows repeat, so combining them before the shuffle would only fill memory.
    """
    sales = read_sales(spark, directory)
    return spread_by(sales, SALES_COLUMNS, sales.count()).dropDuplicates()


def sales_key_conflicts(spark: SparkSession, directory: str) -> DataFrame:
    """Series-days reported with two or more distinct non-NULL unit values."""
    sales = read_sales(spark, directory).where(F.col("id").isNotNull())
    agg = sales.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("sales").alias("n_values"),
        F.min("sales").alias("min_sales"), F.max("sales").alias("max_sales"))
    return agg.where(F.col("n_values") >= 2)


def _calendar_days(calendar: DataFrame) -> DataFrame:
    return bounded_broadcast(calendar.select(F.col("d").alias("day"), "wm_yr_wk"))


def _bad_store(store: str = "store_id") -> Column:
    return ~F.coalesce(F.col(store).isin(*STORE_LABELS), F.lit(False))


def as_report(counts: DataFrame, *names: str) -> DataFrame:
    """Turn one row of counts into a row per named check, next to the count ``rows``."""
    pairs = [x for name in names for x in (F.lit(name), F.col(name).cast("bigint"))]
    return counts.select(F.col("rows").alias("_rows"), F.stack(F.lit(len(names)), *pairs).alias("check", "n"))


def sales_quality_report(spark: SparkSession, directory: str,
                         limits: Mapping[str, float] | None = None) -> DataFrame:
    """Defect counts and shares of the daily sales, one row per check.

    With ``limits`` (check name to largest accepted share) the load is
    rejected with :class:`LoadRejected` when any share exceeds its limit.
    """
    sales = read_sales(spark, directory)
    days = _calendar_days(read_calendar(spark, directory))
    # The weeks of a store's item travel as one row, so sales need no sort by week.
    priced = read_prices(spark, directory).groupBy("store_id", "item_id").agg(F.collect_set("wm_yr_wk").alias("_weeks"))
    flagged = (sales.select("id", "day", "sales", "store_id", "item_id").join(priced.hint("shuffle_hash"), ["store_id", "item_id"], "left")
               .join(days.withColumn("_known", F.lit(True)), "day", "left")
               .withColumn("_priced", F.when(F.array_contains("_weeks", F.col("wm_yr_wk")), True)))
    s = F.col("sales")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id"),
        F.count(F.when(s.isNull(), 1)).alias("null_sales"),
        F.count(F.when(s < 0, 1)).alias("negative_sales"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_day"),
        F.count(F.when(_bad_store(), 1)).alias("bad_store_label"),
        F.count(F.when(F.col("_priced").isNull(), 1)).alias("no_price"))
    # Both groupings share one shuffle by series; the many rows without an id are
    # dealt by day, so they never meet in one task.
    dealt = spread_by(sales.withColumn("_series", F.coalesce("id", "day")), ["_series"], sales.count())
    copies = dealt.groupBy("_series", *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    keys = copies.groupBy("_series", "id", "day").agg(
        F.sum("_c").alias("_n"), F.sum(F.col("_c") - 1).alias("_again"),
        (F.col("id").isNotNull() & (F.min("sales") < F.max("sales"))).alias("_differ"))
    grouped = keys.agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum("_again"), F.lit(0)).alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("_differ"), F.col("_n"))), F.lit(0)).alias("conflicting_key"))
    report = as_report(counts, *counts.columns).unionByName(as_report(grouped, "repeated_row", "conflicting_key"))
    report = report.select("check", "n", F.try_divide("n", "_rows").alias("share"))
    if limits:
        check_load(report, limits)
    return report


def check_load(report: DataFrame, limits: Mapping[str, float]) -> None:
    """Raise :class:`LoadRejected` if any check's share exceeds its limit (report rows are few)."""
    shares = {r["check"]: r["share"] for r in report.collect()}
    over = {k: shares.get(k) for k, lim in limits.items()
            if shares.get(k) is not None and shares[k] > lim}
    if over:
        raise LoadRejected(f"quality limits exceeded: {over}")


def sales_reject_reason(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each sales row with the first failing check as ``reason`` (NULL when accepted)."""
    days = bounded_broadcast(calendar.select(F.col("d").alias("_day"))).withColumn("_known", F.lit(True))
    j = sales.join(days, sales["day"] == days["_day"], "left")
    bad_store = _bad_store() | (F.col("store_id") != store_of_id("id", "item_id"))
    reason = (F.when(F.col("id").isNull(), "null_id")
              .when(F.col("_known").isNull(), "unknown_day")
              .when(bad_store, "bad_store_label")
              .when(F.col("sales").isNull(), "null_sales")
              .when(F.col("sales") < 0, "negative_sales"))
    return j.select(*SALES_COLUMNS, reason.alias("reason"))


def quarantine_bad_sales(spark: SparkSession, directory: str, output: str | None = None) -> DataFrame:
    """Entry point: write accepted rows to the clean table and rejected rows, with reasons,
    to the quarantine table; return every row once with its reason."""
    tagged = sales_reject_reason(read_sales(spark, directory), read_calendar(spark, directory))
    out = output or table_path(spark, "quarantine_bad_sales", directory)
    # <out>/status=accepted is the clean daily table and <out>/status=quarantined
    # the quarantine table.  Writing both in one pass would sort all rows first.
    for status, rows in (("accepted", F.col("reason").isNull()), ("quarantined", F.col("reason").isNotNull())):
        tagged.where(rows).write.mode("overwrite").parquet(f"{out}/status={status}")
    return spark.read.parquet(out).select(*SALES_COLUMNS, "reason")


def clean_and_quarantine_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The accepted and the quarantined rows written by :func:`quarantine_bad_sales`."""
    split = spark.read.parquet(location)
    return (split.where(F.col("status") == "accepted").select(*SALES_COLUMNS),
            split.where(F.col("status") == "quarantined").select(*SALES_COLUMNS, "reason"))


def orphan_sales_days(spark: SparkSession, directory: str) -> DataFrame:
    """Day labels of the daily sales that the calendar lacks."""
    sales = read_sales(spark, directory)
    days = bounded_broadcast(read_calendar(spark, directory).select(F.col("d").alias("day")))
    orphans = sales.join(days, "day", "left_anti")
    return orphans.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.countDistinct("id").alias("n_series"))


def normalize_store_labels(spark: SparkSession, directory: str) -> DataFrame:
    """Daily sales with store labels trimmed and upper-cased and the state derived from them."""
    return _normalize_labels(read_sales(spark, directory)).select(*SALES_COLUMNS)


def melt(wide: DataFrame, key_columns=("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")) -> DataFrame:
    """Unpivot day columns ``d_*`` into (day, sales) rows, dropping NULL values."""
    days = [c for c in wide.columns if c.startswith("d_")]
    long = wide.unpivot(list(key_columns), days, "day", "sales")
    return long.where(F.col("sales").isNotNull()).select(*key_columns, "day", F.col("sales").cast("int"))


def melt_wide_sales(spark: SparkSession, directory: str, output: str | None = None) -> DataFrame:
    """Entry point: write the long daily table unpivoted from the wide export."""
    long = melt(read_wide_sales(spark, directory))
    out = output or table_path(spark, "melt_wide_sales", directory)
    long.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*SALES_COLUMNS)


def calendar_events(calendar: DataFrame) -> DataFrame:
    """Every named event slot of the calendar with its ``date``, ``type`` and normalised name ``event``."""
    slots = calendar.select("date", F.col("event_name_1").alias("name"), F.col("event_type_1").alias("type")) \
        .unionByName(calendar.select("date", F.col("event_name_2").alias("name"), F.col("event_type_2").alias("type")))
    return slots.where(F.col("name").isNotNull()).withColumn("event", normalize_label("name"))


def event_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Distinct calendar events under a normalised name, with dates and an agreed type."""
    ev = calendar_events(read_calendar(spark, directory))
    agreed = (F.min("type") == F.max("type")) & (F.count("type") == F.count(F.lit(1)))
    return ev.groupBy("event").agg(
        F.when(agreed, F.min("type")).alias("event_type"),
        F.countDistinct("date").alias("n_days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def event_distance_features(spark: SparkSession, directory: str) -> DataFrame:
    """Days to the next and since the last event day, for every calendar day.

    The calendar holds one row per day and does not grow with the data, so a
    single ordered window over it is bounded.
    """
    cal = read_calendar(spark, directory)
    ev_date = F.when(F.col("event_name_1").isNotNull() | F.col("event_name_2").isNotNull(), F.col("date"))
    ahead = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    behind = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.select(
        "d", "date",
        F.datediff(F.min(ev_date).over(ahead), F.col("date")).cast("int").alias("days_to_next_event"),
        F.datediff(F.col("date"), F.max(ev_date).over(behind)).cast("int").alias("days_since_last_event"))


def combined_daily_history(spark: SparkSession, directory: str, output: str | None = None) -> DataFrame:
    """Entry point: the whole long daily history, stored.

    The daily sales plus the unpivoted wide export (other series of the same
    stores), with exact repeats collapsed and rows without a series id
    dropped.  The union needs no shuffle; the de-duplication is one shuffle
    keyed by the whole row.
    """
    sales = read_sales(spark, directory)
    wide = melt(read_wide_sales(spark, directory))
    history = sales.unionByName(wide).where(F.col("id").isNotNull()).dropDuplicates()
    out = output or table_path(spark, "combined_daily_history", directory)
    history.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*SALES_COLUMNS)
