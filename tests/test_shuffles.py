"""What the jobs shuffle, and in how many tasks."""

import re

from shelfcast.operators import relational
from shelfcast.plans import analytics, prices, quality, retail, series
from shelfcast.sources.tables import load_tables
from tests.compare import rows_of


def shuffles(df):
    """The keys of every shuffle by key in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]


def test_daily_rows_are_enriched_with_their_series_together(spark, sf0001):
    calendar, sales, price_list = load_tables(spark, sf0001)
    assert set(map(tuple, shuffles(retail.enrich_sales(sales, calendar, price_list)))) == {("store_id", "item_id")}


def test_mean_prices_are_attached_before_the_calendar(spark, sf0001):
    plan = retail.attach_group_stat_job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("event_name_1") < plan.index("Join Inner") < plan.rindex("Join LeftOuter")
    assert ["id"] in shuffles(retail.attach_group_stat_job(spark, sf0001))
    assert "event_name_1" not in plan[plan.index("Join Inner"):].split("Relation")[0]


def test_prices_come_to_daily_values_where_they_are(spark, sf0001):
    assert ["store_id", "item_id", "wm_yr_wk"] not in shuffles(analytics.revenue_by_store_month(spark, sf0001))
    assert ["id", "day"] not in shuffles(analytics.revenue_by_store_month(spark, sf0001))


def test_series_totals_are_summed_where_their_item_is(spark, sf0001):
    keys = shuffles(analytics.hierarchy_rollup(spark, sf0001))
    assert ["item_id"] in keys and not any("id" in k for k in keys)


def test_training_features_move_values_once_before_the_write(spark, sf0001):
    calendar, sales, price_list = load_tables(spark, sf0001)
    keys = shuffles(series.feature_matrix(series._values(spark, sf0001), price_list))
    assert set(map(tuple, keys)) == {("id",)}


def test_tasks_that_count_unpriced_days_follow_the_number_of_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000)
    rows = load_tables(spark, sf0001)[1].count()
    assert prices.unpriced_series(spark, sf0001).rdd.getNumPartitions() == -(-rows // 1000)


def test_quarantine_writes_rows_without_sorting_them(spark, sf0001, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter
    by = []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *columns: by.append(columns) or self)
    out = quality.quarantine_bad_sales(spark, sf0001, output=str(tmp_path / "out"))
    assert not by and out.count() == load_tables(spark, sf0001)[1].count()


def test_quality_report_shuffles_no_rows_by_week_or_day(spark, sf0001):
    assert not any({"wm_yr_wk", "day"} & set(keys) for keys in shuffles(quality.sales_quality_report(spark, sf0001)))


def test_mean_prices_are_taken_where_rows_got_their_price(spark, sf0001):
    calendar, sales, price_list = load_tables(spark, sf0001)
    tables = sales.where("id is not null"), calendar, price_list
    once = retail.store_monthly(*tables, None, clean=True, by_series=True)
    assert not any("_task" in keys for keys in shuffles(once))
    assert sorted(rows_of(once), key=str) == sorted(rows_of(retail.store_monthly(*tables, None, clean=True)), key=str)
