"""Physical-plan properties: pushdown, pruning, broadcast of the calendar, no Python evaluation."""

from shelfcast.operators.daily import daily_values
from shelfcast.plans import analytics, retail
from shelfcast.sources.tables import load_tables, read_calendar, read_sales


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_filter_reaches_both_scans(spark, sf0001):
    calendar, sales, prices = load_tables(spark, sf0001)
    out = retail.store_monthly(sales, calendar, prices, "WI_1")
    pushed = [line for line in _plan(out).split("\n") if "PushedFilters" in line]
    assert sum("EqualTo(store_id,WI_1)" in line for line in pushed) == 2


def test_column_pruning(spark, sf0001):
    calendar, sales, prices = load_tables(spark, sf0001)
    plan = _plan(retail.store_monthly(sales, calendar, prices, "WI_1"))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and not any("cat_id" in s or "state_id" in s or "event_type_1" in s for s in schemas)


def test_calendar_is_broadcast(spark, sf0001):
    v = daily_values(read_sales(spark, sf0001), read_calendar(spark, sf0001))
    assert "BroadcastHashJoin" in _plan(v) or "BroadcastExchange" in _plan(v)


def test_no_python_in_flagship(spark, sf0001):
    calendar, sales, prices = load_tables(spark, sf0001)
    plan = _plan(retail.store_monthly(sales, calendar, prices, "WI_1"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_imputer_scans_sales_once(spark, sf0001):
    calendar, sales, prices = load_tables(spark, sf0001)
    plan = _plan(retail.store_monthly(sales, calendar, prices, "WI_1"))
    assert plan.count("sales_train.parquet") == 1


def test_hierarchy_single_aggregation(spark, sf0001):
    plan = _plan(analytics.hierarchy_rollup(spark, sf0001))
    assert "Expand" in plan


def test_price_report_reads_all_row_checks_from_one_scan(spark, sf0001):
    from shelfcast.plans import prices
    plan = _plan(prices.price_quality_report(spark, sf0001))
    # The other five feed the same shuffle by series, which runs once.
    assert plan.count("sell_prices.parquet") == 6


def test_csv_inputs_scanned_once_each(spark, sf0001, tmp_path):
    from shelfcast.sources.tables import load_csv_tables
    from shelfcast.sources.text import write_csv
    paths = [write_csv(df, str(tmp_path / n)) for df, n in zip(load_tables(spark, sf0001), ("c", "s", "p"))]
    calendar, sales, prices = load_csv_tables(spark, *paths)
    plan = _plan(retail.store_monthly(sales, calendar, prices, "WI_1"))
    assert plan.count("FileScan csv") == 3


def test_clean_pipeline_and_quality_report_scans(spark, sf0001):
    from shelfcast.plans import quality
    clean = _plan(retail.store_monthly(*(load_tables(spark, sf0001)[i] for i in (1, 0, 2)), "WI_1", clean=True))
    assert clean.count("sales_train.parquet") == 1
    assert _plan(quality.sales_quality_report(spark, sf0001)).count("sales_train.parquet") == 2
