"""The monthly store job on nine hand-computed rows."""

from pyspark.sql import functions as F

from shelfcast.plans.retail import store_monthly

# Small hand-made tables for the test; the expected rows below were computed by hand.
SALES = [
    ("A_WI_1", "A", "D1", "WI_1", "d_1", 3),
    ("A_WI_1", "A", "D1", "WI_1", "d_2", -2),    # negative
    ("A_WI_1", "A", "D1", "WI_1", "d_8", None),  # NULL measure
    ("A_WI_1", "A", "D1", "WI_1", "d_15", 4),    # no price that week
    ("B_WI_1", "B", "D1", "WI_1", "d_1", 5),     # never priced
    ("C_WI_1", "C", "D2", "WI_1", "d_8", None),  # its whole group is NULL
    ("C_WI_1", "C", "D2", "WI_1", "d_99", 7),    # not in the calendar
    (None, "A", "D1", "WI_1", "d_1", 100),       # NULL series key
    ("A_CA_1", "A", "D1", "CA_1", "d_1", 9),     # another store
]
CALENDAR = [
    ("d_1", 1, 2011, 1, "E1", None, 1),
    ("d_2", 1, 2011, 1, None, None, 0),
    ("d_8", 2, 2011, 2, "E2", "E3", 1),
    ("d_15", 3, 2011, 2, None, None, 0),
]
PRICES = [("WI_1", "A", 1, 2.0), ("WI_1", "A", 2, 5.0), ("WI_1", "C", 2, 10.0), ("CA_1", "A", 1, 99.0)]


def _tables(spark):
    sales = spark.createDataFrame(SALES, "id string, item_id string, dept_id string, store_id string, "
                                         "day string, sales int")
    cal = spark.createDataFrame(CALENDAR, "d string, wm_yr_wk int, year int, month int, "
                                          "event_name_1 string, event_name_2 string, snap_WI int")
    prices = spark.createDataFrame(PRICES, "store_id string, item_id string, wm_yr_wk int, sell_price double")
    return sales, cal, prices


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_as_written(spark):
    out = store_monthly(*_tables(spark), store="WI_1", clean=False)
    assert _rows(out) == _rows(spark.createDataFrame([
        ("WI_1", "D1", 2011, 1, 6, 3.0, 2, 0, 2),
        ("WI_1", "D1", 2011, 2, 4, 3.0, 1, 1, 1),
        ("WI_1", "D2", None, None, 7, 10.0, 0, 0, None),
        ("WI_1", "D2", 2011, 2, None, 10.0, 1, 1, 1),
    ], out.schema))


def test_as_intended(spark):
    out = store_monthly(*_tables(spark), store="WI_1", clean=True)
    assert _rows(out) == _rows(spark.createDataFrame([
        ("WI_1", "D1", 2011, 1, 108, 2.0, 3, 0, 3),
        ("WI_1", "D1", 2011, 2, 4, 4.0, 1, 1, 1),
        ("WI_1", "D2", None, None, 7, 10.0, 0, 0, None),
        ("WI_1", "D2", 2011, 2, 0, 10.0, 1, 1, 1),
    ], out.schema))


def test_series_mean_counts_daily_rows(spark):
    from shelfcast.plans.retail import enrich_sales
    e = enrich_sales(*_tables(spark))
    mean = e.where(F.col("id") == "A_WI_1").agg(F.avg("sell_price")).first()[0]
    assert mean == 3.0  # (2 + 2 + 5) / 3, not the price-table mean 3.5
