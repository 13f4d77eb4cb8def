"""Jobs without an exact statement, on small rows built here, against brute-force Python."""

import datetime as dt
import math
import random


from shelfcast.operators.daily import daily_values
from shelfcast.operators.windows import add_lags

D0 = dt.date(2020, 1, 1)


def _calendar(spark, n_days=40, missing=(5,)):
    rows = [(f"d_{i}", D0 + dt.timedelta(days=i - 1), 1 + (i - 1) // 7, "x", 1 + (i - 1) % 7, 1, 2020,
             None, None, None, None, 0, 0, 0) for i in range(1, n_days + 1) if i not in missing]
    return spark.createDataFrame(rows, "d string, date date, wm_yr_wk int, weekday string, wday int, month int, "
                                       "year int, event_name_1 string, event_type_1 string, event_name_2 string, "
                                       "event_type_2 string, snap_CA int, snap_TX int, snap_WI int")


def _sales(spark, rows):
    return spark.createDataFrame(rows, "id string, item_id string, dept_id string, cat_id string, store_id string, "
                                       "state_id string, day string, sales int")


def _row(series, day, sales, item=None):
    item_id = item or series.rsplit("_", 2)[0]
    return (series, item_id, "A_1", "A", series.rsplit("_", 2)[1] + "_" + series.rsplit("_", 1)[1], "WI", f"d_{day}", sales)


def _croston_loop(values, alpha=0.1):
    z = p = None
    since = 0
    for v in values:
        since += 1
        if v > 0:
            if z is None:
                z, p = float(v), float(since)
            else:
                z += alpha * (v - z)
                p += alpha * (since - p)
            since = 0
    return 0.0 if z is None else z / p


def test_daily_values_odd_rows(spark):
    rows = [_row("A_1_001_WI_1", 1, -3), _row("A_1_001_WI_1", 1, None), _row("A_1_001_WI_1", 2, None),
            _row("A_1_001_WI_1", 3, 2), _row("A_1_001_WI_1", 3, 5), _row("A_1_001_WI_1", 4, 1, item="Z_9_000"),
            (None, "A_1_001", "A_1", "A", "WI_1", "WI", "d_1", 7), _row("A_1_001_WI_1", 5, 4)]
    got = sorted((r.day, r.sales, r.item_id, r.store_id) for r in daily_values(_sales(spark, rows), _calendar(spark)).collect())
    # day 5 is missing from the calendar; the foreign item id does not split the series
    assert got == [("d_1", 0, "A_1_001", "WI_1"), ("d_2", 0, "A_1_001", "WI_1"), ("d_3", 5, "A_1_001", "WI_1"),
                   ("d_4", 1, "A_1_001", "WI_1")]


def test_lags_with_repeats_and_ties(spark):
    rows = [("s", 1, 10), ("s", 2, 20), ("s", 2, 21), ("s", 3, 30), ("t", 1, 5)]
    df = spark.createDataFrame(rows, "id string, t int, v int")
    out = add_lags(df, "v", ["id"], ["t"], [1, 2]).collect()
    assert len(out) == len(rows)
    s = sorted((r for r in out if r.id == "s"), key=lambda r: (r.t, r.lag_1 is not None))
    assert s[0].lag_1 is None and {r.lag_1 for r in s if r.t == 2} <= {10, 20, 21}
    assert [r.lag_1 for r in out if r.id == "t"] == [None]
