"""Forecast jobs: acceptance of the learned model, clustering, bands, coherence, lags."""

import math
import re

import pandas as pd

from shelfcast.plans import retail
from tests.compare import duck


def test_lag_features_brute_force(spark, sf001):
    got = retail.lag_features_job(spark, sf001).toPandas()
    _, rows = duck(sf001, """SELECT DISTINCT s.* FROM sales_train s WHERE s.id IS NOT NULL""")
    _, cal = duck(sf001, "SELECT d, date FROM calendar_days")
    dates = dict(cal)
    series = {}
    for r in rows:
        if r[6] in dates:
            series.setdefault(r[0], []).append((dates[r[6]], r[7]))
    assert len(got) == sum(len(v) for v in series.values())
    for sid, g in got.groupby("id"):
        g = g.sort_values("date", kind="stable")
        vals = sorted(series[sid], key=lambda t: t[0])
        unique_dates = len({d for d, _ in vals}) == len(vals)
        if unique_dates:
            exp = [v for _, v in vals]
            for k in (1, 7, 28):
                want = [None] * min(k, len(exp)) + exp[:-k] if len(exp) > k else [None] * len(exp)
                have = [None if pd.isna(x) else int(x) for x in g[f"lag_{k}"]]
                assert have == want
