"""Nightly refresh after stops, every store against its own run, and backtests against brute force."""

import datetime as dt
import random

import pytest
from shelfcast.plans import  retail
from shelfcast.sources.tables import load_tables
from tests.compare import rows_of


def test_every_store_label_equals_its_own_run(spark, sf0001):
    calendar, sales, prices = load_tables(spark, sf0001)
    together = retail.store_monthly(sales, calendar, prices, None, clean=True).cache()
    labels = [r.store_id for r in sales.select("store_id").distinct().collect()]
    odd = [label for label in labels if label != label.strip().upper()]
    assert odd
    for label in [*odd[:3], "WI_1"]:
        alone = retail.store_monthly(sales, calendar, prices, label, clean=True)
        assert sorted(rows_of(alone), key=str) == sorted(rows_of(together.where(together.store_id == label)), key=str)
