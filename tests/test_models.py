"""The learned monthly and new-item forecasts beat their naive counterparts on days they never saw."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfcast.operators.daily import daily_values
from shelfcast.plans import models
from shelfcast.sources.tables import read_calendar, read_sales


def _values(spark, folder):
    values = daily_values(read_sales(spark, folder), read_calendar(spark, folder))
    frame = values.select("id", "store_id", "dept_id", "date", "sales").toPandas()
    return frame.assign(date=pd.to_datetime(frame.date))


def _rmse(error):
    return float(np.sqrt(np.mean(np.square(error.astype(float)))))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_monthly_model_beats_last_year(spark, data_root, tmp_path, size):
    folder = f"{data_root}/{size}"
    values = _values(spark, folder)
    got = models.monthly_sales_model(spark, folder, output=str(tmp_path / "out")).toPandas()
    end = values.date.max() + dt.timedelta(days=1)
    months = [pd.Period(end, "M") - back for back in (3, 2, 1)]
    sold = values.groupby(["store_id", "dept_id", values.date.dt.to_period("M")]).sales.sum()
    want = {(*group, month): (sold.get((*group, month), 0), sold.get((*group, month - 12), sold[(*group, month - 1)]))
            for month in months for group in {key[:2] for key in sold.index} if (*group, month - 1) in sold.index}
    rows = {(r.store_id, r.dept_id, pd.Period(year=r.year, month=r.month, freq="M")): r for r in got.itertuples()}
    assert len(rows) == len(got) and rows.keys() == want.keys()
    assert all(rows[key].units == units for key, (units, _) in want.items()) and (got.forecast >= 0).all()
    model = _rmse(got.units - got.forecast)
    naive = _rmse(np.array([units - repeated for units, repeated in want.values()]))
    print(size, "monthly", model, naive)
    assert model <= naive
    assert len(PipelineModel.load(str(tmp_path / "out" / "model")).stages) == 3


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_new_items_beat_their_first_two_weeks(spark, data_root, tmp_path, size):
    folder = f"{data_root}/{size}"
    values = _values(spark, folder)
    got = models.new_item_forecast(spark, folder, output=str(tmp_path / "out")).toPandas()
    start, end = values.groupby("id").date.min(), values.date.max()
    new = start[(start > end - dt.timedelta(days=364)) & (start <= end - dt.timedelta(days=14))]
    want = {(i, (s + dt.timedelta(days=n)).date()) for i, s in new.items() for n in range(14, 42)}
    assert len(got) == len(want) and set(zip(got.id, got.date)) == want and (got.forecast >= 0).all()
    early = values[values.date < values.id.map(start) + dt.timedelta(days=14)].groupby("id").sales.mean()
    scored = got.assign(date=pd.to_datetime(got.date)).merge(values, on=["id", "date"])
    if len(scored):
        model, naive = _rmse(scored.sales - scored.forecast), _rmse(scored.sales - scored.id.map(early))
        print(size, "new items", len(scored), model, naive)
        assert model < naive


def test_no_later_sales_leak_into_new_item_forecasts(spark, data_root, tmp_path):
    """Changing what new series sell after their first two weeks leaves their forecasts as they are."""
    folder = f"{data_root}/sf0.001"
    calendar, sales = read_calendar(spark, folder), read_sales(spark, folder)
    values = daily_values(sales, calendar, calendar_attrs=("date", "wm_yr_wk"))
    prices = models.weekly_prices(models.read_prices(spark, folder))
    start = values.groupBy("id").agg(F.min("date").alias("s"))
    other = values.join(start, "id").withColumn("sales", F.when(F.datediff("date", "s") >= 14, F.lit(99)).otherwise(F.col("sales"))).drop("s")
    one, two = (models.launch_examples(v, calendar, prices).drop("units") for v in (values, other))
    assert one.count() > 0 and one.exceptAll(two).isEmpty()
