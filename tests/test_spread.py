from shelfcast.operators import relational
from shelfcast.operators.daily import daily_values
from shelfcast.plans import quality
from shelfcast.sources.tables import CALENDAR_SCHEMA, SALES_SCHEMA


def sales_rows(spark, n=40):
    rows = [(f"FOODS_1_{i:03d}_CA_1", f"FOODS_1_{i:03d}", "FOODS_1", "FOODS", "CA_1", "CA", "d_1", i) for i in range(n)]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_tasks_of_daily_values_follow_the_number_of_sales_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 4)
    calendar = spark.createDataFrame([("d_1", *[None] * 13)], CALENDAR_SCHEMA)
    values = daily_values(sales_rows(spark), calendar, by_series=True)
    assert values.rdd.getNumPartitions() == 10
    assert values.count() == 40


def test_tasks_that_remove_repeated_rows_follow_their_number(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 8)
    sales = sales_rows(spark)
    sales.unionByName(sales).write.parquet(str(tmp_path / "sales_train.parquet"))
    distinct = quality.dedupe_sales_rows(spark, str(tmp_path))
    assert distinct.rdd.getNumPartitions() == 10
    assert distinct.count() == 40
