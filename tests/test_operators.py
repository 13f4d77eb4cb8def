"""Single-operator edge cases and stage settings."""

import math

import pytest
from pyspark.sql import functions as F
from shelfcast.operators.relational import first_rows, lookup, rename_columns, where_equals, drop_columns
from shelfcast.operators.windows import add_lags
from shelfcast.sources.text import read_csv


def test_store_filter(spark):
    df = spark.createDataFrame([("WI_1",), ("wi_1",), (None,), ("WI_1 ",)], "store_id string")
    assert [r[0] for r in where_equals(df, "store_id", "WI_1").collect()] == ["WI_1"]
    assert where_equals(df, "store_id", None).count() == 0


def test_lookup_duplicates_multiply(spark):
    fact = spark.createDataFrame([("k", 1)], "key string, v int")
    dim = spark.createDataFrame([("k", "a"), ("k", "b")], "key string, attr string")
    assert lookup(fact, dim, "key", broadcast_dim=True).count() == 2


def test_rename_and_drop_ignore_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "x", "zz": "y"}).columns == ["x", "b"]
    assert drop_columns(df, ["b", "zz"]).columns == ["a"]


def _lag_input(spark):
    return spark.createDataFrame([("s", 1, 10), ("s", 2, 20), ("s", 4, 40)], "id string, month int, v int")


def test_lags_count_rows(spark):
    out = add_lags(_lag_input(spark), "v", ["id"], ["month"], [1]).orderBy("month")
    assert [r.lag_1 for r in out.collect()] == [None, 10, 20]


def test_lags_zero_negative_far(spark):
    out = add_lags(_lag_input(spark), "v", ["id"], ["month"], [0, -1, 5]).orderBy("month").collect()
    assert [r.lag_0 for r in out] == [10, 20, 40]
    assert [r["lag_-1"] for r in out] == [20, 40, None]
    assert [r.lag_5 for r in out] == [None, None, None]


def test_lags_label_order_is_text_order(spark):
    df = spark.createDataFrame([("s", "d_1", 1), ("s", "d_2", 2), ("s", "d_10", 10)], "id string, day string, v int")
    out = add_lags(df, "v", ["id"], ["day"], [1]).orderBy(F.col("day")).collect()
    assert [r.day for r in out] == ["d_1", "d_10", "d_2"]


def test_lags_need_order_and_keys(spark):
    with pytest.raises(ValueError):
        add_lags(_lag_input(spark), "v", ["id"], [], [1])
    with pytest.raises(ValueError):
        add_lags(_lag_input(spark), "v", [], ["month"], [1])


def test_first_rows_nulls_first(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "k int")
    assert [r.k for r in first_rows(df, ["k"], 2).collect()] == [None, 1]


def test_csv_inference(spark, tmp_path):
    p = tmp_path / "t.csv"
    p.write_text("a,b,c\n,007,1\nx,8,x\n")  # made-up export rows for the test
    df = read_csv(spark, str(p))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = df.collect()
    assert rows[0].a is None and types["b"] == "int" and rows[0].b == 7 and types["c"] == "string"


def test_csv_tables_with_declared_schemas(spark, sf0001, tmp_path):
    from shelfcast.sources.tables import load_csv_tables, load_tables
    from shelfcast.sources.text import write_csv
    paths = []
    for df, name in zip(load_tables(spark, sf0001), ("calendar", "sales", "prices")):
        paths.append(write_csv(df, str(tmp_path / name)))
    back = load_csv_tables(spark, *paths)
    for a, b in zip(load_tables(spark, sf0001), back):
        assert a.schema == b.schema and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
