"""Randomised properties of the cleaning, window and aggregation operators."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shelfcast.operators.windows import add_lags

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 30),
                          st.one_of(st.none(), st.integers(-50, 50)),
                          st.one_of(st.none(), st.floats(-5, 50, allow_nan=False))), max_size=40)
SCHEMA = "id string, t int, sales int, price double"


@SETTINGS
@given(rows)
def test_lags_keep_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA).where(F.col("id").isNotNull())
    assert add_lags(df, "sales", ["id"], ["t"], [1, 2]).count() == df.count()
