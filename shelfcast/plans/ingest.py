"""Input loading jobs: declared-schema reads with a count report, and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import load_tables
from shelfcast.sources.text import read_csv


def load_retail_tables(spark: SparkSession, directory: str) -> DataFrame:
    """Read the three inputs with declared schemas; report rows and measure values per input.

    One aggregation per input, unioned; each is a single pass with partial
    counts per task, so the report scales with the inputs.
    """
    calendar, sales, prices = load_tables(spark, directory)

    def report(df: DataFrame, name: str, measure: str) -> DataFrame:
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                      F.count(measure).alias("n_values"))

    return (report(calendar, "calendar", "event_name_1")
            .unionByName(report(sales, "sales", "sales"))
            .unionByName(report(prices, "prices", "sell_price")))


def sales_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily sales read back from a headed CSV export with inferred types."""
    return read_csv(spark, path)
