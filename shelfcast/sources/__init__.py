"""Readers for the retail inputs, with declared schemas."""

from shelfcast.sources.tables import (
    CALENDAR_SCHEMA,
    FEED_SCHEMA,
    PRICES_SCHEMA,
    SALES_SCHEMA,
    load_csv_tables,
    load_tables,
    read_calendar,
    read_feed,
    read_prices,
    read_sales,
    read_table,
    read_wide_sales,
    table_location,
    wide_sales_schema,
)
from shelfcast.sources.text import read_csv, write_csv

__all__ = [
    "CALENDAR_SCHEMA", "FEED_SCHEMA", "PRICES_SCHEMA", "SALES_SCHEMA",
    "load_csv_tables", "load_tables", "read_calendar", "read_feed", "read_prices", "read_sales",
    "read_table", "read_wide_sales", "table_location", "wide_sales_schema",
    "read_csv", "write_csv",
]
