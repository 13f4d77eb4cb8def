"""Parquet inputs read with declared schemas.

Each input is read with the schema declared here instead of trusting what a
file happens to contain: a required column that is missing fails the read with
its name, and every column is cast to its declared type, so day labels and
identifiers are text, units, flags, years, months and week keys are integers
and prices are doubles.  Reading is lazy; only the file footers are touched
when the reader is built, so column pruning and filter pushdown still reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The day calendar: one row per day label.
CALENDAR_SCHEMA = _schema(
    ("d", S), ("date", T.DateType()), ("wm_yr_wk", I), ("weekday", S), ("wday", I),
    ("month", I), ("year", I), ("event_name_1", S), ("event_type_1", S),
    ("event_name_2", S), ("event_type_2", S), ("snap_CA", I), ("snap_TX", I), ("snap_WI", I),
)

# Daily unit sales, long form: one row per series per day.
SALES_SCHEMA = _schema(
    ("id", S), ("item_id", S), ("dept_id", S), ("cat_id", S), ("store_id", S),
    ("state_id", S), ("day", S), ("sales", I),
)

# Weekly shelf prices: one row per store, item and week.
PRICES_SCHEMA = _schema(("store_id", S), ("item_id", S), ("wm_yr_wk", I), ("sell_price", D))

# The change feed of arriving sales events.
FEED_SCHEMA = _schema(
    ("event_id", L), ("ingest_ts", T.TimestampType()), ("event_ts", T.TimestampType()),
    ("op", S), ("id", S), ("item_id", S), ("store_id", S), ("day", S), ("sales", I),
    ("source", S), ("note", S),
)

SALES_KEYS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")


def wide_sales_schema(n_days: int = 1000) -> T.StructType:
    """Schema of the wide export: six text keys, then one int column per day ``d_1..d_n``."""
    return _schema(*[(k, S) for k in SALES_KEYS], *[(f"d_{i}", I) for i in range(1, n_days + 1)])


def table_location(directory: str, name: str, fmt: str = "parquet") -> str:
    """Path of the table ``name`` inside ``directory``."""
    return f"{directory.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and return exactly the declared columns, cast to their declared types.

    ``fmt`` is ``parquet`` or ``csv`` (headed text, read as text and cast, so
    no inference pass runs).  Raises ``ValueError`` naming the first declared
    column the input lacks.
    """
    if fmt == "csv":
        raw = (spark.read.option("header", "true").option("inferSchema", "false")
               .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
               .csv(path))
    else:
        raw = spark.read.format(fmt).load(path)
    present = {c.lower(): c for c in raw.columns}
    for field in schema.fields:
        if field.name.lower() not in present:
            raise ValueError(f"input {path} lacks required column '{field.name}'")
    cols = []
    for field in schema.fields:
        src = raw.schema[present[field.name.lower()]]
        c = F.col(f"`{src.name}`")
        if src.dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def read_calendar(spark: SparkSession, directory: str, name: str = "calendar_days") -> DataFrame:
    return read_table(spark, table_location(directory, name), CALENDAR_SCHEMA)


def read_sales(spark: SparkSession, directory: str, name: str = "sales_train") -> DataFrame:
    return read_table(spark, table_location(directory, name), SALES_SCHEMA)


def read_prices(spark: SparkSession, directory: str, name: str = "sell_prices") -> DataFrame:
    return read_table(spark, table_location(directory, name), PRICES_SCHEMA)


def read_feed(spark: SparkSession, directory: str, name: str = "sales_feed") -> DataFrame:
    return read_table(spark, table_location(directory, name), FEED_SCHEMA)


def read_wide_sales(spark: SparkSession, directory: str, name: str = "sales_wide") -> DataFrame:
    """The wide export with its day columns discovered from the file and declared as int."""
    path = table_location(directory, name)
    days = [c for c in spark.read.parquet(path).columns if c.startswith("d_")]
    n_days = max((int(c[2:]) for c in days if c[2:].isdigit()), default=0)
    return read_table(spark, path, wide_sales_schema(n_days))


def load_tables(spark: SparkSession, directory: str,
                fmt: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the calendar, daily sales and weekly prices of ``directory``, in that order.

    ``fmt`` is ``parquet`` or ``csv``, for headed exports named ``<table>.csv``.
    """
    if fmt == "csv":
        return load_csv_tables(spark, *(table_location(directory, n, fmt)
                                        for n in ("calendar_days", "sales_train", "sell_prices")))
    return read_calendar(spark, directory), read_sales(spark, directory), read_prices(spark, directory)


def load_csv_tables(spark: SparkSession, calendar_path: str, sales_path: str,
                    prices_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load headed CSV exports of the calendar, daily sales and prices with declared schemas."""
    return (read_table(spark, calendar_path, CALENDAR_SCHEMA, "csv"),
            read_table(spark, sales_path, SALES_SCHEMA, "csv"),
            read_table(spark, prices_path, PRICES_SCHEMA, "csv"))
