"""Headed CSV text: the export format of the daily sales.

``read_csv`` infers column types from the text, as an analyst opening an
export would; pass a schema to skip the inference pass.  Whitespace and
case inside fields are preserved byte for byte, and an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV at ``path``; types are inferred unless ``schema`` is given.

    Inference makes a whole-number column a 32-bit integer when every value
    fits, and keeps any column holding non-numeric text as text.
    """
    reader = spark.read.options(**_TEXT_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as headed CSV; NULL becomes an empty field, empty text is quoted."""
    (df.write.mode(mode).options(**_TEXT_OPTIONS).option("quoteAll", "false")
       .option("emptyValue", '""').csv(path))
    return path
