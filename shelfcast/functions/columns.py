"""Built-in Spark expressions for the retail hierarchy and common cleanups.

A series id is ``<item_id>_<store_id>``; an item id is ``<dept_id>_<number>``;
a department is ``<cat_id>_<number>``; a store is ``<state_id>_<number>``.
Everything here is a plain ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid store labels: CA_1..CA_12, TX_1..TX_10 and WI_1..WI_8.
STORE_LABELS = tuple(
    [f"CA_{i}" for i in range(1, 13)]
    + [f"TX_{i}" for i in range(1, 11)]
    + [f"WI_{i}" for i in range(1, 9)]
)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_of_id(id_col: str | Column = "id") -> Column:
    """The item part of a series id: the id without its last two ``_`` parts (the store)."""
    return F.regexp_extract(_c(id_col), r"^(.*)_[^_]+_[^_]+$", 1)


def store_of_id(id_col: str | Column = "id", item_col: str | Column = "item_id") -> Column:
    """The text of the series id after its item id and the joining ``_``."""
    i, it = _c(id_col), _c(item_col)
    return F.substring(i, F.length(it) + F.lit(2), F.greatest(F.length(i) - F.length(it) - 1, F.lit(0)))


def _before_last(c: Column, sep: str = "_") -> Column:
    # Text before the last separator: drop the final component.
    return F.regexp_extract(c, rf"^(.*){sep}[^{sep}]*$", 1)


def dept_of_item(item_col: str | Column = "item_id") -> Column:
    """Department of an item: the item id without its last ``_`` part."""
    return _before_last(_c(item_col))


def cat_of_dept(dept_col: str | Column = "dept_id") -> Column:
    """Category of a department: the text before its first ``_``."""
    return F.substring_index(_c(dept_col), "_", 1)


def state_of_store(store_col: str | Column = "store_id") -> Column:
    """State of a store: the text before its first ``_``."""
    return F.substring_index(_c(store_col), "_", 1)


def is_event_day(e1: str | Column = "event_name_1", e2: str | Column = "event_name_2") -> Column:
    return _c(e1).isNotNull() | _c(e2).isNotNull()


def normalize_label(c: str | Column) -> Column:
    """Trim outer white space, collapse inner runs to one space and lower-case."""
    return F.lower(F.regexp_replace(F.trim(F.regexp_replace(_c(c), r"\s", " ")), r" +", " "))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(3_600_000_000.0)
