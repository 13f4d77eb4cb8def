"""Column expressions shared by the jobs."""

from shelfcast.functions.columns import (
    STORE_LABELS,
    cat_of_dept,
    dept_of_item,
    is_event_day,
    item_of_id,
    normalize_label,
    state_of_store,
    store_of_id,
    utc_date,
    hours_between,
)

__all__ = [
    "STORE_LABELS", "cat_of_dept", "dept_of_item", "is_event_day", "item_of_id",
    "normalize_label", "state_of_store", "store_of_id", "utc_date", "hours_between",
]
