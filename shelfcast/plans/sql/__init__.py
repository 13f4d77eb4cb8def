"""DuckDB statements stating what each exactly-defined job returns.

Each ``<job>.sql`` file reads the input tables by their names
(``sales_train``, ``calendar_days``, ``sell_prices``, ``sales_feed``,
``sales_wide``) and returns the rows the Spark job of the same name must
produce.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
