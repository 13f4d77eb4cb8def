"""shelfcast: retail demand feature preparation on Apache Spark.

Turns daily unit sales, a day calendar and weekly shelf prices into cleaned,
enriched and aggregated feature tables for reporting and demand forecasting.
Every job is expressed with the DataFrame API so that Catalyst plans it and
the work is spread over the cluster; only small, bounded results reach the
driver.

Subpackages:

* ``sources``   -- readers with declared schemas (Parquet and CSV).
* ``functions`` -- reusable column expressions (key derivations, clamps).
* ``operators`` -- table-to-table building blocks and Spark ML stages.
* ``plans``     -- the retail jobs built from the operators.
* ``streaming`` -- Structured Streaming jobs over the sales change feed.
"""

__version__ = "0.1.0"
