"""Table-to-table building blocks.

Every operator takes and returns a lazy ``DataFrame`` and is built only from
Spark's own expressions, so the whole job stays one Catalyst plan.
"""
